"""Byte-pair merging seen through neighbouring pieces.

A sequence of pieces is what merging a text gives exactly when every two
neighbours are what merging their joined text gives. Encoding can therefore be
followed from left to right, remembering only the last piece.
"""

from __future__ import annotations

from itertools import repeat
from operator import add

NEVER = float("inf")


class MergeRules:
    """A vocabulary with the order in which its pieces are merged; pieces are text or bytes."""

    def __init__(self, order: dict) -> None:
        self.order = order
        self.longest = max(map(len, order), default=1)
        self._edges: dict = {}

    def merge(self, text) -> list:
        """Join the neighbours whose union comes first in the order, leftmost first, until none is left."""
        return self._merge(text)[0] if text else []

    def _merge(self, text) -> tuple[list, list, list]:
        """The pieces, and how the first and the last piece grew: each with the rank that ends it."""
        rank = self.order.get
        parts = list(text) if isinstance(text, str) else [text[i:i + 1] for i in range(len(text))]
        ranks = list(map(rank, map(add, parts, parts[1:]), repeat(NEVER)))
        left, right = [], []
        while ranks and (best := min(ranks)) < NEVER:
            at = ranks.index(best)
            if at == 0:
                left.append((parts[0], best))
            del ranks[at]
            if at == len(ranks):
                right.append((parts[-1], best))
            parts[at] = joined = parts[at] + parts.pop(at + 1)
            if at:
                ranks[at - 1] = rank(parts[at - 1] + joined, NEVER)
            if at < len(ranks):
                ranks[at] = rank(joined + parts[at + 1], NEVER)
        return parts, [*left, (parts[0], NEVER)], [*right, (parts[-1], NEVER)]

    def _grown(self, piece) -> tuple[bool, list, list]:
        found = self._edges.get(piece)
        if found is None:
            parts, left, right = self._merge(piece)
            found = self._edges[piece] = len(parts) == 1, left, right
        return found

    def fits(self, last, piece) -> bool:
        """Whether ``piece`` can follow ``last``, or begin a text if ``last`` is None.

        It cannot if, while both are merged, the parts that touch would be
        merged with each other first. On equal ranks the merge further left wins.
        """
        whole, left, _ = self._grown(piece)
        if last is None or not whole:
            return whole
        right = self._grown(last)[2]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = right[i], left[j]
            rank = self.order.get(a + b, NEVER)
            if rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1
