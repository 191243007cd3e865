"""Spelling variants: words of a corpus that differ by one letter, under their commonest form."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import stored

#: Runs of Latin letters, accented ones included, once A to Z are lower-cased.
WORD = re.compile("[a-zÀ-ÿ]+")
SHORTEST, FEWEST = 7, 2
#: A word is taken for a variant of a neighbour that occurs at least so many times as often.
COMMONER = 10
#: Words compared in one place. Larger groups are divided further.
MOST_TOGETHER = 20_000
LONG_TEXT, MOST_COUNTED = 1 << 20, 500_000
GROUP = ["shorter", "before", "after", "closed"]


class State(NamedTuple):
    """A state of an acceptor: what may follow, and how many words of which lengths do.

    Words are numbered in sorted order. An arc leads to a state and says how many
    of this state's words come before those on the arc.
    """

    final: bool
    arcs: dict[str, tuple[State, int]]
    words: int
    least: int
    most: int


def acceptor(words: list[str]) -> State:
    """The smallest automaton that accepts exactly these words, which are sorted and distinct.

    States that accept the same endings are one object.
    """
    known: dict[tuple, State] = {}

    def closed(final: bool, arcs: dict[str, State]) -> State:
        key = final, *((letter, id(state)) for letter, state in arcs.items())
        if key not in known:
            placed, count = {}, int(final)
            for letter, state in arcs.items():
                placed[letter] = state, count
                count += state.words
            lengths = [0] * final + [1 + end for s in arcs.values() for end in (s.least, s.most)]
            known[key] = State(final, placed, count, min(lengths, default=0), max(lengths, default=0))
        return known[key]

    last, path = "", [(words[:1] == [""], {})]

    def close_beyond(depth: int) -> None:
        while len(path) > depth + 1:
            state = closed(*path.pop())
            path[-1][1][last[len(path) - 1]] = state

    for word in filter(None, words):
        same = len(os.path.commonprefix([last, word]))
        close_beyond(same)
        path += [(len(word) == k, {}) for k in range(same + 1, len(word) + 1)]
        last = word
    close_beyond(0)
    return closed(*path[0])


def _shared(one: State, other: State, without: str = "", whole: bool = True) -> Iterator[tuple[int, int]]:
    """Numbers, in both states, of the endings that both accept; none that begins with ``without``.

    The empty ending counts only if ``whole``.
    """
    if whole and one.final and other.final:
        yield 0, 0
    ahead = [(one, other, 0, 0, without)]
    while ahead:
        one, other, i, j, without = ahead.pop()
        few, many = (one, other) if len(one.arcs) <= len(other.arcs) else (other, one)
        for letter in few.arcs:
            if letter == without or letter not in many.arcs:
                continue
            (a, skipped_a), (b, skipped_b) = one.arcs[letter], other.arcs[letter]
            x, y = i + skipped_a, j + skipped_b
            if a is b:
                yield from ((x + k, y + k) for k in range(a.words))
            elif a.least <= b.most and b.least <= a.most:
                if a.final and b.final:
                    yield x, y
                ahead.append((a, b, x, y, ""))


def one_edit_apart(words: list[str], closed: bool = False) -> Iterator[tuple[int, int]]:
    """Numbers of every two sorted words that differ by one letter replaced, put in or left out.

    This follows the composition of the words' acceptor, a transducer that makes one
    edit, and the acceptor again. Before the edit both sides are in the same state.
    After it they must read the same ending. With ``closed``, words
    that differ by a letter at their very end are passed over.
    """
    ahead = [(acceptor(words), 0)]
    while ahead:
        state, at = ahead.pop()
        arcs = list(state.arcs.items())
        for k, (letter, (after, skipped)) in enumerate(arcs):
            if after.words > 1:
                ahead.append((after, at + skipped))
            for _, (other, passed) in arcs[:k]:
                if after is other:
                    yield from ((at + skipped + i, at + passed + i) for i in range(after.words))
                elif after.least <= other.most and other.least <= after.most:
                    yield from ((at + skipped + i, at + passed + j) for i, j in _shared(after, other))
            # Of several equal letters the last is the one left out, so a pair comes up once.
            if after.least <= state.most:
                yield from ((at + skipped + i, at + j) for i, j in _shared(after, state, letter, not closed))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counts: Counter[str] = Counter()
    for batch in batches:
        for value in batch.column("text"):
            text = (value.as_py() or "").encode().lower().decode()
            words = WORD.findall(text) if len(text) < LONG_TEXT else (m[0] for m in WORD.finditer(text))
            counts.update(w for w in words if len(w) >= SHORTEST)
            if len(counts) >= MOST_COUNTED:
                yield found()
                counts.clear()
    yield found()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for all words of at least seven letters that occur at least twice."""
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(_counted, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


def _halved(rows: DataFrame) -> DataFrame:
    """Each row twice: with the first half of its middle settled, and with the second.

    One edit leaves one of the halves as it is, so near words meet in one of
    the two groups. Halves are measured on the shorter of two words that differ in length.
    """
    first, second = "shorter div 2", "shorter - shorter div 2"
    halves = (
        (second, f"before || left(middle, {first})", f"substring(middle, {first} + 1)", "after", "closed"),
        (first, "before", f"left(middle, length(middle) - ({second}))", f"right(middle, {second}) || after", "true"),
    )
    names = ("shorter", "before", "middle", "after", "closed")
    each = (", ".join(f"{value} AS {name}" for value, name in zip(half, names, strict=True)) for half in halves)
    return rows.selectExpr("n", f"inline(array({', '.join(f'struct({fields})' for fields in each)}))")


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every near pair. Rows arrive sorted by group, then by middle."""
    group, rows, out = None, [], []

    def pairs() -> Iterator[tuple[str, str, int]]:
        shorter, before, after, closed = group
        for i, j in one_edit_apart([m for m, _ in rows], closed):
            (a, n_a), (b, n_b) = rows[i], rows[j]
            if min(len(a), len(b)) == shorter:
                a, b = before + a + after, before + b + after
                yield a, b, n_b
                yield b, a, n_a

    def batch_of(found: list) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c) for c in zip(*found, strict=True)], ["word", "near", "near_n"])

    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in GROUP), strict=True)
        for key, middle, n in zip(keys, batch.column("middle").to_pylist(), batch.column("n").to_pylist(), strict=True):
            if key != group:
                if len(rows) > 1:
                    out += pairs()
                group, rows = key, []
                if len(out) > 10_000:
                    yield batch_of(out)
                    out = []
            rows.append((middle, n))
    if len(rows) > 1:
        out += pairs()
    if out:
        yield batch_of(out)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two of the distinct ``words`` that are one edit apart.

    Words meet in groups that share one half. A group that is too large for
    one task is halved again, as often as needed, down to two open letters. So
    none is unbounded and no pair is lost.
    """
    rows = words.selectExpr(
        "n", "explode(array(length(word), length(word) - 1)) AS shorter", "'' AS before", "word AS middle", "'' AS after", "false AS closed"
    )
    groups = None
    while True:
        rows = stored(_halved(rows), "halves")
        large = stored(rows.groupBy(*GROUP).count().where((F.col("count") > MOST_TOGETHER) & (F.col("shorter") > 1)).drop("count"), "large-groups")
        divided = large.isEmpty()
        small = rows if divided else rows.join(large, GROUP, "left_anti")
        groups = small if groups is None else groups.unionByName(small)
        if divided:
            break
        rows = rows.join(large, GROUP, "left_semi")
    dealt = groups.repartition(*GROUP).sortWithinPartitions(*GROUP, "middle")
    return dealt.mapInArrow(_near, "word string, near string, near_n long")


def _with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following forms from a word ends. Every round doubles the steps taken."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        both = stored(ways.join(further, "root", "left"), "roots")
        ways = both.select("word", F.coalesce("beyond", "root").alias("root"))
        if both.where("beyond IS NOT NULL").isEmpty():
            return ways


def spelling_groups(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every word of the texts with its near words and the commoner form it is taken for.

    Words are runs of Latin letters, A to Z lower-cased, of at least seven letters and two
    occurrences. Returns ``word``, ``form`` (its commonest near word if that occurs at
    least ten times as often, else null; on ties the first in code-point order),
    ``root`` (where forms lead in the end, or the word itself), ``n``, ``n_near`` and ``form_n``.

    Null and empty texts have no words; repeated rows count as often as they occur; an
    empty table gives an empty result.
    """
    words = stored(count_words(docs, text_col), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    commoner = -F.col("best.order") >= COMMONER * F.col("n")
    judged = stored(
        words.join(near, "word", "left").select(
            "word", F.when(commoner, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(commoner, -F.col("best.order")).alias("form_n"),
        ), "judged",
    )
    roots = _with_roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
