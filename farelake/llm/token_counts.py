"""Token counts from a tokenizer compiled to a finite-state transducer."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.common import beside_any_columns, documents
from farelake.llm.merges import MergeRules

#: How byte-level vocabularies cut text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space and what follows it: always whole words, unless a text has white space of other kinds.
PART = re.compile(r"[ \n\t\r]*[^ \n\t\r]+|[ \n\t\r]+")
OTHER_SPACE = re.compile(r"[^\S \n\t\r]")
GAP, LAST_GAP = regex.compile(r"\S\s"), regex.compile(r"(?r)\S\s")
CHUNK = 1 << 16
CONTEXT_TOKENS = 1024
#: Parts whose counts are kept while a task runs, and the longest of them.
MOST_KEPT, LONGEST_KEPT = 500_000, 64


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabulary files.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    letters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenTransducer:
    """Reads a word byte by byte; each transition says by how many tokens the count changes.

    A state holds the places from which a longer token may still come: the last
    token before each place and the bytes read since. States and transitions
    are worked out when a text first needs them, and kept.
    """

    def __init__(self, order: dict[bytes, int]) -> None:
        self.rules = MergeRules(order)
        self.openings = {t[:i] for t in order for i in range(len(t))}
        self._reset()

    def _reset(self) -> None:
        self.states = [((None, b"", 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        still_open, token, change = [], None, 0
        for last, since, behind in self.states[state]:
            read = since + bytes((byte,))
            if read in self.openings:
                still_open.append((last, read, behind))
            if token is None and read in self.rules.order and self.rules.fits(last, read):
                token, change = read, behind + 1
        new = (*((last, read, behind - change) for last, read, behind in still_open), (token, b"", 0))
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
        self.moves[state << 8 | byte] = found = self.numbers[new], change
        return found

    def count(self, word: bytes) -> int:
        if len(self.moves) > MOST_KEPT:
            self._reset()
        state = total = 0
        for byte in word:
            state, change = self.moves.get(state << 8 | byte) or self._move(state, byte)
            total += change
        return total


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk of text does to any state before it.

    From the first gap between words on, the state no longer depends on what
    came before. So the map is the text up to there, the tokens of all words
    between the first and the last gap, and the text from the last gap on.
    Without a gap the whole chunk is ``head`` and ``tail`` is None.
    """

    head: str
    tokens: int = 0
    tail: str | None = None


class TokenCounter(dict):
    """Counts tokens of whole texts; as a dict it keeps the counts of parts seen."""

    def __init__(self, order: dict[bytes, int], special: tuple[str, ...]) -> None:
        super().__init__()
        self.transducer = TokenTransducer(order)
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def __missing__(self, part: str) -> int:
        found = sum(self.transducer.count(w.encode()) for w in WORD.findall(part))
        if len(part) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.clear()
            self[part] = found
        return found

    def _words(self, text: str) -> int:
        cut = WORD if OTHER_SPACE.search(text) else PART
        return sum(map(self.__getitem__, cut.findall(text)))

    def chunk_map(self, text: str) -> ChunkMap:
        first = GAP.search(text)
        if not first:
            return ChunkMap(text)
        at, last = first.start() + 1, LAST_GAP.search(text).start() + 1
        return ChunkMap(text[:at], self._words(text[at:last]), text[last:])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; grouping does not matter."""
        if left.tail is None:
            head = self.chunk_map(left.head + right.head) if right.tail is not None else None
            if right.tail is None:
                return self.chunk_map(left.head + right.head)
            if head.tail is None:
                return ChunkMap(head.head, right.tokens, right.tail)
            return ChunkMap(head.head, head.tokens + self._words(head.tail) + right.tokens, right.tail)
        if right.tail is None:
            end = self.chunk_map(left.tail + right.head)
            return ChunkMap(left.head, left.tokens, left.tail + right.head) if end.tail is None else ChunkMap(
                left.head, left.tokens + self._words(end.head) + end.tokens, end.tail)
        return ChunkMap(left.head, left.tokens + self._words(left.tail + right.head) + right.tokens, right.tail)

    def _plain(self, text: str) -> int:
        if len(text) <= CHUNK:
            return self._words(text)
        maps = [self.chunk_map(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [reduce(self.compose, maps[i:i + 2]) for i in range(0, len(maps), 2)]
        return self._words(maps[0].head) + maps[0].tokens + self._words(maps[0].tail or "")

    def count(self, text: str) -> int:
        """Tokens of a whole text; special strings inside it are one token each."""
        if self.special is None:
            return self._plain(text)
        parts = self.special.split(text)
        return sum(map(self._plain, parts)) + len(parts) - 1


def vocabulary(path: str) -> tuple[dict[bytes, int], tuple[str, ...]]:
    """Merge order and special strings of a byte-level tokenizer file (.json)."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    letters, special = byte_letters(), tuple(t["content"] for t in stored["added_tokens"])
    joined = (m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"])
    order = {bytes(letters[c] for c in a + b): 256 + i for i, (a, b) in enumerate(joined)}
    return {bytes((b,)): b for b in range(256)} | order, special


def _count(batches: Iterator[pa.RecordBatch], order: dict[bytes, int], special: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    counter = TokenCounter(order, special)
    for batch in batches:
        at = batch.schema.get_field_index("_text")
        found = [counter.count(t.as_py() or "") for t in batch.column(at)]
        rest = [k for k in range(batch.num_columns) if k != at]
        yield pa.record_batch([*(batch.column(k) for k in rest), pa.array(found, pa.int64())], [*(batch.schema.names[k] for k in rest), "_tokens"])


@beside_any_columns
def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``_tokens``: how many tokens the tokenizer makes of each whole text.

    Null counts as empty and gives 0. The vocabulary is read once, here, and
    sent to the executors. Other columns are carried along.
    """
    order, special = vocabulary(tokenizer_file)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.withColumn("_text", F.col(text_col)).mapInArrow(partial(_count, order=order, special=special), f"{fields}, _tokens long")


def token_counts_from_tables(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it overfills a context of 1024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, tables_dir).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = count_tokens(docs, path)
    return counted.select("doc_id", "n_bytes", F.col("_tokens").alias("n_tokens"), (F.col("_tokens") > CONTEXT_TOKENS).alias("over_limit"))
