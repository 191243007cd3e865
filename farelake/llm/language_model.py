"""Score documents with a stupid-backoff language model counted over the whole corpus.

The count tables are partitioned by the n-grams' hashes. Documents meet them in
batches: a batch sends each n-gram it holds once, however often it occurs, and
gets the corpus-wide counts back in the same order. No row per word is shuffled,
and texts, names and counts travel compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.common import documents, row_key, word_runs

BACKOFF = 0.4
ORDER = 3
#: Bytes of text that are scored together, and whose n-grams one part of the count tables holds.
BATCH_BYTES = 8 << 20


def packed(data: bytes) -> bytes:
    """``data`` compressed, after its length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: pa.BinaryScalar) -> bytes:
    """What ``packed`` was given."""
    whole = data.as_py()
    return pa.decompress(memoryview(whole)[8:], int.from_bytes(whole[:8], "little"), "zstd", asbytes=True)


def packed_numbers(numbers: np.ndarray) -> bytes:
    """64-bit numbers, all first bytes before all second ones, so that leading zeros take no room."""
    return packed(numbers.view(np.uint8).reshape(-1, 8).T.tobytes())


def unpacked_numbers(data: pa.BinaryScalar, kind: type) -> np.ndarray:
    """What ``packed_numbers`` was given."""
    return np.frombuffer(np.frombuffer(unpacked(data), np.uint8).reshape(8, -1).T.tobytes(), kind)


class NGrams:
    """All n-grams of some packed texts, n from 0 to ``order``, named by 64-bit hashes.

    ``names[n, i]`` is the n-gram that ends in word i, if ``there[n, i]``. The
    empty n-gram is counted once per word: it is what single words follow.
    """

    def __init__(self, texts: pa.ChunkedArray, order: int) -> None:
        hashed, self.lengths = [np.zeros(0, np.uint64)], np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            for words in word_runs(unpacked(text)):
                hashed.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
                self.lengths[k] += len(words)
        words = np.concatenate(hashed)
        self.text = np.repeat(np.arange(len(texts)), self.lengths)
        place = np.arange(len(words)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.there = np.array([place >= n - 1 for n in range(order + 1)])
        self.names = np.zeros((order + 1, len(words)), np.uint64)
        for n in range(1, order + 1):
            name = np.roll(self.names[n - 1], 1) * np.uint64(0x9E3779B97F4A7C15) + words
            name = (name ^ name >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            self.names[n] = name ^ name >> np.uint64(32)
        flat = self.names[self.there]
        self.sorting = np.argsort(flat, kind="stable")
        flat = flat[self.sorting]
        self.new = np.ones(len(flat), bool)
        self.new[1:] = flat[1:] != flat[:-1]
        self.distinct = flat[self.new]

    def times(self) -> np.ndarray:
        """For each distinct n-gram twice its count, plus one if several texts hold it."""
        first = np.flatnonzero(self.new)
        end = np.append(first[1:], len(self.new))[:len(first)]
        text = np.broadcast_to(self.text, self.names.shape)[self.there][self.sorting]
        return (end - first) * 2 + (text[first] != text[end - 1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Values of the distinct n-grams, laid out like ``names``; 0 where there is none."""
        flat = np.zeros(len(self.new), values.dtype)
        flat[self.sorting] = values[np.cumsum(self.new) - 1]
        out = np.zeros(self.names.shape, values.dtype)
        out[self.there] = flat
        return out


def _lowered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in lower case, packed; null counts as empty."""
    for batch in batches:
        texts = pa.array([packed((t.as_py() or "").lower().encode()) for t in batch.column("text")], pa.binary())
        yield pa.record_batch([batch.column("batch"), batch.column("id"), texts], ["batch", "id", "text"])


def _held(docs: pa.Table, order: int, parts: int) -> pa.Table:
    """The n-grams of a batch of documents and their counts, cut by ranges of hashes."""
    grams = NGrams(docs.column("text"), order)
    times = grams.times()
    starts = np.array([(k << 64) // parts for k in range(parts)], np.uint64)
    cuts = np.append(np.searchsorted(grams.distinct, starts), len(times)).tolist()
    rows = [
        (part, packed_numbers(np.diff(grams.distinct[a:b], prepend=np.uint64(0))), packed_numbers(times[a:b]))
        for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b
    ]
    part, names, counts = zip(*rows, strict=True) if rows else ((), (), ())
    batch = [docs.column("batch")[0].as_py()] * len(rows)
    return pa.table([pa.array(part, pa.int64()), pa.array(batch, pa.int64()), pa.array(names, pa.binary()), pa.array(counts, pa.binary())], ["part", "batch", "names", "times"])


def _counted(held: pa.Table) -> pa.Table:
    """Add up one part of the count tables and answer every batch in the order it asked."""
    names = [np.cumsum(unpacked_numbers(x, np.uint64), dtype=np.uint64) for x in held.column("names")]
    times = [unpacked_numbers(x, np.int64) for x in held.column("times")]
    _, which, batches = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
    asked = np.concatenate(times)
    total = np.zeros(len(batches), np.int64)
    np.add.at(total, which, asked >> 1)
    shared = batches > 1
    shared[which[asked & 1 > 0]] = True
    answers = np.split((total * 2 + shared)[which], np.cumsum([len(n) for n in names])[:-1])
    return pa.table([held.column("batch"), held.column("part"), pa.array([packed_numbers(a) for a in answers], pa.binary())], ["batch", "part", "counts"])


def _scored(docs: pa.Table, counts: pa.Table, order: int) -> pa.Table:
    """Mean log probability of each text's words."""
    grams = NGrams(docs.column("text"), order)
    answers = [unpacked_numbers(x, np.int64) for x in counts.sort_by("part").column("counts")]
    known = grams.spread(np.concatenate([np.zeros(0, np.int64), *answers]))
    total, shared = known >> 1, known & 1 > 0
    shared[1] = True
    word, left = np.zeros(len(grams.text)), np.ones(len(grams.text), bool)
    for n in range(order, 0, -1):
        use = left & shared[n]
        word[use] += np.log(total[n][use] / np.roll(total[n - 1], 1)[use])
        left &= ~use
        word[left] += np.log(BACKOFF)
    sums = np.bincount(grams.text, weights=word, minlength=docs.num_rows)
    score = pa.array(sums / np.maximum(grams.lengths, 1), mask=grams.lengths == 0)
    return pa.table([docs.column("id"), pa.array(grams.lengths), score], ["id", "n_words", "score"])


def score_documents(
    docs: DataFrame, order: int = ORDER, id_col: str = "doc_id", text_col: str = "text", batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """``docs`` ids with ``n_words`` and ``score``, the mean log probability of their words.

    A word's probability is the count of the longest n-gram that ends in it over
    the count of the words before it, times 0.4 for each step down from
    ``order``. Only n-grams that at least two documents hold are used, so that
    no text vouches for itself; single words always count.

    Null and empty texts have no words and score null. Every row is a document
    of its own, repeated rows too. An empty table gives an empty result; other
    columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    batches = size // batch_bytes + 1
    rows = docs.select(
        F.pmod(row_key(id_col, text_col), F.lit(batches).cast("long")).alias("batch"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    by_batch = rows.mapInArrow(_lowered, f"batch long, id {kind}, text binary").groupBy("batch")
    counts = (
        by_batch.applyInArrow(lambda held: _held(held, order, batches), "part long, batch long, names binary, times binary")
        .groupBy("part").applyInArrow(_counted, "batch long, part long, counts binary")
    )
    scored = by_batch.cogroup(counts.groupBy("batch")).applyInArrow(
        lambda held, known: _scored(held, known, order), f"id {kind}, n_words long, score double")
    return scored.withColumnRenamed("id", id_col)


def language_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each document's words follow one another, judged by all documents."""
    return score_documents(documents(spark, tables_dir))
