"""Remove long passages that occur more than once, byte for byte.

A suffix array cut off at the passage length: sampled suffixes are named by
content, names that occur once are put aside, the suffixes that remain are
grouped by their whole prefix, and neighbours with equal prefixes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.common import beside_any_columns, documents, row_key, stored

LENGTH = 200
SEED_BYTES = 64
PIECE = 1 << 19
HASHES = 2
#: A sample met in more surroundings than this is compared passage by passage.
#: So many stretches take about 2.5 MB.
MOST_TOGETHER = 8192
ROWS_AT_ONCE = 500_000
#: What is known of a sampled stretch.
REPEATED, OPEN, CROWDED = 1, 2, 4


class _Rolling:
    """Two 64-bit hashes of any stretch of bytes, from running polynomial sums."""

    def __init__(self, most: int) -> None:
        rng = np.random.default_rng(11)
        self.codes = rng.integers(1, 1 << 63, (HASHES, 256), dtype=np.uint64)
        self.powers, self.inverses = [], []
        for base in (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03):
            for table, b in ((self.powers, base), (self.inverses, pow(base, -1, 1 << 64))):
                p = np.full(most + 1, b, np.uint64)
                p[0] = 1
                table.append(np.cumprod(p, dtype=np.uint64))

    def sums(self, data: np.ndarray, k: int) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[k][data] * self.powers[k][:len(data)], dtype=np.uint64, out=out[1:])
        return out

    def names(self, sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice, k: int) -> np.ndarray:
        h = (sums[end] - sums[start]) * self.inverses[k][start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(32)


def sampled_suffixes(data: np.ndarray, rolling: _Rolling, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Sample the suffixes of ``data`` so that equal passages are sampled alike.

    Every passage of ``length`` bytes is put under the position inside it whose
    next 64 bytes have the lowest hash (the first of equals). Two equal passages
    thus always meet under equal samples. Returned per sample: the name of its
    64 bytes; a name of the whole stretch that its passages cover; the first
    passage's start; and how many consecutive passages it has.
    """
    passages = len(data) - length + 1
    if passages <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    sums = rolling.sums(data, 0)
    m = len(data) - SEED_BYTES + 1
    seeds = rolling.names(sums, slice(0, m), slice(SEED_BYTES, SEED_BYTES + m), 0)
    low = seeds >> np.uint64(20) << np.uint64(20) | np.arange(m, dtype=np.uint64)
    window, done = length - SEED_BYTES + 1, 1
    while done < window:
        step = min(done, window - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    at = (low[first] & np.uint64((1 << 20) - 1)).astype(np.int64)
    count = np.diff(np.append(first, passages))
    end = first + count - 1 + length
    # The sample's place within the stretch is part of the name.
    place = (at - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    name = rolling.names(rolling.sums(data, 1), first, end, 1) ^ place
    return seeds[at].view(np.int64), name.view(np.int64), first, count


def _samples(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Samples of all texts. Of those alike within a batch one is compared further.

    The others are known to be repeated; they get a seed of their own, so that
    copies by the thousand do not gather in one task.
    """
    rolling = _Rolling(PIECE + length)
    for batch in batches:
        found = []
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True):
            data = np.frombuffer(text.as_buffer() or b"", np.uint8)
            for start in range(0, len(data), PIECE):
                seed, name, first, count = sampled_suffixes(data[start:start + PIECE + length - 1], rolling, length)
                found.append((seed, name, np.full(len(seed), row), (first + start) << 20 | count))
        if found:
            seed, name, row, span = (np.concatenate(c) for c in zip(*found, strict=True))
            order = np.lexsort((name, seed))
            seed, name, row, span = (c[order] for c in (seed, name, row, span))
            same = np.zeros(len(seed) + 1, bool)
            same[1:-1] = (seed[1:] == seed[:-1]) & (name[1:] == name[:-1])
            again, many = same[:-1], same[:-1] | same[1:]
            seed = np.where(again, seed ^ row * 0x9E3779B97F4A7C1 ^ span, seed)
            yield pa.record_batch([seed, name, row, span, pa.array(again), pa.array(many)], ["seed", "name", "row", "span", "again", "many"])


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows_at_once: int) -> Iterator[pa.Table]:
    """Tables of many rows from batches sorted by ``key``, never cut within a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        keys = batch.column(key).to_numpy()
        if sum(map(len, held)) >= rows_at_once and keys[0] != keys[-1]:
            cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the stretches around equal samples; rows come sorted by seed and name.

    Stretches with equal names are repeated as a whole. Where one seed has
    several names, parts may still be equal: one stretch of each name stays open.
    """
    for table in _whole_groups(batches, "seed", ROWS_AT_ONCE):
        seed, name, row, span, again, many = (table.column(c).to_numpy() for c in table.column_names)
        new_seed = np.concatenate([[True], seed[1:] != seed[:-1]])
        new_name = new_seed | np.concatenate([[True], name[1:] != name[:-1]])
        group = np.cumsum(new_name) - 1
        repeated = (np.bincount(group) > 1)[group] | many
        names = np.bincount(np.cumsum(new_seed) - 1, weights=new_name)[np.cumsum(new_seed) - 1]
        known = repeated * REPEATED + (new_name & (names > 1) & ~again) * (OPEN + CROWDED * (names > MOST_TOGETHER))
        kept = known > 0
        yield pa.record_batch([seed[kept], row[kept], span[kept], known[kept].astype(np.int32)], ["seed", "row", "span", "known"])


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each open stretch, under its seed.

    Crowded ones are taken apart: each of their passages goes under a name of
    its own, with a second name in place of its bytes.
    """
    rolling = _Rolling(PIECE + length)
    for batch in batches:
        out = []
        for row, text, spans in zip(batch.column("row").to_pylist(), batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            data = memoryview(text.as_buffer())
            for s in spans:
                first, count = s["span"] >> 20, s["span"] & (1 << 20) - 1
                stretch = data[first:first + count - 1 + length]
                if s["known"] & CROWDED:
                    part, at = np.frombuffer(stretch, np.uint8), np.arange(count)
                    a, b = (rolling.names(rolling.sums(part, k), at, at + length, k).view(np.int64) for k in range(HASHES))
                    out += ((x, y.tobytes(), row, first + i << 20 | 1) for i, (x, y) in enumerate(zip(a.tolist(), b, strict=True)))
                else:
                    out.append((s["seed"], bytes(stretch), row, s["span"]))
        if out:
            seed, stretch, row, span = zip(*out, strict=True)
            yield pa.record_batch([pa.array(seed, pa.int64()), pa.array(stretch, pa.binary()), pa.array(row, pa.int64()), pa.array(span, pa.int64())], ["seed", "stretch", "row", "span"])


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Name every passage of the open stretches; of equal neighbours in sorted order both are repeated."""
    rolling = _Rolling(PIECE + 2 * length)
    for table in _whole_groups(batches, "seed", PIECE // (2 * length)):
        stretches, seed = table.column("stretch").combine_chunks(), table.column("seed").to_numpy()
        row, span = table.column("row").to_numpy(), table.column("span").to_numpy()
        sizes = pa.compute.binary_length(stretches).to_numpy()
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(stretches.to_pylist()), np.uint8)
        short = np.flatnonzero(sizes < length)
        named = [seed[short] * 31 ^ np.array([int.from_bytes(stretches[i].as_py(), "little", signed=True) for i in short.tolist()], np.int64)]
        owner, offset = [short], [np.zeros(len(short), np.int64)]
        whole = np.flatnonzero(sizes >= length)
        for piece in np.split(whole, np.flatnonzero(np.diff(starts[whole] // PIECE)) + 1):
            if len(piece):
                base, count = starts[piece[0]], span[piece] & (1 << 20) - 1
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(starts[piece] - base, count) + within
                part = data[base:starts[piece[-1]] + sizes[piece[-1]]]
                a, b = (rolling.names(rolling.sums(part, k), at, at + length, k) for k in range(HASHES))
                named.append((a ^ b << np.uint64(1)).view(np.int64))
                owner.append(np.repeat(piece, count))
                offset.append(within)
        named, owner, offset = map(np.concatenate, (named, owner, offset))
        _, group, times = np.unique(named, return_inverse=True, return_counts=True)
        twice = np.flatnonzero(times[group] > 1)
        owner, offset = owner[twice], offset[twice]
        new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)])[:len(owner)])
        count = np.diff(np.append(new, len(owner)))
        yield pa.record_batch([row[owner[new]], ((span[owner[new]] >> 20) + offset[new]) << 20 | count], ["row", "span"])


def _cut(batches: Iterator[pa.RecordBatch], length: int, whole_characters: bool) -> Iterator[pa.RecordBatch]:
    """The text without the bytes under repeated passages, and what was taken out."""
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("_text"), batch.column("_spans"), strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, at, removed, runs = [], 0, 0, 0
            if spans.is_valid and len(spans):
                spans = np.sort(spans.values.to_numpy())
                first, count = spans >> 20, spans & (1 << 20) - 1
                end = np.maximum.accumulate(first + count - 1 + length)
                new = np.flatnonzero(np.concatenate([[True], first[1:] > end[:-1]]))
                for start, stop in zip(first[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist(), strict=True):
                    kept.append(data[at:start])
                    at, removed, runs = stop, removed + stop - start, runs + 1
            kept.append(data[at:])
            left = b"".join(kept)
            out.append((left.decode(errors="ignore").encode() if whole_characters else left, removed, runs))
        rest = [k for k, name in enumerate(batch.schema.names) if name not in ("_text", "_spans")]
        kept, removed, runs = zip(*out, strict=True) if out else ((), (), ())
        yield pa.record_batch(
            [*(batch.column(k) for k in rest), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            [*(batch.schema.names[k] for k in rest), "_kept", "_removed", "_runs"],
        )


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where repeated passages start: ``row`` and ``spans``, each first start * 2^20 + count.

    ``texts`` has ``row`` (long) and ``text`` (binary).
    """
    samples = texts.mapInArrow(partial(_samples, length=length), "seed long, name long, row long, span long, again boolean, many boolean")
    met = stored(
        samples.repartition("seed").sortWithinPartitions("seed", "name").mapInArrow(_meet, "seed long, row long, span long, known int"), "stretches")
    still_open = met.where(F.col("known").bitwiseAND(F.lit(OPEN)) > 0).groupBy("row").agg(F.collect_list(F.struct("seed", "span", "known")).alias("spans"))
    compared = (
        texts.join(still_open, "row").select("row", "text", "spans")
        .mapInArrow(partial(_stretches, length=length), "seed long, stretch binary, row long, span long")
        .repartition("seed").sortWithinPartitions("seed").mapInArrow(partial(_compare, length=length), "row long, span long")
    )
    repeated = met.where(F.col("known").bitwiseAND(F.lit(REPEATED)) > 0).select("row", "span")
    return repeated.union(stored(compared, "passages")).groupBy("row").agg(F.collect_set("span").alias("spans"))


@beside_any_columns
def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``_kept`` (bytes left), ``_removed`` (bytes) and ``_runs`` for each text.

    A byte goes if any ``length`` bytes around it also start at another place,
    in the same text or another. All is judged on the texts as given, so every
    copy of a repeated passage goes. With ``whole_characters`` a character of
    which only some bytes go is taken out of what is left.

    Null counts as empty, and texts under ``length`` bytes stay whole. Rows with
    the same id and text are copies of each other. Other columns are kept.
    """
    keyed = docs.withColumn("_row", row_key(id_col, text_col)).withColumn(
        "_text", F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")))
    spans = repeated_spans(keyed.select(F.col("_row").alias("row"), F.col("_text").alias("text")), length)
    joined = keyed.join(spans.toDF("_row", "_spans"), "_row", "left").drop("_row", text_col)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema if f.name not in ("_text", "_spans"))
    return joined.mapInArrow(partial(_cut, length=length, whole_characters=whole_characters), f"{fields}, _kept binary, _removed long, _runs long")


@beside_any_columns
def drop_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every text by what is left of it; columns and their order stay."""
    cut = cut_repeats(docs, text_col=text_col, whole_characters=True)
    return cut.withColumn(text_col, F.col("_kept").cast("string")).select(docs.columns)


def repeats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in 200-byte passages that occur more than once."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return cut_repeats(docs).select(
        "doc_id", (F.octet_length("_kept") + F.col("_removed")).cast("long").alias("n_bytes"),
        F.col("_removed").alias("n_removed"), F.col("_runs").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256"),
    )
