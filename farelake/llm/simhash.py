"""SimHash near-copies: 64-bit fingerprints compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.common import beside_any_columns, documents, row_key, stored, word_runs
from farelake.llm.components import component_roots

HASH_SEED = 42
BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
ROWS_AT_ONCE = 200_000
PAIRS_AT_ONCE = 500_000


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64 majority bits over the hashes of all word shingles, repeats included; 0 without words.

    A to Z count as a to z. A text shorter than a shingle is one shingle.
    """
    ones, total, words = np.zeros(64, np.int64), 0, []
    for words in word_runs((text or b"").lower(), shingle_words - 1):
        shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), np.uint64
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    if words and not total:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter(
            (fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, len(batch)
        )
        yield pa.record_batch(
            [*(batch.column(c) for c in ("id", "row")), pa.array(found.view(np.int64))], ["id", "row", "bits"]
        )


def close_pairs(group: np.ndarray, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j of fingerprints in the same group that differ in at most ``radius`` bits.

    ``group`` is sorted. The fingerprints are stored as 64 vertical bit planes,
    so one machine word holds the same bit of 64 neighbours. A query meets a
    word of neighbours at a time: each plane's differences are added to
    carry-save counters that start so far up that ``radius + 1`` differences
    overflow, and a word is given up once all its neighbours have overflowed.
    """
    n = len(bits)
    ends = np.searchsorted(group, group, side="right")
    rows = np.zeros((-(-n // 64) * 64, 64), np.uint8)
    rows[:n] = np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(rows.T), axis=1, bitorder="little").view(np.uint64)
    first = np.arange(1, n + 1) // 64
    spans = np.where(ends > np.arange(1, n + 1), (ends - 1) // 64 - first + 1, 0)
    upto = np.cumsum(spans)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PAIRS_AT_ONCE, side="right")))
        many = spans[at:to]
        query = np.repeat(np.arange(at, to), many)
        word = np.arange(len(query)) - np.repeat(np.cumsum(many) - many, many) + first[query]
        at = to
        low = np.maximum(query + 1 - word * 64, 0).astype(np.uint64)
        high = np.minimum(ends[query] - word * 64, 64).astype(np.uint64)
        over = ~((ALL << low) & (ALL >> (np.uint64(64) - high)))
        counts = [np.full(len(query), ALL if start >> k & 1 else np.uint64(0)) for k in range(width)]
        for p in range(64):
            differ = planes[p][word] ^ (np.uint64(0) - (bits[query] >> np.uint64(p) & np.uint64(1)))
            for k in range(width):
                counts[k], differ = counts[k] ^ differ, counts[k] & differ
            over |= differ
            if p % 8 == 7:
                alive = over != ALL
                query, word, over = query[alive], word[alive], over[alive]
                counts = [c[alive] for c in counts]
        hit, lane = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        found.append((query[hit], word[hit] * 64 + lane))
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in ([f[0] for f in found], [f[1] for f in found]))


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest position reachable over the pairs, for each of ``n`` positions."""
    root = np.arange(n)
    while len(i):
        least = np.minimum(root[i], root[j])
        new = root.copy()
        for side in (i, j):
            np.minimum.at(new, root[side], least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return root


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of rows sorted by bucket; a bucket is never cut."""
    def linked(choice, block, bits):
        new = np.ones(len(bits), bool)
        new[1:] = (choice[1:] != choice[:-1]) | (block[1:] != block[:-1])
        group = np.cumsum(new)
        i, j = close_pairs(group, bits.view(np.uint64), radius)
        root = _roots(len(bits), i, j)
        moved = np.flatnonzero(root != np.arange(len(bits)))
        return pa.record_batch([pa.array(bits[moved]), pa.array(bits[root[moved]])], ["a", "b"])

    held = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        held = [np.concatenate([h, batch.column(k).to_numpy()]) for k, h in enumerate(held)]
        choice, block, _ = held
        if len(choice) >= ROWS_AT_ONCE:
            whole = np.flatnonzero((choice != choice[-1]) | (block != block[-1]))
            cut = whole[-1] + 1 if len(whole) else 0
            if cut:
                yield linked(*(h[:cut] for h in held))
                held = [h[cut:] for h in held]
    yield linked(*held)


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Fingerprint and group of near-copies of every document.

    Returns ``id``, ``row`` (see ``row_key``), ``fingerprint`` (16 hex digits)
    ``component`` (smallest id of all documents reachable over links) and
    ``grouping``, a number that the same documents share. Two fingerprints link when at most ``max_distance`` (0 to 3) bits differ.

    Candidates come from the pigeonhole principle: of 8 blocks of 8 bits, two
    linked fingerprints agree in all but ``max_distance``. Only distinct
    fingerprints are compared, so a bucket, in which just the remaining blocks
    vary, has a fixed largest size however many copies a text has.

    Null and empty texts have fingerprint zero and link like any other. Null
    ids stay in their group but never name it. Repeated rows stay; an empty
    table gives an empty result; other columns are ignored.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3")
    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.col(text_col).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    marked = stored(rows.mapInArrow(
        partial(_fingerprints, shingle_words=shingle_words), f"id {id_type}, row long, bits long"
    ), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("id").alias("least"))
    masks = [sum(0xFF << BLOCK_BITS * b for b in kept) for kept in combinations(range(BLOCKS), BLOCKS - max_distance)]
    buckets = distinct.select("bits", F.posexplode(F.array(*(
        F.col("bits").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)) for m in masks
    ))).alias("choice", "block")).select(F.col("choice").cast("long"), "block", "bits")
    links = (
        buckets.repartition("choice", "block").sortWithinPartitions("choice", "block")
        .mapInArrow(partial(_links, radius=max_distance), "a long, b long")
    )
    roots = component_roots(links)
    rooted = stored(
        distinct.join(roots, distinct["bits"] == roots["node"], "left")
        .select("bits", "least", F.coalesce("root", "bits").alias("root")), "roots",
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component")), "root").select("bits", "component", "root")
    return marked.join(named, "bits").select(
        "id", "row", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component",
        F.col("root").alias("grouping"),
    )


@beside_any_columns
def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """Keep one document of each group of near-copies: that with the smallest id, nulls last.

    ``how`` goes to ``near_copy_groups``. Columns stay as they are. Of rows with
    the same id and text one stays.
    """
    groups = near_copy_groups(docs, id_col, text_col, **how)
    kept = groups.groupBy("grouping").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("_kept")
    ).select("_kept")
    keyed = docs.withColumn("_key", row_key(id_col, text_col))
    return keyed.join(kept, keyed["_key"] == kept["_kept"], "left_semi").dropDuplicates(["_key"]).drop("_key")


def near_copy_groups_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose three-word fingerprints link at two bits or fewer."""
    return near_copy_groups(documents(spark, tables_dir), shingle_words=3, max_distance=2).select(
        F.col("id").alias("doc_id"), "fingerprint", F.col("component").alias("component_id")
    )
