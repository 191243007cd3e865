"""Document fingerprints from what follows common words."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.common import documents, stored
from farelake.llm.components import component_roots

#: Common words of English, German, French and Spanish, whose neighbourhood marks running text.
ANCHORS = frozenset(
    "a an and are as at be by for from in is it of on that the this to was with "
    "das dem den der des die ein eine er es ist mit sie und von zu "
    "au aux dans elle est et il la le les ou par pas pour que qui sur un une "
    "con del el en las los no por se su y".split()
)
CHAIN = 2
#: Jaccard similarity from which two fingerprints count as near-copies.
NEAR = 0.8
#: Cells in which spots are counted to tell frequent ones from rare ones.
CELLS = 1 << 14
#: Spots over which a fingerprint looks for a leader of its near-copies.
LEADERS = 3
MARKS = ".,;:!?()[]\"'|*#&$%"


def fingerprint(text: str) -> np.ndarray:
    """Sorted distinct hashes of a text's spots.

    A spot is a common word with the next two content words after it; common
    words in between are passed over. A text without any spot has one for each
    content word with its follower, or one for its words as a whole, so that
    only a text without words has an empty fingerprint.
    """
    words = [w for x in text.lower().split() if (w := x.strip(MARKS))]
    content = [w for w in words if w not in ANCHORS]
    spots, ahead = set(), 0
    for word in words:
        if word in ANCHORS:
            if ahead + CHAIN <= len(content):
                spots.add(zlib.crc32(" ".join((word, *content[ahead:ahead + CHAIN])).encode()))
        else:
            ahead += 1
    if not spots:
        spots = {zlib.crc32(" ".join(p).encode()) for p in zip(content, content[1:], strict=False)}
    if not spots and (words := text.split()):
        spots = {zlib.crc32(" ".join(words).encode())}
    return np.array(sorted(spots), np.uint32)


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints, or 0 if it is below ``least``.

    The shorter set over the longer bounds it from above, so pairs whose lengths
    differ too much are never compared. Two empty fingerprints are alike.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    found = both / (len(a) + len(b) - both)
    return found if found >= least else 0.0


def _hex(spots: np.ndarray) -> str:
    return spots.astype(">u4").tobytes().hex()


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as many first characters of the following one."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


SCHEMA = (
    "doc_id {}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describe each row once the next of its stretch is there; guests only follow."""
    last = None
    for batch in batches:
        out = []
        columns = (batch.column(c).to_pylist() for c in ("stretch", "guest", "id"))
        for stretch, guest, key, text in zip(*columns, batch.column("text"), strict=True):
            if guest and (last is None or last[0] != stretch):
                continue
            text = text.as_py() or ""
            spots = fingerprint(text)
            if last is not None and last[0] == stretch:
                _, before, words, own = last
                changed = edited(words, text)
                other = fingerprint(changed) if changed != words else own
                out.append((before, len(words), hashlib.sha256(changed.encode()).hexdigest(), _hex(own), _hex(other), likeness(own, other), likeness(own, spots)))
            last = None if guest else (stretch, key, text, spots)
        if out:
            yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprints_and_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare both with it and the next text.

    The next document is the one with the next higher id; after the last comes
    the first. The ids are cut into stretches at values that occur, and the
    document at each cut is also sent, as a guest, to the end of the stretch
    before it. So texts are shuffled once, and every pair meets in one task.

    Null texts are empty. Null ids come before all others, rows that share an
    id follow each other. A single document is followed by itself.
    """
    spark = docs.sparkSession
    stretches = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.min(id_col), F.percentile_approx(id_col, [k / stretches for k in range(1, stretches)], 100 * stretches)).first()
    kind = docs.schema[id_col].dataType.simpleString()
    starts = np.unique(np.array([cuts[0] or 0, *(cuts[1] or [])], np.int64))

    @F.pandas_udf("array<int>")
    def places(ids):
        own = np.searchsorted(starts, ids.to_numpy(), side="right") - 1
        before = np.where(starts[own] == ids, (own - 1) % len(starts), -1)
        return ids.__class__([[a] if b < 0 else [a, b] for a, b in zip(own.tolist(), before.tolist(), strict=True)])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    dealt = rows.withColumn("places", places(F.coalesce("id", F.lit(int(starts[0])))))
    dealt = dealt.select("id", "text", F.posexplode("places").alias("guest", "stretch"))
    order = ["stretch", "guest", F.asc_nulls_first("id"), F.xxhash64("text")]
    return dealt.repartition("stretch").sortWithinPartitions(*order).select("stretch", "guest", "id", "text").mapInArrow(_follow, SCHEMA.format(kind))


def fingerprints_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all documents and measure how far an edit of a quarter moves each fingerprint."""
    return fingerprints_and_edits(documents(spark, tables_dir))


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = TaskContext.get().partitionId() << 40
    for batch in batches:
        spots = [fingerprint(t.as_py() or "").tobytes() for t in batch.column("text")]
        marks = np.fromiter(map(xxhash.xxh64_intdigest, spots), np.uint64, len(spots)).view(np.int64)
        places = np.arange(place, place + len(spots))
        place += len(spots)
        yield pa.record_batch([batch.column("id"), pa.array(places), pa.array(marks), pa.array(spots, pa.binary())], ["id", "place", "mark", "spots"])


def _per_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, np.int64)
    for batch in batches:
        spots = np.frombuffer(b"".join(batch.column("spots").to_pylist()), np.uint32)
        counts += np.bincount(spots % CELLS, minlength=CELLS)
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["cell", "n"])


def _cell_counts(distinct: DataFrame) -> np.ndarray:
    """How many spots fall into each of a fixed number of cells, over all fingerprints.

    Spots that are frequent make their cells full. The counts only set the order in
    which spots are tried, so spots that share a cell cost time but no pair.
    """
    counts = np.zeros(CELLS, np.int64)
    for cell, n in distinct.mapInArrow(_per_cell, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    return counts


def _probes(batches: Iterator[pa.RecordBatch], least: float, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rarest spots of each fingerprint, for its own span of lengths and for the next longer one.

    Of two alike fingerprints, the shorter one's ``brief`` spots and the longer one's
    ``full`` ones have one in common: without it, too few are left. Spans are a
    little wider than lengths may differ, so rounding loses no pair. ``parity`` has a
    bit for each 64th of all spots, set if the fingerprint holds an odd number of them.
    """
    width = 1e-6 - log(least)
    for batch in batches:
        found = []
        for mark, group, packed in zip(batch.column("mark").to_pylist(), batch.column("group").to_pylist(), batch.column("spots"), strict=True):
            spots = np.frombuffer(packed.as_buffer(), np.uint32)
            if n := len(spots):
                full, brief = (n - ceil(share * n - 1e-9) + 1 for share in (least, 2 * least / (1 + least)))
                first = spots[np.lexsort((spots, counts[spots % CELLS]))[:full]].astype(np.int64)
                odd = np.packbits((np.bincount(spots >> 26, minlength=64) & 1).astype(np.uint8)).view(np.int64)[0]
                span = int(log(n) / width)
                buckets = np.concatenate([first | span << 32, first[:brief] | (span + 1) << 32])
                rank = np.concatenate([np.arange(full), np.arange(brief)])
                own = np.arange(full + brief) < full
                found.append((buckets, rank < brief, own, rank, *(np.full(full + brief, x, np.int64) for x in (mark, group, n, odd))))
        if found:
            columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
            yield pa.record_batch(columns, ["bucket", "brief", "full", "rank", "mark", "group", "size", "parity"])


PROBES = "bucket long, brief boolean, full boolean, rank long, mark long, group long, size long, parity long"


def _may_be_alike(a: str, b: str, least: float) -> Column:
    """Whether lengths and parities leave room for a likeness of ``least``; true for all pairs that have it."""
    sizes = [F.col(f"{x}.size") for x in (a, b)]
    differ = F.bit_count(F.col(f"{a}.parity").bitwiseXOR(F.col(f"{b}.parity")))
    return (F.least(*sizes) >= least * F.greatest(*sizes) - 1e-9) & (differ <= (sizes[0] + sizes[1]) * ((1 - least) / (1 + least)) + 1e-9)


def _alike(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("a_spots"), batch.column("b_spots"), strict=True)
        near = [likeness(*(np.frombuffer(x.as_buffer(), np.uint32) for x in pair), least) > 0 for pair in pairs]
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _links(pairs: DataFrame, distinct: DataFrame, least: float) -> DataFrame:
    """The pairs of marks whose fingerprints are alike."""
    a, b = F.col("a.mark"), F.col("b.mark")
    pairs = stored(pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "pairs")
    spots = distinct.select("mark", "spots")
    both = pairs.join(spots.toDF("a", "a_spots"), "a").join(spots.toDF("b", "b_spots"), "b")
    return stored(both.mapInArrow(partial(_alike, least=least), "a long, b long"), "links")


def _leader_pairs(probes: DataFrame, least: float) -> DataFrame:
    """Each fingerprint with one leader for each of its very rarest spots."""
    rarest = probes.where(F.col("full") & (F.col("rank") < LEADERS))
    leaders = rarest.groupBy("bucket").agg(F.min(F.struct("mark", "size", "parity")).alias("b")).select("bucket", "b.*")
    return rarest.alias("a").join(leaders.alias("b"), "bucket").where((F.col("a.mark") != F.col("b.mark")) & _may_be_alike("a", "b", least))


def _pairs_between_groups(probes: DataFrame, least: float) -> DataFrame:
    """All pairs that may be alike and are not in one group yet.

    Buckets that hold a single group are left out. In the others, the largest
    group's members are only compared with those of other groups.
    """
    mixed = probes.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    open_probes = stored(probes.drop("rank").join(stored(mixed.select("bucket"), "buckets"), "bucket"), "probes")
    sizes = open_probes.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max_by("group", F.struct("n", "group")).alias("largest"))
    others = open_probes.join(largest, "bucket").where("group != largest")
    shorter_first = F.expr("(a.size <= b.size and a.brief and b.full) or (b.size <= a.size and b.brief and a.full)")
    return others.alias("a").join(open_probes.alias("b"), "bucket").where(
        (F.col("a.group") != F.col("b.group")) & shorter_first & _may_be_alike("a", "b", least)
    )


def near_copy_groups(docs: DataFrame, least: float = NEAR, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``id`` and ``component``, the smallest id of all texts reachable over near-copies.

    Two texts are near-copies if their fingerprints have a Jaccard similarity of
    at least ``least`` (above 0, below 1). Every such pair in the table counts:
    fingerprints are partitioned by length, so that only neighbouring spans can
    hold alike ones, and those of them that share a rare spot are compared.
    Equal fingerprints are compared once, however many texts have them.

    Large groups of near-copies would have pairs by the square of their size. So
    fingerprints are first linked to a leader for each of their rarest spots, and
    then only compared across the groups that this makes.

    Texts without words form one group. Null ids stay in their group but never
    name it. Repeated rows stay; an empty table gives an empty result.
    """
    if not 0 < least < 1:
        raise ValueError("least must be above 0 and below 1")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = stored(rows.mapInArrow(_marked, f"id {rows.schema['id'].dataType.simpleString()}, place long, mark long, spots binary"), "spots")
    firsts = stored(marked.groupBy("mark").agg(F.min("place").alias("place")).select("place"), "firsts")
    distinct = marked.join(firsts, "place", "left_semi").select("mark", "spots")
    find = partial(_probes, least=least, counts=_cell_counts(distinct))

    alone = distinct.withColumn("group", F.col("mark"))
    led = component_roots(_links(_leader_pairs(alone.mapInArrow(find, PROBES), least), distinct, least))
    grouped = distinct.join(led, F.col("mark") == F.col("node"), "left").select("mark", "spots", F.coalesce("root", "mark").alias("group"))
    links = _links(_pairs_between_groups(grouped.mapInArrow(find, PROBES), least), distinct, least)
    roots = component_roots(links.union(led))
    rooted = marked.select("id", "mark").join(roots, F.col("mark") == F.col("node"), "left").select("id", F.coalesce("root", "mark").alias("root"))
    return rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component")), "root").select("id", "component")


def near_copy_groups_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose fingerprints are alike."""
    return near_copy_groups(documents(spark, tables_dir)).select(F.col("id").alias("doc_id"), F.col("component").alias("component_id"))
