"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.common import documents
from farelake.llm.ordering import plain_key, running_total

SHARDS = 40


def shard_evenly(
    docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", source_col: str = "source", seed: int = 17
) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 within a shard).

    Each source's rows are shuffled by a seeded hash and placed at equal
    distances between 0 and 1, from a starting point of the source's own. Cut at
    equal row counts, every stretch of that line holds each source in its share
    of the whole, to within a few rows. Row counts differ by at most one.

    Null sources form a source of their own; null ids and repeated rows are
    placed like others; an empty table stays empty. Existing columns named
    ``shard`` or ``slot`` are replaced.
    """
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(
        F.struct(*(F.col(c) for c in names)).alias("_row"), plain_key(F.col(source_col)).alias("_source"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("_order"), F.xxhash64(*(F.col(c) for c in names)).alias("_tie"),
    )
    ranked = running_total(rows, ["_source"], "_order", "_tie", F.lit(1))
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_source"), 12) / F.lit(float(1 << 52))
    place = ((F.col("_before") + start) / F.col("_total") - 0.5) * F.lit(float(1 << 63))
    lined = ranked.select("_row", "_source", "_tie", place.cast("long").alias("_place"))
    tied = lined.withColumn("_tie", F.xxhash64("_source", "_tie"))
    position = running_total(tied, [], "_place", "_tie", F.lit(1))
    cut = position.withColumn("_shard", F.expr(f"_before * {shards} div _total"))
    first = F.expr(f"(_shard * _total + {shards - 1}) div {shards}")
    return cut.select("_row.*", F.col("_shard").cast("int").alias("shard"), (F.col("_before") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=N`` per shard, rows in slot order within each file."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shards_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 40 shards and describe its stored size and content."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = documents(spark, tables_dir).select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_evenly(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
