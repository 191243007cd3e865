"""Join-side sizing and distributed numbering helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.sources.workspace import cut_lineage

# Largest row count we are willing to ship to every executor.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap for a
    big input; above the bound the side is left to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


#: Rows of a join's left side that may meet one key's right side in a single task.
ROWS_PER_SHARE = 1_000


def join_shared(left: DataFrame, right: DataFrame, keys: list[str], spread_by: list[str], rows_per_share: int = ROWS_PER_SHARE) -> DataFrame:
    """Inner join in which the rows of a frequent key are shared out over several tasks.

    The left rows of such a key are split by a hash of ``spread_by``, and its
    right rows are repeated for each share. Other keys are joined as they are, and
    the result is that of a plain join.
    """
    counts = left.groupBy(*keys).agg(F.ceil(F.count("*") / rows_per_share).cast("int").alias("_shares"))
    frequent = broadcast_if_small(cut_lineage(counts.filter("_shares > 1")))
    shares = F.coalesce("_shares", F.lit(1))
    split = left.join(frequent, keys, "left").withColumn("_share", F.pmod(F.xxhash64(*spread_by), shares).cast("int"))
    repeated = right.join(frequent, keys, "left").withColumn("_share", F.explode(F.sequence(F.lit(0), shares - 1)))
    return split.drop("_shares").join(repeated.drop("_shares"), [*keys, "_share"]).drop("_share")


def global_row_number(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add a gap-free 1-based ``_pos`` following ``order`` without a single-task window.

    Rows are range-partitioned on the order and sorted within each
    partition; ``monotonically_increasing_id`` then encodes (partition,
    position-in-partition). A per-partition count table, one row per
    partition, turns that into global offsets. The input is checkpointed
    first so both passes see the same partitioning.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    )
    ranged = cut_lineage(ranged)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # One row per partition, so the offsets table is bounded by ``n``.
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("_pos", F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_mid", "_part", "_local", "_offset")
    )
