"""Results of data checks, kept per day of a table, so that a gate scans only days that changed.

The results are lines of a small log in the table's own folder. Whoever changes
a day says so first with :func:`forget_days`; a job that stops half-way therefore
leaves a day that will be checked again, never an outdated result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.quality import Check
from farelake.sources.lake import read_if_written

#: A line without a check name withdraws the day's earlier results.
RESULTS = "day string, number long, check_name string, failures long, bad_values array<string>"


def _log(spark: SparkSession, table_root: str) -> tuple[DataFrame, int]:
    """All lines, and the number of the last entry; 0 if there is none."""
    lines = read_if_written(spark, f"{table_root}/_checks", RESULTS)
    return lines, lines.agg(F.max("number")).first()[0] or 0


def forget_days(spark: SparkSession, table_root: str, days: Sequence[str]) -> None:
    """Withdraw the results of days that are about to change."""
    _, last = _log(spark, table_root)
    if last and days:
        lines = spark.createDataFrame([(day, last + 1, None, None, None) for day in days], RESULTS)
        lines.coalesce(1).write.mode("append").parquet(f"{table_root}/_checks")


def _result(check: Check) -> Column:
    """Violating rows of a day, or its distinct bad values, since those of several days can be the same."""
    by_value = check.distinct_of is not None
    bad = F.collect_set(F.when(check.violation, F.col(check.distinct_of)).cast("string")) if by_value else F.lit(None)
    return F.struct(
        F.lit(check.name).alias("check_name"), (F.lit(None) if by_value else check.failures()).cast("long").alias("failures"),
        bad.cast("array<string>").alias("bad_values"),
    )


def check_changed_days(table: DataFrame, table_root: str, day_column: str, checks: Sequence[Check]) -> dict[str, int]:
    """Failures of every check over the whole ``table``, of which only days without results are read.

    ``table`` is partitioned by ``day_column`` below ``table_root``.
    """
    spark, day = table.sparkSession, F.col(day_column)
    lines, last = _log(spark, table_root)
    newest = F.max_by("check_name", "number").isNotNull().alias("known")
    known = {r["day"] for r in lines.groupBy("day").agg(newest).filter("known").collect()}  # one row per day
    present = {r[0] and str(r[0]) for r in table.select(day_column).distinct().collect()}
    if unknown := present - known:
        wanted = day.cast("string").isin([d for d in unknown if d is not None])
        if None in unknown:
            wanted = F.coalesce(wanted, F.lit(False)) | day.isNull()
        found = table.filter(wanted).groupBy(day.cast("string").alias("day")).agg(F.array(*map(_result, checks)).alias("results"))
        found.select("day", F.lit(last + 1).cast("long").alias("number"), F.inline("results")).coalesce(1).write.mode("append").parquet(
            f"{table_root}/_checks")
        lines, _ = _log(spark, table_root)
    latest = lines.groupBy("day").agg(F.max("number").alias("latest")).withColumnRenamed("day", "of")
    current = lines.join(latest, lines["day"].eqNullSafe(latest["of"]) & (F.col("number") == F.col("latest")))
    merged = current.select("check_name", "failures", F.explode_outer("bad_values").alias("bad")).groupBy("check_name").agg(
        (F.coalesce(F.sum("failures"), F.lit(0)) + F.count_distinct("bad")).alias("failures"))
    counts = {r["check_name"]: r["failures"] for r in merged.collect()}  # one row per check
    return {c.name: counts.get(c.name, 0) for c in checks}
