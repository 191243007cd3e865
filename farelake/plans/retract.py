"""Withdrawing pull days that turned out to be faulty."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.marts import DAILY_SUMMARY_SELECT_SQL
from farelake.operators.staging import stage_observations_sql
from farelake.plans.build import SUMMARY_TABLE
from farelake.plans.incremental import (
    STAGING_PARTITION,
    days_to_refresh,
    read_staging_table,
    refresh_mart_days,
    refresh_staging_days,
    remember_days,
    write_persisted_tables,
)
from farelake.plans.ingest import seed_lake
from farelake.schemas import DEDUP_KEY
from farelake.sources.lake import empty_days, read_bronze
from farelake.sources.workspace import cut_lineage, fresh_dir

#: Days whose pulls are known to be faulty.
FAULTY_DAYS = ("2026-07-04", "2026-07-05", "2026-08-18")
ROW = ["origin", "destination", "pull_date"]


def _persisted(spark: SparkSession, staging_root: str, marts_root: str, days: list[str]) -> tuple[DataFrame, DataFrame]:
    """Observation keys and summary figures of the given first-seen days, as stored now."""
    keys = read_staging_table(spark, staging_root).filter(F.col(STAGING_PARTITION).isin(days))
    figures = spark.read.parquet(f"{marts_root}/{SUMMARY_TABLE}").filter(F.col("pull_date").isin(days))
    return (
        cut_lineage(keys.select(*DEDUP_KEY, F.col(STAGING_PARTITION).alias("pull_date"))),
        cut_lineage(figures.select(*ROW, "observations", "min_price")),
    )


def retract_pull_days(
    spark: SparkSession, days: Sequence[str], lake_root: str, staging_root: str, marts_root: str
) -> DataFrame:
    """Take pull days out of the lake, staging and both marts, as if they had never been pulled.

    Observations that other days saw too move to the earliest of those; the rest
    vanish. Only the first-seen days that this can change are rewritten. A job
    that stops half-way is completed by running it, or the daily job, again.

    Returns the summary rows whose observations differ: ``change`` is added,
    removed or changed, beside the figures before and after. Days without rows
    change nothing.
    """
    held = read_bronze(spark, lake_root).filter(F.col("pull_date").isin(*days)).select("pull_date").distinct()
    present = [r[0] for r in held.collect()]
    remember_days(spark, lake_root, marts_root, present)
    empty_days(spark, lake_root, present)
    lake_now = read_bronze(spark, lake_root)
    touched = days_to_refresh(lake_now, marts_root)
    keys_before, before = _persisted(spark, staging_root, marts_root, touched)
    refresh_staging_days(lake_now, staging_root, touched)
    refresh_mart_days(read_staging_table(spark, staging_root), marts_root, touched)
    keys_after, after = _persisted(spark, staging_root, marts_root, touched)

    # An observation stays only if both sides hold it on the same first-seen day.
    moved = keys_before.unionByName(keys_after).groupBy(*DEDUP_KEY, "pull_date").count().filter("count = 1").select(*ROW).distinct()
    both = moved.join(before.withColumnsRenamed({"observations": "observations_before", "min_price": "min_price_before"}), ROW, "left").join(
        after.withColumnsRenamed({"observations": "observations_after", "min_price": "min_price_after"}), ROW, "left")
    change = F.when(F.col("observations_before").isNull(), "added").when(F.col("observations_after").isNull(), "removed").otherwise("changed")
    return both.select(*ROW, change.alias("change"), "observations_before", "observations_after", "min_price_before", "min_price_after")


def retract_pull_days_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build lake, staging and marts from the stored bronze table, then withdraw its faulty days."""
    from farelake.sources.tables import bronze_fares

    lake, staging, marts = fresh_dir(spark, "lake"), fresh_dir(spark, "staging"), fresh_dir(spark, "marts")
    seed_lake(bronze_fares(spark, tables_dir), lake)
    write_persisted_tables(read_bronze(spark, lake), staging, marts)
    return retract_pull_days(spark, FAULTY_DAYS, lake, staging, marts)


def _retraction_sql() -> str:
    summary = DAILY_SUMMARY_SELECT_SQL
    key = ", ".join(DEDUP_KEY)
    return f"""
WITH clean AS (SELECT * FROM bronze_fares WHERE pull_date NOT IN {FAULTY_DAYS}),
old AS ({stage_observations_sql()}), new AS ({stage_observations_sql(source="clean")}),
old_daily AS (WITH staging AS (SELECT * FROM old) {summary}), new_daily AS (WITH staging AS (SELECT * FROM new) {summary}),
o AS (SELECT {key}, first_seen_pull_date AS pull_date FROM old), n AS (SELECT {key}, first_seen_pull_date AS pull_date FROM new),
moved AS (
    SELECT DISTINCT origin, destination, pull_date FROM ((SELECT * FROM o EXCEPT SELECT * FROM n) UNION ALL (SELECT * FROM n EXCEPT SELECT * FROM o))
)
SELECT origin, destination, pull_date,
       CASE WHEN b.observations IS NULL THEN 'added' WHEN a.observations IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.observations AS observations_before, a.observations AS observations_after,
       b.min_price AS min_price_before, a.min_price AS min_price_after
FROM moved LEFT JOIN old_daily b USING (origin, destination, pull_date) LEFT JOIN new_daily a USING (origin, destination, pull_date)
"""


RETRACT_PULL_DAYS_SQL = _retraction_sql()
