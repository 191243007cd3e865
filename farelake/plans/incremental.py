"""Incremental maintenance of staging and the daily summary.

Both tables are partitioned by the first-seen pull day, because that is the
only thing a new pull day can change about an existing observation: an
earlier day arriving late can move an observation's first sighting
earlier, and a replaced day can add or withdraw sightings. Each refresh
works out which first-seen days can have changed and rewrites only those
partitions; everything else stays as written.

Observation keys are matched NULL-safely (``<=>``), which Spark still plans
as an equi-join on the key columns.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.operators.marts import route_daily_summary
from farelake.operators.staging import stage_observations, stage_typed, type_observations
from farelake.plans.check_log import check_changed_days, forget_days
from farelake.schemas import BRONZE, DEDUP_KEY, STAGING, STAGING_COLUMNS
from farelake.sources.lake import gathered, read_bronze, read_if_written
from farelake.sources.workspace import cut_lineage

STAGING_PARTITION = "first_seen_pull_date"
SUMMARY_PARTITION = "pull_date"
MOST_STRETCHES = 50
PENDING_DAYS = "pull_date string"


def _keys_match(left: DataFrame, right: DataFrame, how: str, keys=DEDUP_KEY) -> DataFrame:
    """Semi or anti join of ``left`` with ``right`` on the observation key, NULL matching NULL."""
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_k_{k}"]) for k in keys])
    return left.join(r, cond, how)


@dataclass(frozen=True)
class FoundDays:
    """The days on which some observations were found, as stretches of days, and whether any has none.

    A stretch is its first day and the day after its last.
    """

    stretches: tuple[tuple[dt.date, dt.date], ...]
    undated: bool


def _found_days(keys: DataFrame) -> FoundDays:
    """Days of ``found_at`` among observation keys; one row per day reaches the driver.

    Neighbouring days form one stretch. Beyond ``MOST_STRETCHES`` those with the
    smallest gaps between them are joined, so that filters stay short.
    """
    days = [r[0] for r in keys.select(F.to_date("found_at")).distinct().collect()]
    stretches: list[tuple[dt.date, dt.date]] = []
    for day in sorted(d for d in days if d is not None):
        after = day + dt.timedelta(days=1)
        if stretches and stretches[-1][1] == day:
            stretches[-1] = stretches[-1][0], after
        else:
            stretches.append((day, after))
    while len(stretches) > MOST_STRETCHES:
        gaps = [b[0] - a[1] for a, b in zip(stretches, stretches[1:], strict=False)]
        at = gaps.index(min(gaps))
        stretches[at:at + 2] = [(stretches[at][0], stretches[at + 1][1])]
    return FoundDays(tuple(stretches), None in days)


def _found_near(df: DataFrame, days: FoundDays) -> DataFrame:
    """Rows whose ``found_at``, typed or still text, could equal a key's.

    Every sighting of an observation carries the same ``found_at``, so no sighting
    is lost. As plain ranges of a stored column the days also let Parquet skip files and
    row groups by their statistics. Valid texts begin with the day, so they sort like it.
    """
    c, kind = F.col("found_at"), df.schema["found_at"].dataType
    # Bounds travel as text so no session time zone is applied to them.
    bound = lambda day: F.lit(day.isoformat()).cast(kind)
    near = [(c >= bound(first)) & (c < bound(after)) for first, after in days.stretches]
    return df.filter(reduce(lambda a, b: a | b, near, c.isNull() if days.undated else F.lit(False)))


def _write_partitions(df: DataFrame, root: str, column: str, values: list[str], schema: StructType) -> None:
    """Replace the listed partitions of a table with ``df``'s rows, emptying those without rows.

    ``df`` must already be materialised when it was read from ``root``.
    """
    spark = df.sparkSession
    forget_days(spark, root, values)
    present = {str(r[0]) for r in df.select(column).distinct().collect()}
    if present:
        (
            gathered(df, column).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(root)
        )
    empty = spark.createDataFrame([], StructType([f for f in schema.fields if f.name != column]))
    for v in values:
        if v not in present:
            empty.coalesce(1).write.mode("overwrite").parquet(f"{root}/{column}={v}")


def read_staging_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(STAGING).parquet(root).select(*STAGING_COLUMNS)


def write_staging_table(staging: DataFrame, root: str) -> None:
    gathered(staging.select(*STAGING_COLUMNS), STAGING_PARTITION).write.mode("overwrite").partitionBy(STAGING_PARTITION).parquet(root)


def merge_pull_day(spark: SparkSession, root: str, day_rows: DataFrame, pull_date: str) -> list[str]:
    """Upsert one pull day's bronze rows into the persisted staging table.

    A new key is inserted under ``pull_date``; a key already first seen on
    or before that day is left alone; a key first seen later moves to
    ``pull_date``, so only the partitions it leaves are rewritten. Returns
    those rewritten first-seen days.
    """
    day = F.lit(pull_date).cast("date")
    # One day's staged rows, used by both the insert and the move step.
    batch = cut_lineage(stage_observations(day_rows))
    table = read_staging_table(spark, root)

    found = _found_days(batch)
    near = _found_near(table, found)

    forget_days(spark, root, [pull_date])
    inserts = _keys_match(batch, near.filter(F.col(STAGING_PARTITION) <= day), "left_anti")
    gathered(inserts.select(*STAGING_COLUMNS), STAGING_PARTITION).write.mode("append").partitionBy(STAGING_PARTITION).parquet(root)

    later = table.filter(F.col(STAGING_PARTITION) > day)
    moved_from = sorted(
        str(r[0])
        for r in _keys_match(_found_near(later, found), batch, "left_semi")
        .select(STAGING_PARTITION).distinct().collect()
    )
    if moved_from:
        keep = _keys_match(
            later.filter(F.col(STAGING_PARTITION).isin(moved_from)), batch, "left_anti"
        )
        keep = cut_lineage(keep.select(*STAGING_COLUMNS))
        _write_partitions(keep, root, STAGING_PARTITION, moved_from, STAGING)
    return moved_from


def merge_pulls_into_staging(
    spark: SparkSession, bronze: DataFrame, root: str, initial_through: str, order: str = "desc"
) -> DataFrame:
    """Build staging from pulls up to ``initial_through``, then merge every later day alone."""
    write_staging_table(
        stage_observations(bronze.filter(F.col("pull_date") <= initial_through)), root
    )
    later = sorted(
        (r[0] for r in bronze.filter(F.col("pull_date") > initial_through)
         .select("pull_date").distinct().collect()),
        reverse=(order == "desc"),
    )
    for d in later:
        merge_pull_day(spark, root, bronze.filter(F.col("pull_date") == d), d)
    return read_staging_table(spark, root)


# --------------------------------------------------------------------------
# Daily summary refresh after landed runs replace pull days.


def _stageable(bronze: DataFrame) -> DataFrame:
    """Typed rows of ``bronze`` that staging would keep."""
    return type_observations(bronze).filter(~F.col("_quarantined"))


def _first_seen(keys_with_day: DataFrame) -> DataFrame:
    return keys_with_day.groupBy(*DEDUP_KEY).agg(F.min("pull_date").alias("first_seen"))


def affected_summary_days(lake_now: DataFrame, old_rows: DataFrame, replaced_days: list[str]) -> list[str]:
    """First-seen days whose summary rows a replacement of ``replaced_days`` can change.

    An observation sighted on a replaced day, before or after the
    replacement, may have its first sighting moved, so both its old and its
    new first-seen day are recomputed. Days not replaced are identical
    before and after, and contribute the same sightings to both.
    """
    replaced = F.col("pull_date").isin(replaced_days)
    old_keys = _stageable(old_rows.filter(replaced)).select(*DEDUP_KEY, "pull_date")
    new_keys = _stageable(lake_now.filter(replaced)).select(*DEDUP_KEY, "pull_date")
    touched = cut_lineage(old_keys.unionByName(new_keys))
    found = _found_days(touched)
    unchanged = _keys_match(
        _stageable(_found_near(lake_now.filter(~replaced), found)).select(*DEDUP_KEY, "pull_date"),
        touched,
        "left_semi",
    )
    old_first = _first_seen(unchanged.unionByName(old_keys))
    new_first = _first_seen(unchanged.unionByName(new_keys))
    days = old_first.select("first_seen").unionByName(new_first.select("first_seen")).distinct()
    return sorted(str(r[0]) for r in days.collect() if r[0] is not None)


def refresh_summary_days(lake_now: DataFrame, summary_root: str, days: list[str]) -> None:
    """Recompute the daily summary rows of the given first-seen days over the whole lake.

    Only observations sighted on one of those days can be first seen on
    it; they are restaged over all their sightings, so first-seen days
    stay those of a full rebuild.
    """
    if not days:
        return
    on_days = cut_lineage(
        type_observations(lake_now.filter(F.col("pull_date").isin(days)))
        .filter(~F.col("_quarantined"))
        .select(*DEDUP_KEY)
    )
    typed = type_observations(_found_near(lake_now, _found_days(on_days)))
    staging = stage_typed(_keys_match(typed, on_days, "left_semi"), keep_raw_json=False)
    summary = route_daily_summary(staging.filter(F.col(STAGING_PARTITION).isin(days)))
    summary = cut_lineage(summary)
    _write_partitions(summary, summary_root, SUMMARY_PARTITION, days, summary.schema)


def read_summary_table(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(root).select(*[f.name for f in schema.fields])


def incremental_mart_refresh(
    spark: SparkSession, responses: DataFrame, lake_root: str, manifest_root: str, summary_root: str
) -> list[str]:
    """Apply landed runs, then refresh only the daily summary days they can change.

    Returns the first-seen days that were recomputed.
    """
    from farelake.plans.ingest import apply_landed_runs

    landed = [r[0] for r in responses.select("pull_date").distinct().collect()]
    old_rows = cut_lineage(read_bronze(spark, lake_root).filter(F.col("pull_date").isin(landed)))
    result = apply_landed_runs(spark, responses, lake_root, manifest_root)
    lake_now = read_bronze(spark, lake_root)
    days = affected_summary_days(lake_now, old_rows, result.replaced_days)
    refresh_summary_days(lake_now, summary_root, days)
    return days


# --------------------------------------------------------------------------
# Jobs over the stored tables.

# Pulls up to this day form the initial staging table; later days are merged.
INITIAL_STAGING_THROUGH = "2026-08-15"


def merge_pulls_into_staging_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build staging through the initial day, then merge later days newest first."""
    from farelake.sources.tables import bronze_fares
    from farelake.sources.workspace import fresh_dir

    return merge_pulls_into_staging(
        spark, bronze_fares(spark, tables_dir), fresh_dir(spark, "staging"), INITIAL_STAGING_THROUGH
    )


def incremental_mart_refresh_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary over ``bronze_fares``, refreshed after applying the landed ``fare_responses``."""
    from farelake.plans.ingest import seed_lake
    from farelake.sources.tables import bronze_fares, fare_responses
    from farelake.sources.workspace import fresh_dir

    lake, summary_root = fresh_dir(spark, "lake"), fresh_dir(spark, "daily-summary")
    seed_lake(bronze_fares(spark, tables_dir), lake)
    initial = route_daily_summary(stage_observations(read_bronze(spark, lake), keep_raw_json=False))
    initial.write.partitionBy(SUMMARY_PARTITION).parquet(summary_root)
    incremental_mart_refresh(
        spark, fare_responses(spark, tables_dir), lake, fresh_dir(spark, "manifests"), summary_root
    )
    return read_summary_table(spark, summary_root, initial.schema)


def _oracles():
    from farelake.operators.marts import DAILY_SUMMARY_SELECT_SQL
    from farelake.operators.staging import STAGE_OBSERVATIONS_SQL, with_staging
    from farelake.plans.build import refreshed_lake_cte

    refreshed = with_staging(
        f", daily AS ({DAILY_SUMMARY_SELECT_SQL})\nSELECT * FROM daily",
        source="lake",
        prelude=refreshed_lake_cte(),
    )
    return STAGE_OBSERVATIONS_SQL, refreshed


# Both incremental results must equal a full rebuild, so their DuckDB
# statements are the full-rebuild statements.
MERGE_PULLS_INTO_STAGING_SQL, INCREMENTAL_MART_REFRESH_SQL = _oracles()


# --------------------------------------------------------------------------
# The daily job over persisted tables, touching only affected partitions.


def refresh_staging_days(lake_now: DataFrame, staging_root: str, days: list[str]) -> None:
    """Recompute the persisted staging rows first seen on the given days and replace those partitions.

    Like :func:`refresh_summary_days`, observations sighted on one of the
    days are restaged over all their sightings; rows first seen elsewhere
    are unaffected by construction of ``days``.
    """
    if not days:
        return
    on_days = cut_lineage(
        type_observations(lake_now.filter(F.col("pull_date").isin(days)))
        .filter(~F.col("_quarantined"))
        .select(*DEDUP_KEY)
    )
    typed = type_observations(_found_near(lake_now, _found_days(on_days)))
    staged = stage_typed(_keys_match(typed, on_days, "left_semi"))
    rows = cut_lineage(staged.filter(F.col(STAGING_PARTITION).isin(days)).select(*STAGING_COLUMNS))
    _write_partitions(rows, staging_root, STAGING_PARTITION, days, STAGING)


def remember_days(spark: SparkSession, lake_root: str, marts_root: str, days: list[str]) -> None:
    """List pull days that are about to change, with their old rows, beside the marts.

    The list lasts until both marts are up to date, so work that stops half-way is taken up by the next run.
    """
    old = read_bronze(spark, lake_root).filter(F.col("pull_date").isin(days)).withColumn("raw_json", F.lit(""))
    gathered(old, "pull_date").write.mode("append").parquet(f"{marts_root}/_pending_rows")
    spark.createDataFrame([(d,) for d in days], PENDING_DAYS).write.mode("append").parquet(f"{marts_root}/_pending_days")


def days_to_refresh(lake_now: DataFrame, marts_root: str) -> list[str]:
    """First-seen days that the listed pull days can have changed."""
    spark = lake_now.sparkSession
    days = sorted(r[0] for r in read_if_written(spark, f"{marts_root}/_pending_days", PENDING_DAYS).distinct().collect())
    return affected_summary_days(lake_now, read_if_written(spark, f"{marts_root}/_pending_rows", BRONZE), days) if days else []


def refresh_mart_days(staging: DataFrame, marts_root: str, days: list[str]) -> None:
    """Replace the given first-seen days of both marts, then empty the list of changed pull days."""
    from farelake.operators.marts import fact_price_observations
    from farelake.plans.build import FACT_TABLE, SUMMARY_TABLE

    if days:
        touched = staging.filter(F.col(STAGING_PARTITION).isin(days))
        fact = cut_lineage(fact_price_observations(touched))
        _write_partitions(fact, f"{marts_root}/{FACT_TABLE}", STAGING_PARTITION, days, fact.schema)
        summary = cut_lineage(route_daily_summary(touched))
        _write_partitions(summary, f"{marts_root}/{SUMMARY_TABLE}", SUMMARY_PARTITION, days, summary.schema)
    for name, schema in (("_pending_days", PENDING_DAYS), ("_pending_rows", BRONZE)):
        staging.sparkSession.createDataFrame([], schema).write.mode("overwrite").parquet(f"{marts_root}/{name}")


def incremental_daily_refresh(
    spark: SparkSession,
    responses: DataFrame,
    lake_root: str,
    manifest_root: str,
    staging_root: str,
    marts_root: str,
    manifest_days: list[str] | None = None,
):
    """The daily job for a large lake: ingest, refresh affected staging days, gate, refresh marts.

    Staging, the fact table and the daily summary are persisted, all
    partitioned by first-seen pull day. Only the first-seen days the landed
    runs can change are recomputed and checked; results of the other days are
    kept beside the tables. Only if all six staging checks pass are the same
    partitions of both marts replaced.

    Before the lake changes, the landed days and their old rows are added to a
    list of pending work beside the marts. It is emptied once the marts are
    written, so days held back by a failed gate, or left over from a run that
    stopped, are refreshed by the next run that passes.
    Returns ``(report, recomputed_days)``.
    """
    from farelake.operators.quality import fact_checks, staging_checks, summary_checks
    from farelake.plans.build import FACT_TABLE, REPORT_SCHEMA, SUMMARY_TABLE, _status
    from farelake.plans.ingest import apply_landed_runs

    landed = [r[0] for r in responses.select("pull_date").distinct().collect()]
    remember_days(spark, lake_root, marts_root, landed)
    apply_landed_runs(spark, responses, lake_root, manifest_root, manifest_days)
    lake_now = read_bronze(spark, lake_root)
    days = days_to_refresh(lake_now, marts_root)
    refresh_staging_days(lake_now, staging_root, days)

    staging = read_staging_table(spark, staging_root)
    gate = check_changed_days(staging, staging_root, STAGING_PARTITION, staging_checks())
    rows = [("staging", c.name, gate[c.name], _status(gate[c.name])) for c in staging_checks()]
    checks = [(FACT_TABLE, c) for c in fact_checks()] + [(SUMMARY_TABLE, c) for c in summary_checks()]
    if all(v == 0 for v in gate.values()):
        refresh_mart_days(staging, marts_root, days)
        results = {}
        for table, day in ((FACT_TABLE, STAGING_PARTITION), (SUMMARY_TABLE, SUMMARY_PARTITION)):
            root = f"{marts_root}/{table}"
            results |= check_changed_days(spark.read.parquet(root), root, day, [c for t, c in checks if t == table])
        rows += [("mart", c.name, results[c.name], _status(results[c.name])) for _, c in checks]
    else:
        rows += [("mart", c.name, None, "skipped") for _, c in checks]
    return spark.createDataFrame(rows, REPORT_SCHEMA), days


def write_persisted_tables(bronze: DataFrame, staging_root: str, marts_root: str) -> None:
    """Initial full build of the persisted staging table and marts, partitioned by first-seen day."""
    from farelake.operators.marts import fact_price_observations
    from farelake.plans.build import FACT_TABLE, SUMMARY_TABLE

    write_staging_table(stage_observations(bronze), staging_root)
    staging = read_staging_table(bronze.sparkSession, staging_root)
    gathered(fact_price_observations(staging), STAGING_PARTITION).write.partitionBy(STAGING_PARTITION).parquet(f"{marts_root}/{FACT_TABLE}")
    gathered(route_daily_summary(staging), SUMMARY_PARTITION).write.partitionBy(SUMMARY_PARTITION).parquet(f"{marts_root}/{SUMMARY_TABLE}")


def incremental_daily_refresh_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist staging and marts for ``bronze_fares``, then apply ``fare_responses`` incrementally."""
    from farelake.plans.ingest import seed_lake
    from farelake.sources.tables import bronze_fares, fare_responses
    from farelake.sources.workspace import fresh_dir

    lake, staging_root, marts_root = fresh_dir(spark, "lake"), fresh_dir(spark, "staging"), fresh_dir(spark, "marts")
    seed_lake(bronze_fares(spark, tables_dir), lake)
    write_persisted_tables(read_bronze(spark, lake), staging_root, marts_root)
    report, _ = incremental_daily_refresh(
        spark, fare_responses(spark, tables_dir), lake, fresh_dir(spark, "manifests"), staging_root, marts_root
    )
    return report


def _daily_refresh_statement() -> str:
    from farelake.plans.build import DAILY_REFRESH_SQL

    return DAILY_REFRESH_SQL


# The incremental daily job must report exactly what the full daily job reports.
INCREMENTAL_DAILY_REFRESH_SQL = _daily_refresh_statement()
