"""Monthly editions of both marts, each kept as it was published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.marts import DAILY_SUMMARY_SELECT_SQL, FACT_SELECT_SQL, fact_price_observations, route_daily_summary
from farelake.operators.staging import stage_observations, with_staging
from farelake.plans.build import FACT_TABLE, SUMMARY_TABLE
from farelake.sources.lake import publish_table, read_table_at
from farelake.sources.versions import publications, publish_version, published_tables
from farelake.sources.workspace import fresh_dir


def publish_months(bronze: DataFrame, marts_root: str) -> None:
    """Publish both marts once per calendar month with pulls, over all pulls up to its end.

    An observation belongs to its earliest pull. So the staging of a month is that
    of all pulls, up to the month's last first-seen day, and is worked out only once.
    """
    spark = bronze.sparkSession
    staged, path = stage_observations(bronze, keep_raw_json=False), fresh_dir(spark, "staging")
    publish_table(staged, path)
    staging = read_table_at(spark, path, staged.schema)
    months = bronze.select(F.substring("pull_date", 1, 7)).distinct().collect()  # one row per month
    for (month,) in sorted(months):
        so_far = staging.filter(F.date_format("first_seen_pull_date", "yyyy-MM") <= month)
        publish_version(spark, marts_root, month, {FACT_TABLE: fact_price_observations(so_far), SUMMARY_TABLE: route_daily_summary(so_far)})


def describe_versions(spark: SparkSession, marts_root: str) -> DataFrame:
    """Size and last pull day of every published version, and whether readers see it now."""
    versions = publications(spark, marts_root).groupBy("version").agg(F.max("number").alias("number")).collect()  # one row per version
    current = max((r["number"] for r in versions), default=0)
    sizes = []
    for r in versions:
        tables = published_tables(spark, marts_root, r["version"])
        row = [F.lit(r["version"]).alias("version"), F.lit(r["number"] == current).alias("is_current")]
        fact, daily = (tables[t].agg(F.count("*").alias("n"), last.alias("last")) for t, last in (
            (FACT_TABLE, F.lit(None).cast("date")), (SUMMARY_TABLE, F.max("pull_date"))))
        sizes += [fact.select(*row, F.col("n").alias("f"), F.lit(0).alias("s"), "last"), daily.select(*row, F.lit(0).alias("f"), F.col("n").alias("s"), "last")]
    if not sizes:
        return spark.createDataFrame([], "version string, fact_rows long, summary_rows long, last_pull_date date, is_current boolean")
    return reduce(DataFrame.unionByName, sizes).groupBy("version").agg(
        F.sum("f").alias("fact_rows"), F.sum("s").alias("summary_rows"), F.max("last").alias("last_pull_date"), F.first("is_current").alias("is_current")
    )


def publish_mart_versions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the marts of the stored bronze table month by month and describe what readers can open."""
    from farelake.sources.tables import bronze_fares

    root = fresh_dir(spark, "marts")
    publish_months(bronze_fares(spark, tables_dir), root)
    return describe_versions(spark, root)


PUBLISH_MART_VERSIONS_SQL = with_staging(f"""
, fact AS ({FACT_SELECT_SQL}), daily AS ({DAILY_SUMMARY_SELECT_SQL}),
months AS (SELECT DISTINCT substring(pull_date, 1, 7) AS version FROM bronze_fares)
SELECT version,
       (SELECT count(*) FROM fact WHERE strftime(first_seen_pull_date, '%Y-%m') <= version) AS fact_rows,
       (SELECT count(*) FROM daily WHERE strftime(pull_date, '%Y-%m') <= version) AS summary_rows,
       (SELECT max(pull_date) FROM daily WHERE strftime(pull_date, '%Y-%m') <= version) AS last_pull_date,
       version = (SELECT max(version) FROM months) AS is_current
FROM months
""")
