"""What missed pulls would have collected, from the pulls around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import parse_date
from farelake.operators.sizing import broadcast_if_small
from farelake.operators.staging import stage_observations, with_staging
from farelake.plans.build import refreshed_lake_cte
from farelake.plans.ingest import apply_landed_runs, seed_lake
from farelake.sources.lake import read_bronze
from farelake.sources.versions import publish_version, published_tables
from farelake.sources.workspace import fresh_dir

#: The hour at which the daily pull runs. It is served what was seen in the 48 hours before.
PULL_HOUR = 15
RECOVERED = "recovered_observations"


def missed_pulls(bronze: DataFrame) -> DataFrame:
    """``origin, destination, missed_date``: days without rows between a route's first and last pull.

    Days on which no run took place count too. A route's days are gathered in one
    row, which the calendar bounds.
    """
    pulled = bronze.groupBy(
        F.col("origin_requested").alias("origin"), F.col("destination_requested").alias("destination")
    ).agg(F.collect_set(parse_date("pull_date")).alias("days")).filter(F.size("days") > 0)
    calendar = F.sequence(F.array_min("days"), F.array_max("days"))
    return pulled.select("origin", "destination", F.explode(F.array_except(calendar, "days")).alias("missed_date"))


def recover_missed_pulls(bronze: DataFrame) -> DataFrame:
    """The observations that each missed pull would have been served, whichever pull saw them.

    An observation is served by exactly two daily pulls: the first one after it
    was seen, and the next. So it meets the missed days by equality, not by a range
    of times. Observations without a time of sighting are never recovered.
    """
    staging = stage_observations(bronze, keep_raw_json=False).filter(F.col("found_at").isNotNull())
    day = F.to_date("found_at")
    after_pull = F.col("found_at") > F.date_trunc("day", "found_at").cast("timestamp_ntz") + F.expr(f"INTERVAL {PULL_HOUR} HOURS")
    first = F.date_add(day, after_pull.cast("int"))
    served = staging.withColumn("missed_date", F.explode(F.array(first, F.date_add(first, 1))))
    return served.join(broadcast_if_small(missed_pulls(bronze)), ["origin", "destination", "missed_date"]).select(
        "origin", "destination", "missed_date", "depart_date", "found_at", "price", "stops", "first_seen_pull_date")


def store_recovered(spark: SparkSession, lake_root: str, recovered_root: str) -> DataFrame:
    """Recover the missed pulls of a lake into a table of their own, and return it as stored.

    The lake is only read. A later call replaces the table as a whole, so days that have
    been pulled since are no longer in it.
    """
    publish_version(spark, recovered_root, "latest", {RECOVERED: recover_missed_pulls(read_bronze(spark, lake_root))})
    return published_tables(spark, recovered_root)[RECOVERED]


def recover_missed_pulls_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stored runs to a lake of the stored bronze table, then fill its gaps."""
    from farelake.sources.tables import bronze_fares, fare_responses

    lake = fresh_dir(spark, "lake")
    seed_lake(bronze_fares(spark, tables_dir), lake)
    apply_landed_runs(spark, fare_responses(spark, tables_dir), lake, fresh_dir(spark, "manifests"))
    return store_recovered(spark, lake, fresh_dir(spark, "recovered"))


RECOVER_MISSED_PULLS_SQL = with_staging(
    """
, pulled AS (SELECT DISTINCT origin_requested AS origin, destination_requested AS destination, CAST(pull_date AS DATE) AS day FROM lake),
spans AS (SELECT origin, destination, min(day) AS first_day, max(day) AS last_day FROM pulled GROUP BY origin, destination),
calendar AS (SELECT origin, destination, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
gaps AS (SELECT * FROM calendar EXCEPT SELECT * FROM pulled)
SELECT origin, destination, day AS missed_date, depart_date, found_at, price, stops, first_seen_pull_date
FROM gaps JOIN staging USING (origin, destination)
WHERE found_at > day + INTERVAL 15 HOUR - INTERVAL 48 HOUR AND found_at <= day + INTERVAL 15 HOUR
""",
    source="lake", prelude=refreshed_lake_cte(),
)
