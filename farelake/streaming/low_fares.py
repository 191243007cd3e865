"""Alerts for trips offered below every fare recorded for them before.

Each micro-batch stores the least fare of every run and trip it holds, in a
folder of its own that a repeated batch replaces. Alerts are read from these
small tables and the history, so a run split over several batches, a batch
repeated after a crash and a restart all give the same alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.columns import parse_date
from farelake.operators.quality import PRICE_CEILING, PRICE_FLOOR
from farelake.operators.responses import RESPONSE_OUTCOMES_CTE, shape_bronze_records, shaped_records_sql
from farelake.schemas import RESPONSES

TRIP = ["origin", "destination", "currency", "depart_date"]
LOWS = "pull_date string, pulled_at_utc string, origin string, destination string, currency string, depart_date date, low double, batch long"


def _lows(bronze: DataFrame, *by: str) -> DataFrame:
    """Least plausible fare of every trip, per ``by``."""
    priced = bronze.filter((F.col("value") > PRICE_FLOOR) & (F.col("value") <= PRICE_CEILING))
    trips = priced.select(
        *by, F.col("origin_requested").alias("origin"), F.col("destination_requested").alias("destination"),
        "currency", parse_date("depart_date").alias("depart_date"), "value",
    )
    return trips.filter("depart_date is not null").groupBy(*by, *TRIP).agg(F.min("value").alias("low"))


def watch_available(spark: SparkSession, landing_dir: str, lows_dir: str, checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Read every landed response file not read yet, then stop."""

    def store(batch: DataFrame, batch_id: int) -> None:
        lows = _lows(shape_bronze_records(batch), "pull_date", "pulled_at_utc").withColumn("batch", F.lit(batch_id))
        lows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(lows_dir)

    reader = spark.readStream.schema(RESPONSES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(landing_dir).writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def trip_low_alerts(spark: SparkSession, lows_dir: str, history: DataFrame) -> DataFrame:
    """One row per run and trip whose least fare is below all of ``history`` and of all earlier runs.

    A trip's first fare is no alert, nor is one that only equals the lowest.
    Fares in different currencies belong to different trips; a trip without
    an origin, destination or currency is like any other.
    """
    runs = spark.read.schema(LOWS).parquet(lows_dir).groupBy("pulled_at_utc", "pull_date", *TRIP).agg(F.min("low").alias("low"))
    # Runs of several days with one stamp do not come before each other. History comes before all.
    at_once = runs.groupBy("pulled_at_utc", *TRIP).agg(
        F.min("low").alias("low"), F.collect_list(F.struct("pull_date", F.col("low").alias("new_low"))).alias("runs")
    )
    past = _lows(history)
    earlier = Window.partitionBy(*TRIP).orderBy(F.asc_nulls_first("pulled_at_utc")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        at_once.unionByName(past, allowMissingColumns=True)
        .withColumn("previous_low", F.min("low").over(earlier))
        .select("pulled_at_utc", *TRIP, "previous_low", F.inline("runs"))
        .filter("new_low < previous_low")
        .select("pull_date", "pulled_at_utc", *TRIP, "previous_low", "new_low")
    )


# The same alerts from all responses at once: every run is compared with every earlier fare.
TRIP_LOW_ALERTS_SQL = f"""
WITH {RESPONSE_OUTCOMES_CTE}, landed AS ({shaped_records_sql(with_position=False)}),
fares AS (
    SELECT pull_date, pulled_at_utc, value, origin_requested AS origin, destination_requested AS destination, currency,
           CAST(try_strptime(depart_date, '%Y-%m-%d') AS DATE) AS day, is_past
    FROM (SELECT *, FALSE AS is_past FROM landed UNION ALL SELECT *, TRUE FROM bronze_fares)
    WHERE value > 0 AND value <= 20000 AND regexp_full_match(depart_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND try_strptime(depart_date, '%Y-%m-%d') IS NOT NULL
),
runs AS (
    SELECT pull_date, pulled_at_utc, origin, destination, currency, day, min(value) AS new_low
    FROM fares WHERE NOT is_past GROUP BY ALL
)
SELECT r.pull_date, r.pulled_at_utc, r.origin, r.destination, r.currency, r.day AS depart_date,
       min(f.value) AS previous_low, r.new_low
FROM runs r JOIN fares f ON f.origin = r.origin AND f.destination = r.destination AND f.currency = r.currency
     AND f.day = r.day AND (f.is_past OR f.pulled_at_utc < r.pulled_at_utc)
GROUP BY ALL HAVING min(f.value) > r.new_low
"""
