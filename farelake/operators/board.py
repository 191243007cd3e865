"""The board of trips on sale now, each beside its own recorded history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import parse_date
from farelake.operators.quality import PRICE_CEILING, PRICE_FLOOR

TRIP = ["origin", "destination", "currency", "depart_date"]


def trip_fare_board(bronze: DataFrame) -> DataFrame:
    """One row per trip (route, currency and departure day) with a fare in the latest pull.

    ``current_low`` is its least fare there. The other columns compare it with
    the least fares of earlier pulls: how many there were, how many were lower,
    their extremes and the change since the last of them. Departures before the latest
    pull are never read beyond their date column's statistics.
    """
    latest = bronze.agg(F.max("pull_date")).first()[0]
    now = F.lit(latest)
    # Valid dates sort like their text, so this filter reaches the scan.
    ahead = bronze.filter((F.col("depart_date") >= now) & (F.col("value") > PRICE_FLOOR) & (F.col("value") <= PRICE_CEILING))
    lows = ahead.select(
        F.col("origin_requested").alias("origin"), F.col("destination_requested").alias("destination"), "currency",
        parse_date("depart_date").alias("depart_date"), "pull_date", "value",
    ).filter("depart_date IS NOT NULL").groupBy(*TRIP, "pull_date").agg(F.min("value").alias("low"))
    earlier = F.when(F.col("pull_date") < now, F.struct("pull_date", "low"))
    # At most one entry per pull day before the departure.
    trips = lows.groupBy(*TRIP).agg(F.max(F.when(F.col("pull_date") == now, F.col("low"))).alias("current_low"), F.collect_list(earlier).alias("past"))
    past = F.col("past.low")
    return trips.filter("current_low IS NOT NULL").select(
        *TRIP, F.date_diff("depart_date", F.to_date(now)).alias("days_to_departure"), "current_low",
        F.size("past").cast("long").alias("days_seen"),
        F.size(F.filter(past, lambda low: low < F.col("current_low"))).cast("long").alias("days_cheaper"),
        F.array_min(past).alias("lowest_before"), F.array_max(past).alias("highest_before"),
        (F.col("current_low") - F.array_max("past")["low"]).alias("change"),
    )


def trip_fare_board_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board of the last stored pull."""
    from farelake.sources.tables import bronze_fares

    return trip_fare_board(bronze_fares(spark, tables_dir))


TRIP_FARE_BOARD_SQL = """
WITH latest AS (SELECT max(pull_date) AS day FROM bronze_fares),
lows AS (
    SELECT origin_requested AS origin, destination_requested AS destination, currency,
           CAST(try_strptime(depart_date, '%Y-%m-%d') AS DATE) AS depart_date, pull_date, min(value) AS low
    FROM bronze_fares
    WHERE value > 0 AND value <= 20000 AND regexp_full_match(depart_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(depart_date, '%Y-%m-%d') IS NOT NULL
    GROUP BY ALL
),
now AS (SELECT lows.* FROM lows, latest WHERE pull_date = day AND depart_date >= CAST(day AS DATE))
SELECT n.origin, n.destination, n.currency, n.depart_date,
       CAST(n.depart_date - CAST(n.pull_date AS DATE) AS INTEGER) AS days_to_departure, n.low AS current_low,
       count(p.low) AS days_seen, count(*) FILTER (WHERE p.low < n.low) AS days_cheaper,
       min(p.low) AS lowest_before, max(p.low) AS highest_before, n.low - arg_max(p.low, p.pull_date) AS change
FROM now n LEFT JOIN lows p ON (p.origin, p.destination, p.currency, p.depart_date) = (n.origin, n.destination, n.currency, n.depart_date)
     AND p.pull_date < n.pull_date
GROUP BY n.origin, n.destination, n.currency, n.depart_date, n.pull_date, n.low
"""
