"""Marts: the fact table, the daily route summary and the raw route summary.

The fact and the daily summary read staging; the route summary reads raw
bronze, so re-pulled repeats count there on purpose (it measures collection
volume as well as price). Each is one projection or one aggregate, so
Catalyst plans a partial ``HashAggregate`` before the shuffle and the
exchange carries one row per group per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import (
    days_between,
    exact_rounded_mean,
    round_half_away,
    route_key,
    weekday_name,
)
from farelake.operators.staging import with_staging


def drop_stale(staging: DataFrame) -> DataFrame:
    """Keep fares seen on or before their departure day; a NULL side drops the row."""
    return staging.filter(F.col("depart_date") >= F.to_date("found_at"))


def fact_price_observations(staging: DataFrame) -> DataFrame:
    """Non-stale observations with route, nonstop flag, booking window and weekday."""
    return drop_stale(staging).select(
        "origin",
        "destination",
        route_key("origin", "destination").alias("route"),
        "price",
        "currency",
        "depart_date",
        "stops",
        (F.col("stops") == 0).alias("is_nonstop"),
        "found_at",
        "is_daily_aggregate",
        "first_seen_pull_date",
        days_between("depart_date", F.to_date("found_at")).alias("days_before_departure"),
        weekday_name("depart_date").alias("depart_day_of_week"),
    )


def nonstop_aggregates(price: str = "price", stops: str = "stops"):
    """Cheapest nonstop price (NULL if none) and nonstop row count (0 if none)."""
    nonstop = F.col(stops) == 0
    return [
        F.min(F.when(nonstop, F.col(price))).alias("min_price_nonstop"),
        F.count_if(nonstop).alias("nonstop_observations"),
    ]


def route_daily_summary(staging: DataFrame) -> DataFrame:
    """Per route and first-seen pull day: count, extremes, mean, spread, nonstop figures.

    A day that only re-served known fares has no row, because staging
    assigns each observation to the day that first saw it.
    """
    return (
        staging.groupBy("origin", "destination", "first_seen_pull_date")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min("price").alias("min_price"),
            exact_rounded_mean("price", 2).alias("avg_price"),
            F.max("price").alias("max_price"),
            round_half_away(F.stddev_samp("price"), 2).alias("price_stddev"),
            *nonstop_aggregates(),
        )
        .select(
            "origin",
            "destination",
            route_key("origin", "destination").alias("route"),
            F.col("first_seen_pull_date").alias("pull_date"),
            "observations",
            "min_price",
            "avg_price",
            "max_price",
            "price_stddev",
            "min_price_nonstop",
            "nonstop_observations",
        )
    )


def route_summary(bronze: DataFrame) -> DataFrame:
    """Per collected route over every raw row: volume, days collected and price range."""
    return bronze.groupBy(
        F.col("origin_requested").alias("origin"),
        F.col("destination_requested").alias("dest"),
    ).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("pull_date").alias("days_collected"),
        F.min("value").alias("cheapest"),
        exact_rounded_mean("value", 0).alias("avg_price"),
        F.max("value").alias("priciest"),
    )


def rank_routes(summary: DataFrame) -> DataFrame:
    """Cheapest routes first; routes without any price last."""
    return summary.orderBy(F.col("cheapest").asc_nulls_last(), "origin", "dest")


def exact_mean_sql(column: str, places: int) -> str:
    """DuckDB text for a mean rounded half away from zero in exact integer arithmetic.

    Values are summed as whole millionths; ``q = (2|S| + N u) // (2 N u)``
    with ``u = 10^(6 - places)`` is the magnitude rounded at ``places``.
    """
    u = 10 ** (6 - places)
    s = f"sum(CAST(round({column} * 1000000) AS HUGEINT))"
    n = f"count({column})"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) + {n} * {u}) // (2 * {n} * {u})) "
        f"AS DOUBLE) / {10 ** places} END"
    )


# DuckDB SELECT over ``staging`` giving the fact rows.
FACT_SELECT_SQL = """
SELECT origin, destination, origin || '-' || destination AS route, price, currency,
       depart_date, stops, stops = 0 AS is_nonstop, found_at, is_daily_aggregate,
       first_seen_pull_date,
       CAST(depart_date - CAST(found_at AS DATE) AS BIGINT) AS days_before_departure,
       strftime(depart_date, '%A') AS depart_day_of_week
FROM staging
WHERE depart_date >= CAST(found_at AS DATE)
"""

FACT_PRICE_OBSERVATIONS_SQL = with_staging(FACT_SELECT_SQL)

# DuckDB SELECT over ``staging`` giving the daily summary rows.
DAILY_SUMMARY_SELECT_SQL = f"""
SELECT origin, destination, origin || '-' || destination AS route,
       first_seen_pull_date AS pull_date,
       count(*) AS observations,
       min(price) AS min_price,
       {exact_mean_sql("price", 2)} AS avg_price,
       max(price) AS max_price,
       round(stddev_samp(price) * 100) / 100 AS price_stddev,
       min(price) FILTER (WHERE stops = 0) AS min_price_nonstop,
       count(*) FILTER (WHERE stops = 0) AS nonstop_observations
FROM staging
GROUP BY origin, destination, first_seen_pull_date
"""

ROUTE_DAILY_SUMMARY_SQL = with_staging(DAILY_SUMMARY_SELECT_SQL)

ROUTE_SUMMARY_SQL = f"""
SELECT origin_requested AS origin, destination_requested AS dest,
       count(*) AS observations,
       count(DISTINCT pull_date) AS days_collected,
       min(value) AS cheapest,
       {exact_mean_sql("value", 0)} AS avg_price,
       max(value) AS priciest
FROM bronze_fares
GROUP BY origin_requested, destination_requested
ORDER BY cheapest NULLS LAST
"""


def _staging(spark, tables_dir: str, keep_raw_json: bool = False) -> DataFrame:
    from farelake.operators.staging import stage_observations
    from farelake.sources.tables import bronze_fares

    return stage_observations(bronze_fares(spark, tables_dir), keep_raw_json=keep_raw_json)


def _publish(spark, df: DataFrame, name: str) -> DataFrame:
    from farelake.sources.lake import publish_table, read_table_at
    from farelake.sources.workspace import fresh_dir

    path = fresh_dir(spark, name)
    publish_table(df, path)
    return read_table_at(spark, path, df.schema)


def fact_price_observations_from_tables(spark, tables_dir: str) -> DataFrame:
    """Rebuild the fact table from the stored bronze table and return it as written."""
    return _publish(spark, fact_price_observations(_staging(spark, tables_dir)), "fact")


def route_daily_summary_from_tables(spark, tables_dir: str) -> DataFrame:
    """Rebuild the daily route summary from the stored bronze table and return it as written."""
    return _publish(spark, route_daily_summary(_staging(spark, tables_dir)), "daily-summary")


def route_summary_from_tables(spark, tables_dir: str) -> DataFrame:
    """Route summary over every stored bronze row, cheapest routes first."""
    from farelake.sources.tables import bronze_fares

    return rank_routes(route_summary(bronze_fares(spark, tables_dir)))
