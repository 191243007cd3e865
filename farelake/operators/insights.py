"""Traveller-facing insights over the fact table and the daily summary.

How far ahead to book, which weekday or month is cheapest, whether nonstop
costs extra, how a departure's fare moves as it approaches, and day-over-day
alerts. All are single aggregates (combined map-side) optionally followed by
a window over the aggregated rows, whose partitions are bounded by the
calendar (buckets, weekdays, months, pull days per route), never by raw
volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import days_between
from farelake.operators.marts import DAILY_SUMMARY_SELECT_SQL, FACT_SELECT_SQL
from farelake.operators.staging import with_staging

LEAD_BUCKET_DAYS = 7


def _priced(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("price").isNotNull())


def _price_figures():
    return [
        F.count(F.lit(1)).alias("observations"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("avg_price"),
        F.avg(F.col("price").try_cast("decimal(38,6)")).alias("_exact_mean"),
    ]


def _rank_by_avg(df: DataFrame, within: str = "route") -> DataFrame:
    """Rank groups of a route by average fare; equal means share a rank.

    The rank compares means of decimal sums, which do not depend on the order
    in which fares were added.
    """
    w = Window.partitionBy(within).orderBy(F.col("_exact_mean").asc())
    return df.withColumn("price_rank", F.rank().over(w))


def lead_bucket(bucket_days: int = LEAD_BUCKET_DAYS):
    return F.floor(F.col("days_before_departure") / F.lit(bucket_days)).cast("long")


def booking_window(fact: DataFrame, bucket_days: int = LEAD_BUCKET_DAYS) -> DataFrame:
    """Price figures per route and lead-time bucket, buckets ranked by average fare."""
    agg = (
        _priced(fact)
        .groupBy("route", lead_bucket(bucket_days).alias("lead_bucket"))
        .agg(*_price_figures())
        .withColumn("days_from", F.col("lead_bucket") * F.lit(bucket_days))
        .withColumn("days_to", F.col("days_from") + F.lit(bucket_days - 1))
    )
    return _rank_by_avg(agg).select(
        "route", "lead_bucket", "days_from", "days_to", "observations", "min_price",
        "avg_price", "price_rank",
    )


def cheapest_weekday(fact: DataFrame) -> DataFrame:
    """Price figures per route and departure weekday, ranked by average fare."""
    agg = _priced(fact).groupBy("route", "depart_day_of_week").agg(*_price_figures())
    return _rank_by_avg(agg).select(
        "route", "depart_day_of_week", "observations", "min_price", "avg_price", "price_rank"
    )


def depart_month_summary(fact: DataFrame) -> DataFrame:
    """Price figures per route and calendar month of departure, ranked by average fare."""
    agg = (
        _priced(fact)
        .groupBy("route", F.trunc("depart_date", "month").alias("depart_month"))
        .agg(*_price_figures())
    )
    return _rank_by_avg(agg).select(
        "route", "depart_month", "observations", "min_price", "avg_price", "price_rank"
    )


def weekday_lead_heatmap(fact: DataFrame, bucket_days: int = LEAD_BUCKET_DAYS) -> DataFrame:
    """Average fare per route, departure weekday and lead-time bucket."""
    return (
        _priced(fact)
        .groupBy("route", "depart_day_of_week", lead_bucket(bucket_days).alias("lead_bucket"))
        .agg(*_price_figures())
        .drop("_exact_mean")
    )


def _with_previous(daily: DataFrame) -> DataFrame:
    w = Window.partitionBy("route").orderBy("pull_date")
    return daily.withColumn("previous_pull_date", F.lag("pull_date").over(w)).withColumn(
        "previous_min_price", F.lag("min_price").over(w)
    )


def route_daily_trend(daily: DataFrame) -> DataFrame:
    """Day-over-day movement of each route's cheapest newly seen fare."""
    return _with_previous(daily).select(
        "route",
        "pull_date",
        "min_price",
        "avg_price",
        "previous_pull_date",
        "previous_min_price",
        F.datediff("pull_date", "previous_pull_date").alias("days_since_previous"),
        (F.col("min_price") - F.col("previous_min_price")).alias("min_price_change"),
    )


def price_drop_alerts(daily: DataFrame, min_drop: float = 0.10) -> DataFrame:
    """Pull days when a route's cheapest new fare fell by at least ``min_drop``."""
    prev = _with_previous(daily)
    drop = (F.col("previous_min_price") - F.col("min_price")) / F.col("previous_min_price")
    return (
        prev.filter(
            F.col("min_price").isNotNull()
            & F.col("previous_min_price").isNotNull()
            & (F.col("previous_min_price") > 0)
        )
        .withColumn("drop_fraction", drop)
        .filter(F.col("drop_fraction") >= F.lit(min_drop))
        .select("route", "pull_date", "previous_pull_date", "previous_min_price", "min_price",
                "drop_fraction")
    )


def departure_price_path(fact: DataFrame) -> DataFrame:
    """Cheapest fare per route, departure day and sighting day."""
    return (
        _priced(fact)
        .groupBy("route", "depart_date", F.to_date("found_at").alias("seen_date"))
        .agg(F.min("price").alias("min_price"), F.count(F.lit(1)).alias("observations"))
        .select(
            "route",
            "depart_date",
            "seen_date",
            days_between("depart_date", "seen_date").alias("days_before_departure"),
            "min_price",
            "observations",
        )
    )


def nonstop_premium(fact: DataFrame) -> DataFrame:
    """Cheapest nonstop versus cheapest connecting fare per route, and the nonstop share."""
    nonstop = F.col("stops") == 0
    agg = _priced(fact).groupBy("route").agg(
        F.min(F.when(nonstop, F.col("price"))).alias("min_nonstop"),
        F.min(F.when(F.col("stops") >= 1, F.col("price"))).alias("min_connecting"),
        F.count_if(nonstop).alias("_nonstop"),
        F.count("stops").alias("_known"),
    )
    return agg.select(
        "route",
        "min_nonstop",
        "min_connecting",
        (F.col("min_nonstop") - F.col("min_connecting")).alias("premium"),
        F.when(F.col("_known") > 0, F.col("_nonstop") / F.col("_known")).alias("nonstop_share"),
    )


def lead_time_price_slope(fact: DataFrame) -> DataFrame:
    """Least-squares line of fare against days before departure, per route."""
    x = F.col("days_before_departure").cast("double")
    return _priced(fact).groupBy("route").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col("price"), x).alias("slope_per_day"),
        F.regr_intercept(F.col("price"), x).alias("intercept"),
    )


def route_price_quantiles_approx(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile fare per route.

    ``percentile_approx`` keeps a mergeable sketch per group, so a route
    with a third of all rows is summarised in parallel and merged; its rank
    error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return (
        _priced(fact)
        .groupBy("route")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("route", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p90"))
    )


def distinct_observations_approx(bronze: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Raw rows and approximate distinct observations per pull day (HyperLogLog sketch).

    The sketch keeps small sets as they are, so days with a handful of
    observations are counted almost exactly; for large ones 2^14 registers
    give a standard error under one percent. Sketches merge map-side, so no
    tuple is shuffled.
    """
    parts = ["origin_requested", "destination_requested", "depart_date", "found_at", "value", "number_of_changes"]
    # Hashing skips nulls, so which parts are null is hashed as well.
    observation = F.xxhash64(*parts, F.array(*(F.col(p).isNull() for p in parts)))
    return bronze.groupBy("pull_date").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(observation, lg_registers)).alias("distinct_observations"),
    )


def fare_volatility_by_route(daily: DataFrame) -> DataFrame:
    """How erratic each route's cheapest newly seen fare is from one summary day to the next.

    Over the route's summary rows with a cheapest fare: ``days`` with a
    price, mean and sample standard deviation of the daily cheapest fare,
    their ratio (coefficient of variation, NULL when the mean is not
    positive or there is one day), and the largest fall and rise between a
    day and the route's previous priced summary day.
    """
    priced = daily.filter(F.col("min_price").isNotNull())
    w = Window.partitionBy("route").orderBy("pull_date")
    moves = priced.withColumn("_move", F.col("min_price") - F.lag("min_price").over(w))
    agg = moves.groupBy("route").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("min_price").alias("mean_min_price"),
        F.stddev_samp("min_price").alias("stddev_min_price"),
        F.min("_move").alias("_fall"),
        F.max("_move").alias("largest_rise"),
    )
    return agg.select(
        "route",
        "days",
        "mean_min_price",
        "stddev_min_price",
        F.when(F.col("mean_min_price") > 0, F.col("stddev_min_price") / F.col("mean_min_price"))
        .alias("coefficient_of_variation"),
        (-F.col("_fall")).alias("largest_drop"),
        "largest_rise",
    )


def best_sighting_per_departure(fact: DataFrame) -> DataFrame:
    """For each route and departure day, the sighting day that showed its cheapest fare.

    Answers "when should I have bought": the least price over all
    sightings, the earliest calendar day it was seen on, how many days
    before departure that was, and how many sightings the departure had.
    """
    priced = _priced(fact).withColumn("seen_date", F.to_date("found_at"))
    return (
        priced.groupBy("route", "depart_date")
        .agg(
            F.min(F.struct("price", "seen_date")).alias("b"),
            F.count(F.lit(1)).alias("sightings"),
        )
        .select(
            "route",
            "depart_date",
            F.col("b.price").alias("min_price"),
            F.col("b.seen_date").alias("best_seen_date"),
            days_between("depart_date", "b.seen_date").alias("days_before_departure"),
            "sightings",
        )
    )


def _fact(spark, tables_dir):
    from farelake.operators.marts import fact_price_observations
    from farelake.operators.staging import stage_observations
    from farelake.sources.tables import bronze_fares

    return fact_price_observations(
        stage_observations(bronze_fares(spark, tables_dir), keep_raw_json=False)
    )


def _daily(spark, tables_dir):
    from farelake.operators.marts import route_daily_summary
    from farelake.operators.staging import stage_observations
    from farelake.sources.tables import bronze_fares

    return route_daily_summary(
        stage_observations(bronze_fares(spark, tables_dir), keep_raw_json=False)
    )


def fare_volatility_by_route_from_tables(spark, tables_dir: str) -> DataFrame:
    """How erratic each route's cheapest newly seen fare is."""
    return fare_volatility_by_route(_daily(spark, tables_dir))


def best_sighting_per_departure_from_tables(spark, tables_dir: str) -> DataFrame:
    """Cheapest sighting of each departure and how far ahead it came."""
    return best_sighting_per_departure(_fact(spark, tables_dir))


def booking_window_from_tables(spark, tables_dir: str) -> DataFrame:
    """Price figures per route and weekly lead-time bucket, ranked by average."""
    return booking_window(_fact(spark, tables_dir))


def cheapest_weekday_from_tables(spark, tables_dir: str) -> DataFrame:
    """Price figures per route and departure weekday, ranked by average."""
    return cheapest_weekday(_fact(spark, tables_dir))


def depart_month_summary_from_tables(spark, tables_dir: str) -> DataFrame:
    """Price figures per route and departure month, ranked by average."""
    return depart_month_summary(_fact(spark, tables_dir))


def weekday_lead_heatmap_from_tables(spark, tables_dir: str) -> DataFrame:
    """Average fare per route, weekday and weekly lead-time bucket."""
    return weekday_lead_heatmap(_fact(spark, tables_dir))


def route_daily_trend_from_tables(spark, tables_dir: str) -> DataFrame:
    """Day-over-day movement of each route's cheapest newly seen fare."""
    return route_daily_trend(_daily(spark, tables_dir))


def price_drop_alerts_from_tables(spark, tables_dir: str) -> DataFrame:
    """Summary days whose cheapest new fare fell at least ten percent."""
    return price_drop_alerts(_daily(spark, tables_dir))


def departure_price_path_from_tables(spark, tables_dir: str) -> DataFrame:
    """Cheapest fare per route, departure day and sighting day."""
    return departure_price_path(_fact(spark, tables_dir))


def nonstop_premium_from_tables(spark, tables_dir: str) -> DataFrame:
    """Cheapest nonstop versus connecting fare and the nonstop share per route."""
    return nonstop_premium(_fact(spark, tables_dir))


def lead_time_price_slope_from_tables(spark, tables_dir: str) -> DataFrame:
    """Least-squares trend of fare against days before departure per route."""
    return lead_time_price_slope(_fact(spark, tables_dir))


def route_price_quantiles_approx_from_tables(spark, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile fare per route."""
    return route_price_quantiles_approx(_fact(spark, tables_dir))


def distinct_observations_approx_from_tables(spark, tables_dir: str) -> DataFrame:
    """Raw rows and approximate distinct observations per pull day."""
    from farelake.sources.tables import bronze_fares

    return distinct_observations_approx(bronze_fares(spark, tables_dir))


def _on_fact(body: str) -> str:
    return with_staging(f", fact AS ({FACT_SELECT_SQL})\n{body}")


def _on_daily(body: str) -> str:
    return with_staging(f", daily AS ({DAILY_SUMMARY_SELECT_SQL})\n{body}")


BOOKING_WINDOW_SQL = _on_fact(
    """
SELECT route, lead_bucket, lead_bucket * 7 AS days_from, lead_bucket * 7 + 6 AS days_to,
       observations, min_price, avg_price,
       CAST(rank() OVER (PARTITION BY route ORDER BY avg_price) AS INTEGER) AS price_rank
FROM (
    SELECT route, CAST(floor(days_before_departure / 7) AS BIGINT) AS lead_bucket,
           count(*) AS observations, min(price) AS min_price, avg(price) AS avg_price
    FROM fact WHERE price IS NOT NULL GROUP BY 1, 2
)
"""
)

CHEAPEST_WEEKDAY_SQL = _on_fact(
    """
SELECT route, depart_day_of_week, observations, min_price, avg_price,
       CAST(rank() OVER (PARTITION BY route ORDER BY avg_price) AS INTEGER) AS price_rank
FROM (
    SELECT route, depart_day_of_week, count(*) AS observations, min(price) AS min_price,
           avg(price) AS avg_price
    FROM fact WHERE price IS NOT NULL GROUP BY 1, 2
)
"""
)

DEPART_MONTH_SUMMARY_SQL = _on_fact(
    """
SELECT route, depart_month, observations, min_price, avg_price,
       CAST(rank() OVER (PARTITION BY route ORDER BY avg_price) AS INTEGER) AS price_rank
FROM (
    SELECT route, CAST(date_trunc('month', depart_date) AS DATE) AS depart_month,
           count(*) AS observations, min(price) AS min_price, avg(price) AS avg_price
    FROM fact WHERE price IS NOT NULL GROUP BY 1, 2
)
"""
)

WEEKDAY_LEAD_HEATMAP_SQL = _on_fact(
    """
SELECT route, depart_day_of_week, CAST(floor(days_before_departure / 7) AS BIGINT) AS lead_bucket,
       count(*) AS observations, min(price) AS min_price, avg(price) AS avg_price
FROM fact WHERE price IS NOT NULL GROUP BY 1, 2, 3
"""
)

DEPARTURE_PRICE_PATH_SQL = _on_fact(
    """
SELECT route, depart_date, CAST(found_at AS DATE) AS seen_date,
       CAST(depart_date - CAST(found_at AS DATE) AS BIGINT) AS days_before_departure,
       min(price) AS min_price, count(*) AS observations
FROM fact WHERE price IS NOT NULL GROUP BY 1, 2, 3
"""
)

NONSTOP_PREMIUM_SQL = _on_fact(
    """
SELECT route,
       min(price) FILTER (WHERE stops = 0) AS min_nonstop,
       min(price) FILTER (WHERE stops >= 1) AS min_connecting,
       min(price) FILTER (WHERE stops = 0) - min(price) FILTER (WHERE stops >= 1) AS premium,
       CASE WHEN count(stops) > 0
            THEN (count(*) FILTER (WHERE stops = 0)) / count(stops) END AS nonstop_share
FROM fact WHERE price IS NOT NULL GROUP BY route
"""
)

LEAD_TIME_PRICE_SLOPE_SQL = _on_fact(
    """
SELECT route, count(*) AS n,
       regr_slope(price, CAST(days_before_departure AS DOUBLE)) AS slope_per_day,
       regr_intercept(price, CAST(days_before_departure AS DOUBLE)) AS intercept
FROM fact WHERE price IS NOT NULL GROUP BY route
"""
)

ROUTE_DAILY_TREND_SQL = _on_daily(
    """
SELECT route, pull_date, min_price, avg_price,
       lag(pull_date) OVER w AS previous_pull_date,
       lag(min_price) OVER w AS previous_min_price,
       CAST(pull_date - lag(pull_date) OVER w AS INTEGER) AS days_since_previous,
       min_price - lag(min_price) OVER w AS min_price_change
FROM daily
WINDOW w AS (PARTITION BY route ORDER BY pull_date)
"""
)

PRICE_DROP_ALERTS_SQL = _on_daily(
    """
SELECT route, pull_date, previous_pull_date, previous_min_price, min_price,
       (previous_min_price - min_price) / previous_min_price AS drop_fraction
FROM (
    SELECT route, pull_date, min_price,
           lag(pull_date) OVER w AS previous_pull_date,
           lag(min_price) OVER w AS previous_min_price
    FROM daily
    WINDOW w AS (PARTITION BY route ORDER BY pull_date)
)
WHERE min_price IS NOT NULL AND previous_min_price IS NOT NULL AND previous_min_price > 0
  AND (previous_min_price - min_price) / previous_min_price >= 0.10
"""
)

FARE_VOLATILITY_BY_ROUTE_SQL = _on_daily(
    """
SELECT route, count(*) AS days, avg(min_price) AS mean_min_price,
       stddev_samp(min_price) AS stddev_min_price,
       CASE WHEN avg(min_price) > 0 THEN stddev_samp(min_price) / avg(min_price) END
           AS coefficient_of_variation,
       -min(move) AS largest_drop, max(move) AS largest_rise
FROM (
    SELECT route, min_price,
           min_price - lag(min_price) OVER (PARTITION BY route ORDER BY pull_date) AS move
    FROM daily WHERE min_price IS NOT NULL
)
GROUP BY route
"""
)

BEST_SIGHTING_PER_DEPARTURE_SQL = _on_fact(
    """
SELECT route, depart_date, min(price) AS min_price,
       min(CAST(found_at AS DATE)) FILTER (WHERE price = m) AS best_seen_date,
       CAST(depart_date - min(CAST(found_at AS DATE)) FILTER (WHERE price = m) AS BIGINT)
           AS days_before_departure,
       count(*) AS sightings
FROM (SELECT *, min(price) OVER (PARTITION BY route, depart_date) AS m
      FROM fact WHERE price IS NOT NULL)
GROUP BY route, depart_date
"""
)

# Exact answers, for testing the approximate queries within their error bounds.
EXACT_ROUTE_PRICE_QUANTILES_SQL = _on_fact(
    """
SELECT route, count(*) AS n,
       list_sort(list(price)) AS prices
FROM fact WHERE price IS NOT NULL GROUP BY route
"""
)

EXACT_DISTINCT_OBSERVATIONS_SQL = """
SELECT pull_date, count(*) AS bronze_rows,
       count(DISTINCT (origin_requested, destination_requested, depart_date, found_at, value,
                       number_of_changes)) AS distinct_observations
FROM bronze_fares GROUP BY pull_date
"""
