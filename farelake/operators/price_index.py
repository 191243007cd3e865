"""A weekly fare index that compares like with like."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.operators.marts import FACT_SELECT_SQL, fact_price_observations
from farelake.operators.quality import PRICE_CEILING, PRICE_FLOOR
from farelake.operators.staging import stage_observations, with_staging

#: What has to be equal for two fares to be comparable.
CELL = ["origin", "destination", "lead_weeks", "is_nonstop"]


def fare_index_weekly(fact: DataFrame) -> DataFrame:
    """Per origin and week, how fares changed since the week before, and the index this adds up to.

    Fares are compared within cells: one route, one number of weeks before
    departure, nonstop or not. Only cells seen in both weeks count, each
    the same, so a changing mix of routes or lead times moves nothing.
    ``change`` is the geometric mean of the cells' changes; ``fare_index`` starts at 100.
    A week without comparable cells has no row and counts as no change.
    """
    fares = fact.filter(
        (F.col("currency") == "USD") & (F.col("price") > PRICE_FLOOR) & (F.col("price") <= PRICE_CEILING)
        & F.col("stops").isNotNull()
    )
    levels = fares.groupBy(
        "origin", "destination", F.floor(F.col("days_before_departure") / 7).alias("lead_weeks"), "is_nonstop",
        F.to_date(F.date_trunc("week", F.to_date("found_at"))).alias("week_start"),
    ).agg(F.avg(F.ln("price")).alias("level"))
    # One row per cell and week from here on.
    cell = Window.partitionBy(*CELL).orderBy("week_start")
    follows = F.lag("week_start").over(cell) == F.date_sub("week_start", 7)
    changes = levels.withColumn("step", F.when(follows, F.col("level") - F.lag("level").over(cell))).filter("step IS NOT NULL")
    weeks = changes.groupBy("origin", "week_start").agg(F.count("*").alias("cells"), F.avg("step").alias("step"))
    so_far = Window.partitionBy("origin").orderBy("week_start")
    return weeks.select(
        "origin", "week_start", "cells", F.exp("step").alias("change"), (100 * F.exp(F.sum("step").over(so_far))).alias("fare_index")
    )


def fare_index_weekly_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fare index of every origin in the stored bronze table."""
    from farelake.sources.tables import bronze_fares

    return fare_index_weekly(fact_price_observations(stage_observations(bronze_fares(spark, tables_dir), keep_raw_json=False)))


FARE_INDEX_WEEKLY_SQL = with_staging(f"""
, fact AS ({FACT_SELECT_SQL}),
levels AS (
    SELECT origin, destination, floor(days_before_departure / 7.0) AS lead_weeks, is_nonstop,
           CAST(date_trunc('week', found_at) AS DATE) AS week_start, avg(ln(price)) AS level
    FROM fact WHERE currency = 'USD' AND price > 0 AND price <= 20000 AND stops IS NOT NULL
    GROUP BY ALL
),
weeks AS (
    SELECT a.origin, a.week_start, count(*) AS cells, avg(a.level - b.level) AS step
    FROM levels a JOIN levels b ON (a.origin, a.destination, a.lead_weeks, a.is_nonstop) = (b.origin, b.destination, b.lead_weeks, b.is_nonstop)
         AND a.week_start = b.week_start + 7
    GROUP BY 1, 2
)
SELECT origin, week_start, cells, exp(step) AS change, 100 * exp(sum(step) OVER (PARTITION BY origin ORDER BY week_start)) AS fare_index
FROM weeks
""")
