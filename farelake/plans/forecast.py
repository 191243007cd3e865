"""Learn from past sightings how likely a fare is to drop soon."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.columns import days_between
from farelake.plans.deals import plausible
from farelake.sources.workspace import cut_lineage, fresh_dir

log = logging.getLogger(__name__)

TRAINED_UNTIL = "2026-07-17"
FORECAST_FROM = "2026-08-01"
#: A drop counts if it is seen this many days later at most.
HORIZON_DAYS = 14
FEATURES = ["lead_days", "against_route", "against_last", "against_low", "sightings_before", "days_since_last"]


def sightings(fact: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Least plausible fare per route, departure and day seen, with what came before and after.

    ``dropped`` tells whether the same departure was cheaper within ``horizon`` days
    after; it is NULL if it was not seen again by then. All features look back only:
    at the same departure, and at the route's fares of earlier days.
    """
    seen = (
        plausible(fact).groupBy("route", "depart_date", F.to_date("found_at").alias("seen_date"))
        .agg(F.min("price").alias("fare")).withColumn("day", F.unix_date("seen_date"))
    )
    # One row per route and day; the running mean over them is the route's usual fare until then.
    daily = seen.groupBy("route", "day").agg(F.sum(F.log("fare")).alias("logs"), F.count("*").alias("n"))
    until = Window.partitionBy("route").orderBy("day")
    usual = daily.select("route", "day", (F.sum("logs").over(until) / F.sum("n").over(until)).alias("usual"))
    trip = Window.partitionBy("route", "depart_date").orderBy("day")
    before = trip.rowsBetween(Window.unboundedPreceding, -1)
    log_fare = F.log("fare")
    return seen.withColumns({
        "dropped": F.min("fare").over(trip.rangeBetween(1, horizon)) < F.col("fare"),
        "lead_days": days_between("depart_date", "seen_date"),
        "against_last": log_fare - F.log(F.lag("fare").over(trip)),
        "against_low": log_fare - F.log(F.min("fare").over(before)),
        "sightings_before": F.count("*").over(before),
        "days_since_last": F.col("day") - F.lag("day").over(trip),
    }).join(usual, ["route", "day"]).withColumn("against_route", log_fare - F.col("usual")).fillna(
        {"against_last": 0.0, "against_low": 0.0, "days_since_last": 999})


def train_drop_model(past: DataFrame, path: str) -> None:
    """Fit a forest to whether fares dropped, and save it at ``path``.

    Trees that average 0 and 1 by least squares give the probability itself.
    """
    steps = [
        VectorAssembler(inputCols=FEATURES, outputCol="_features"),
        RandomForestRegressor(featuresCol="_features", labelCol="_label", predictionCol="drop_probability",
                              numTrees=60, maxDepth=6, minInstancesPerNode=10, subsamplingRate=0.7, seed=7),
    ]
    Pipeline(stages=steps).fit(past.withColumn("_label", F.col("dropped").cast("double"))).save(path)


def forecast_drops(
    fact: DataFrame, path: str, trained_until: str = TRAINED_UNTIL, forecast_from: str = FORECAST_FROM
) -> tuple[DataFrame, float]:
    """Train on sightings up to a day, save the model at ``path``, and forecast all from a later day with it.

    Also returns the share of training sightings that dropped, the plainest forecast there is.
    Without any sighting to learn from, that is an error.
    """
    known = cut_lineage(sightings(fact))
    past = known.filter((F.col("seen_date") <= F.lit(trained_until).cast("date")) & F.col("dropped").isNotNull())
    train_drop_model(past, path)
    share = past.agg(F.avg(F.col("dropped").cast("double"))).first()[0]
    offers = known.filter(F.col("seen_date") >= F.lit(forecast_from).cast("date"))
    return PipelineModel.load(path).transform(offers).select(
        "route", "depart_date", "seen_date", "fare", "drop_probability", "dropped"), share


def forecast_error(forecast: DataFrame, share: float) -> DataFrame:
    """Mean squared error of the forecast and of the constant share, where the outcome is known."""
    outcome = F.col("dropped").cast("double")
    return forecast.filter("dropped is not null").agg(
        F.count("*").alias("sightings"), F.avg((F.col("drop_probability") - outcome) ** 2).alias("model_error"),
        F.avg((F.lit(share) - outcome) ** 2).alias("share_error"),
    )


def fare_drop_forecast_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each fare seen since August drops within two weeks, with the error logged."""
    from farelake.operators.marts import fact_price_observations_from_tables

    forecast, share = forecast_drops(fact_price_observations_from_tables(spark, tables_dir), fresh_dir(spark, "drop-model"))
    log.info("drop forecast: %s", forecast_error(forecast, share).first().asDict())  # one row
    return forecast
