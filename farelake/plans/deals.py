"""Learn what fares usually cost, and score new ones against it."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import days_between
from farelake.operators.quality import PRICE_CEILING, PRICE_FLOOR
from farelake.sources.workspace import fresh_dir

log = logging.getLogger(__name__)

TRAINED_UNTIL = "2026-07-31"
CATEGORIES = ("_route", "_lead", "_weekday", "_stops")


def plausible(fact: DataFrame) -> DataFrame:
    return fact.filter((F.col("price") > PRICE_FLOOR) & (F.col("price") <= PRICE_CEILING))


def _features(fares: DataFrame) -> DataFrame:
    """Route, weeks before departure, weekday and stops as categories; unknown stops are one too."""
    weeks = F.floor(days_between("depart_date", F.to_date("found_at")) / 7)
    return fares.withColumns({
        "_route": F.concat_ws("-", F.coalesce("origin", F.lit("?")), F.coalesce("destination", F.lit("?"))),
        "_lead": F.least(weeks, F.lit(52)).cast("string"),
        "_weekday": F.dayofweek("depart_date").cast("string"),
        "_stops": F.coalesce(F.least("stops", F.lit(3)).cast("string"), F.lit("?")),
    })


def train_fare_model(fares: DataFrame, path: str) -> None:
    """Fit log fares by route, lead time, weekday and stops, and save the model at ``path``.

    On a log scale each of them raises or lowers a fare by a percentage, and
    no estimate can be zero or less. Categories not seen in training are the
    average of the others.
    """
    codes, flags = [f"{c}_code" for c in CATEGORIES], [f"{c}_flags" for c in CATEGORIES]
    steps = [
        StringIndexer(inputCols=list(CATEGORIES), outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=flags, outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="_log_price", predictionCol="_log_expected",
                         regParam=1e-4, standardization=False, solver="l-bfgs"),
    ]
    Pipeline(stages=steps).fit(_features(fares).withColumn("_log_price", F.log("price"))).save(path)


def score_fares(fares: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``expected_price`` and ``discount``, the part of it by which a fare is cheaper."""
    scored = model.transform(_features(fares)).withColumn("expected_price", F.exp("_log_expected"))
    discount = (F.col("expected_price") - F.col("price")) / F.col("expected_price")
    return scored.select(*fares.columns, "expected_price", discount.alias("discount"))


def model_error(scored: DataFrame) -> DataFrame:
    """Mean absolute error of the model and of each route's plain mean, over fares that have both."""
    return scored.filter("route_mean is not null").agg(
        F.count("*").alias("fares"), F.avg(F.abs(F.col("price") - F.col("expected_price"))).alias("model_error"),
        F.avg(F.abs(F.col("price") - F.col("route_mean"))).alias("route_mean_error"),
    )


def fare_deals(fact: DataFrame, path: str, trained_until: str = TRAINED_UNTIL) -> DataFrame:
    """Train on fares first seen up to a day, save the model at ``path``, and score all later ones with it.

    Without any training fare there is nothing to learn from, and that is an error.
    """
    known = F.col("first_seen_pull_date") <= F.lit(trained_until).cast("date")
    fares = plausible(fact)
    past = fares.filter(known)
    train_fare_model(past, path)
    # One row per route; nulls match nulls.
    means = past.groupBy(F.col("origin").alias("_o"), F.col("destination").alias("_d")).agg(F.avg("price").alias("route_mean"))
    new = fares.filter(~known).select("origin", "destination", "depart_date", "found_at", "price", "stops")
    matched = new.join(means, F.col("origin").eqNullSafe(F.col("_o")) & F.col("destination").eqNullSafe(F.col("_d")), "left")
    return score_fares(matched.drop("_o", "_d"), PipelineModel.load(path))


def fare_deal_model_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected price and discount of every stored fare first seen since August, with the error logged."""
    from farelake.operators.marts import fact_price_observations_from_tables

    scored = fare_deals(fact_price_observations_from_tables(spark, tables_dir), fresh_dir(spark, "fare-model"))
    log.info("fare model: %s", model_error(scored).first().asDict())  # one row
    return scored
