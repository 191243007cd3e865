from pyspark.sql import functions as F

from farelake.operators.marts import fact_price_observations_from_tables
from farelake.plans import forecast
from farelake.sources.workspace import fresh_dir
from tests.conftest import data_root


def test_forecast_beats_the_constant_share(spark):
    fact = fact_price_observations_from_tables(spark, f"{data_root()}/sf0.1")
    scored, share = forecast.forecast_drops(fact, fresh_dir(spark, "model"))
    error = forecast.forecast_error(scored, share).first()
    assert error["sightings"] >= 1000 and error["model_error"] <= 0.85 * error["share_error"], error
    assert scored.filter("drop_probability is null or drop_probability not between 0 and 1").isEmpty()


def test_features_only_look_back(spark, small_dir):
    fact = fact_price_observations_from_tables(spark, small_dir)
    day = "2026-08-10"
    columns = ["route", "depart_date", "seen_date", "fare", *forecast.FEATURES]
    known = forecast.sightings(fact).filter(F.col("seen_date") <= day).select(columns)
    then = forecast.sightings(fact.filter(F.to_date("found_at") <= day)).select(columns)
    rounded = lambda df: sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())
    assert rounded(known) == rounded(then) != []
