from farelake.operators.marts import fact_price_observations_from_tables
from farelake.plans import deals
from farelake.sources.workspace import fresh_dir
from tests.conftest import data_root


def test_model_beats_the_route_mean(spark):
    scored = deals.fare_deal_model_from_tables(spark, f"{data_root()}/sf0.01")
    error = deals.model_error(scored).first()
    assert error["fares"] >= 1000 and error["model_error"] <= 0.9 * error["route_mean_error"]
    assert scored.filter("expected_price is null or expected_price <= 0").isEmpty()


def test_every_new_fare_is_scored(spark, odd_dir):
    fact = deals.plausible(fact_price_observations_from_tables(spark, odd_dir))
    new = fact.filter("not first_seen_pull_date <= date'2026-07-31'").count()
    scored = deals.fare_deals(fact, fresh_dir(spark, "model"))
    assert scored.count() == new > 0
    assert scored.filter("expected_price is null or discount is null").isEmpty()
