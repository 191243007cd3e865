import pytest

from farelake.operators import marts, staging
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_staging_matches_oracle(spark, which, request):
    d = request.getfixturevalue(which)
    n = assert_same(staging.stage_observations_from_tables(spark, d), staging.STAGE_OBSERVATIONS_SQL, d)
    assert n > 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_cast_failures_match_oracle(spark, which, request):
    d = request.getfixturevalue(which)
    assert_same(staging.bronze_cast_failures_from_tables(spark, d), staging.BRONZE_CAST_FAILURES_SQL, d)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fact_matches_oracle(spark, which, request):
    d = request.getfixturevalue(which)
    assert_same(marts.fact_price_observations_from_tables(spark, d), marts.FACT_PRICE_OBSERVATIONS_SQL, d)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_daily_summary_matches_oracle(spark, which, request):
    d = request.getfixturevalue(which)
    assert_same(marts.route_daily_summary_from_tables(spark, d), marts.ROUTE_DAILY_SUMMARY_SQL, d)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_route_summary_matches_oracle_in_order(spark, which, request):
    d = request.getfixturevalue(which)
    df = marts.route_summary_from_tables(spark, d)
    assert_same(df, marts.ROUTE_SUMMARY_SQL, d)
    cheapest = [r["cheapest"] for r in df.collect()]
    present = [c for c in cheapest if c is not None]
    assert present == sorted(present)
    assert cheapest[: len(present)] == present
