import pytest

from farelake.operators.marts import fact_price_observations, route_daily_summary
from farelake.operators.staging import stage_observations
from farelake.plans import incremental as inc
from farelake.schemas import BRONZE
from farelake.sources.workspace import fresh_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_merged_staging_equals_full_rebuild(spark, which, request):
    d = request.getfixturevalue(which)
    assert_same(inc.merge_pulls_into_staging_from_tables(spark, d), inc.MERGE_PULLS_INTO_STAGING_SQL, d)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_incremental_summary_equals_full_rebuild(spark, which, request):
    d = request.getfixturevalue(which)
    assert_same(inc.incremental_mart_refresh_from_tables(spark, d), inc.INCREMENTAL_MART_REFRESH_SQL, d)


def _row(i, value, found, pull):
    # Made-up record; the same (value, found) pair is the same observation.
    return ("JFK", "LHR", value, "usd", "2026-09-30", None, 0, found, None, f'{{"id":{i}}}',
            f"{pull}T15:00:00+00:00", pull)


def test_merge_order_does_not_matter(spark):
    rows = [
        _row(1, 100.0, "2026-08-01T10:00:00", "2026-08-02"),
        _row(2, 100.0, "2026-08-01T10:00:00", "2026-08-03"),
        _row(3, 100.0, "2026-08-01T10:00:00", "2026-08-04"),
        _row(4, 200.0, None, "2026-08-03"),
        _row(5, 200.0, None, "2026-08-05"),
        _row(6, 300.0, "2026-08-04T00:00:00", "2026-08-05"),
    ]
    bronze = spark.createDataFrame(rows, BRONZE)
    expected = sorted(map(tuple, stage_observations(bronze).collect()))
    for order in ("desc", "asc"):
        got = inc.merge_pulls_into_staging(spark, bronze, fresh_dir(spark, "staging"), "2026-08-01", order)
        assert sorted(map(tuple, got.collect())) == expected


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_incremental_daily_report_equals_the_full_job(spark, which, request):
    d = request.getfixturevalue(which)
    assert_same(inc.incremental_daily_refresh_from_tables(spark, d), inc.INCREMENTAL_DAILY_REFRESH_SQL, d)
