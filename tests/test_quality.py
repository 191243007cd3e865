import pytest

from farelake.operators import quality as q
from tests.oracle import assert_same

CASES = [
    (q.staging_quality_report_from_tables, q.STAGING_QUALITY_REPORT_SQL),
    (q.mart_quality_report_from_tables, q.MART_QUALITY_REPORT_SQL),
    (q.currency_violations_from_tables, q.CURRENCY_VIOLATIONS_SQL),
    (q.price_range_violations_from_tables, q.PRICE_RANGE_VIOLATIONS_SQL),
    (q.bronze_quality_profile_from_tables, q.BRONZE_QUALITY_PROFILE_SQL),
    (q.pull_yield_daily_from_tables, q.PULL_YIELD_DAILY_SQL),
    (q.route_coverage_gaps_from_tables, q.ROUTE_COVERAGE_GAPS_SQL),
    (q.route_catalog_from_tables, q.ROUTE_CATALOG_SQL),
    (q.observation_latency_daily_from_tables, q.OBSERVATION_LATENCY_DAILY_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_oracle(spark, which, job, sql, request):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


def test_staging_report_has_six_checks(spark, small_dir):
    rows = q.staging_quality_report_from_tables(spark, small_dir).collect()
    assert sorted(r["check_name"] for r in rows) == sorted(c.name for c in q.staging_checks())


def test_pull_yield_law(spark, small_dir):
    from farelake.operators.staging import stage_observations_from_tables

    total = sum(r["new_observations"] for r in q.pull_yield_daily_from_tables(spark, small_dir).collect())
    assert total == stage_observations_from_tables(spark, small_dir).count()
