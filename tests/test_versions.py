import pytest

from farelake.operators.marts import fact_price_observations, route_daily_summary
from farelake.operators.staging import stage_observations
from farelake.plans import publish
from tests.oracle import assert_same


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "v long")


def read(tables):
    return {name: sorted(r[0] for r in t.collect()) for name, t in tables.items()}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_monthly_versions_match_sql(spark, which, request):
    d = request.getfixturevalue(which)
    assert_same(publish.publish_mart_versions_from_tables(spark, d), publish.PUBLISH_MART_VERSIONS_SQL, d)
