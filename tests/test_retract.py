import pytest

from farelake.operators.marts import fact_price_observations, route_daily_summary
from farelake.operators.staging import stage_observations
from farelake.plans import retract
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_changes_match_sql(spark, which, request):
    d = request.getfixturevalue(which)
    assert_same(retract.retract_pull_days_from_tables(spark, d), retract.RETRACT_PULL_DAYS_SQL, d)
