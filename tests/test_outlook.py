import pytest

from farelake.operators import outlook
from tests.oracle import assert_same

CASES = [
    (outlook.wait_or_buy_from_tables, outlook.WAIT_OR_BUY_SQL),
    (outlook.hub_connection_reliability_from_tables, outlook.HUB_CONNECTION_RELIABILITY_SQL),
    (outlook.late_observation_impact_from_tables, outlook.LATE_OBSERVATION_IMPACT_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_oracle(spark, which, job, sql, request):
    tables = request.getfixturevalue(which)
    assert assert_same(job(spark, tables), sql, tables) > 0
