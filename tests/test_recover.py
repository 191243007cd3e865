import datetime as dt

import pytest

from farelake.plans import recover
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, which, request):
    tables = request.getfixturevalue(which)
    assert assert_same(recover.recover_missed_pulls_from_tables(spark, tables), recover.RECOVER_MISSED_PULLS_SQL, tables) > 0
