import pytest

from farelake.operators import board
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_board_matches_sql(spark, which, request):
    d = request.getfixturevalue(which)
    assert_same(board.trip_fare_board_from_tables(spark, d), board.TRIP_FARE_BOARD_SQL, d)
