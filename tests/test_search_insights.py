import math

import pytest

from farelake.operators import insights as ins
from farelake.operators import search
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (search.latest_prices_page_from_tables, search.LATEST_PRICES_PAGE_SQL),
    (search.cheapest_tickets_from_tables, search.CHEAPEST_TICKETS_SQL),
    (search.month_matrix_from_tables, search.MONTH_MATRIX_SQL),
    (ins.booking_window_from_tables, ins.BOOKING_WINDOW_SQL),
    (ins.cheapest_weekday_from_tables, ins.CHEAPEST_WEEKDAY_SQL),
    (ins.depart_month_summary_from_tables, ins.DEPART_MONTH_SUMMARY_SQL),
    (ins.weekday_lead_heatmap_from_tables, ins.WEEKDAY_LEAD_HEATMAP_SQL),
    (ins.departure_price_path_from_tables, ins.DEPARTURE_PRICE_PATH_SQL),
    (ins.nonstop_premium_from_tables, ins.NONSTOP_PREMIUM_SQL),
    (ins.lead_time_price_slope_from_tables, ins.LEAD_TIME_PRICE_SLOPE_SQL),
    (ins.route_daily_trend_from_tables, ins.ROUTE_DAILY_TREND_SQL),
    (ins.price_drop_alerts_from_tables, ins.PRICE_DROP_ALERTS_SQL),
    (ins.fare_volatility_by_route_from_tables, ins.FARE_VOLATILITY_BY_ROUTE_SQL),
    (ins.best_sighting_per_departure_from_tables, ins.BEST_SIGHTING_PER_DEPARTURE_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_oracle(spark, which, job, sql, request):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quantiles_within_rank_error(spark, which, request):
    d = request.getfixturevalue(which)
    got = {r["route"]: r for r in ins.route_price_quantiles_approx_from_tables(spark, d).collect()}
    _, exact = duckdb_rows(ins.EXACT_ROUTE_PRICE_QUANTILES_SQL, d)
    assert set(got) == {r[0] for r in exact}
    for route, n, prices in exact:
        row = got[route]
        assert row["n"] == n
        slack = math.ceil(0.01 * n)
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            pos = max(1, math.ceil(q * n))
            lo, hi = max(1, pos - slack), min(n, pos + slack)
            assert row[name] in prices[lo - 1 : hi], (route, name)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_observations_within_five_percent(spark, which, request):
    d = request.getfixturevalue(which)
    got = {r["pull_date"]: r for r in ins.distinct_observations_approx_from_tables(spark, d).collect()}
    _, exact = duckdb_rows(ins.EXACT_DISTINCT_OBSERVATIONS_SQL, d)
    assert set(got) == {r[0] for r in exact}
    for day, rows, distinct in exact:
        assert got[day]["bronze_rows"] == rows
        assert abs(got[day]["distinct_observations"] - distinct) <= 0.05 * distinct
