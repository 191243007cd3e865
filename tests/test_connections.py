import pytest

from farelake.operators import connections as c
from tests.oracle import assert_same

CASES = [
    (c.cheapest_per_departure_from_tables, c.CHEAPEST_PER_DEPARTURE_SQL),
    (c.split_ticket_opportunities_from_tables, c.SPLIT_TICKET_OPPORTUNITIES_SQL),
    (c.split_tickets_all_routes_from_tables, c.SPLIT_TICKETS_ALL_ROUTES_SQL),
    (c.best_split_per_date_from_tables, c.BEST_SPLIT_PER_DATE_SQL),
    (c.hub_savings_summary_from_tables, c.HUB_SAVINGS_SUMMARY_SQL),
    (c.cheapest_multi_hop_fares_from_tables, c.CHEAPEST_MULTI_HOP_FARES_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_brute_force(spark, which, job, sql, request):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), sql, d)


def test_split_tickets_sorted_by_savings(spark, small_dir):
    rows = c.split_ticket_opportunities_from_tables(spark, small_dir).collect()
    savings = [r["savings"] for r in rows if r["savings"] is not None]
    assert savings == sorted(savings, reverse=True)
    assert len(rows) > 0
