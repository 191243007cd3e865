"""Search parameters over made-up staged observations."""

import datetime as dt

import pytest

from farelake.operators import search
from farelake.operators.staging import stage_observations
from farelake.schemas import BRONZE


@pytest.fixture(scope="module")
def staged(spark):
    rows = []
    for i in range(7):
        found = f"2026-08-30T1{i}:00:00"
        ret = "2026-10-20" if i % 2 else None
        rows.append(("JFK", "LHR", 100.0 + i * 10, "usd", f"2026-10-0{i + 1}", ret, i % 2, found, None,
                     f'{{"id":{i}}}', "2026-08-31T15:00:00+00:00", "2026-08-31"))
    rows.append(("JFK", "LHR", 50.0, "usd", "2026-08-29", None, 0, "2026-08-30T09:00:00", None,
                 '{"id":99}', "2026-08-31T15:00:00+00:00", "2026-08-31"))  # stale: departs before seen
    return stage_observations(spark.createDataFrame(rows, BRONZE), keep_raw_json=False)


def test_pages_continue_ranks(staged):
    first = search.latest_prices_page(staged, "2026-08-31 15:00:00", one_way=False, limit=3, page=1)
    second = search.latest_prices_page(staged, "2026-08-31 15:00:00", one_way=False, limit=3, page=2)
    ranks = [r["rank_in_route"] for r in first.collect()] + [r["rank_in_route"] for r in second.collect()]
    assert sorted(ranks) == [1, 2, 3, 4, 5, 6]
    prices = sorted((r["rank_in_route"], r["price"]) for r in first.union(second).collect())
    assert [p for _, p in prices] == sorted(p for _, p in prices)


def test_one_way_keeps_only_missing_returns(staged):
    rows = search.latest_prices_page(staged, "2026-08-31 15:00:00").collect()
    assert {r["price"] for r in rows} == {50.0, 100.0, 120.0, 140.0, 160.0}


def test_cheapest_ticket_filters(staged):
    month = search.cheapest_tickets(staged, depart="2026-10").collect()
    assert [(r["price"], r["depart_date"]) for r in month] == [(100.0, dt.date(2026, 10, 1))]
    day = search.cheapest_tickets(staged, depart="2026-10-04").collect()
    assert [r["price"] for r in day] == [130.0]
    ret = search.cheapest_tickets(staged, ret="2026-10-20").collect()
    assert [r["price"] for r in ret] == [110.0]
    assert search.cheapest_tickets(staged).collect()[0]["price"] == 100.0  # the stale 50 is excluded


def test_month_matrix_counts(staged):
    rows = search.month_matrix(staged, "2026-10").collect()
    assert len(rows) == 7 and all(r["observations"] == 1 for r in rows)


def test_deep_pages_hold_the_same_rows(spark, monkeypatch):
    # Made-up fares with ties, missing prices and an unknown destination.
    rows = [("JFK", "LHR" if i % 3 else None, None if i % 17 == 0 else float(i * 7 % 40) / 4, "usd", f"2026-10-{i % 28 + 1:02}", None,
             i % 3, f"2026-08-30T10:{i % 60:02}:00", None, "{}", "2026-08-31T15:00:00+00:00", "2026-08-31") for i in range(300)]
    staged = stage_observations(spark.createDataFrame(rows, BRONZE), keep_raw_json=False)
    pages = lambda: [sorted(map(str, search.latest_prices_page(staged, "2026-08-31 15:00:00", limit=40, page=n).collect())) for n in (1, 3, 5, 9)]
    plain = pages()
    monkeypatch.setattr(search, "DEEP_RANK", 0)
    assert pages() == plain and plain[2] and not plain[3]
