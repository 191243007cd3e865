"""Hand-worked edge cases for staging, the marts, split tickets and route expansion.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest

from farelake.operators import connections, marts, routes, staging
from farelake.schemas import BRONZE, ROUTE_ENTRIES


def _bronze(spark, rows):
    full = [
        (o, d, v, "usd", dep, None, ch, found, None, f'{{"id":{i}}}', f"{pull}T15:00:00+00:00", pull)
        for (i, o, d, v, dep, ch, found, pull) in rows
    ]
    return spark.createDataFrame(full, BRONZE)


EDGE_ROWS = [
    (1, "JFK", "LHR", 400.0, "2026-09-07", 0, "2026-08-17T09:30:00", "2026-08-18"),  # ordinary
    (2, "JFK", "LHR", 400.0, "2026-09-07", 0, "2026-08-17T09:30:00", "2026-08-19"),  # repeat of 1
    (3, "JFK", "LHR", 300.0, "2026-09-08", 1, "2026-08-17T00:00:00", "2026-08-18"),  # midnight
    (4, "JFK", "LHR", 200.0, "2026-08-16", 1, "2026-08-17T12:00:00", "2026-08-18"),  # stale
    (5, "JFK", "LHR", 500.0, "2026-08-18", None, "2026-08-18T23:59:59", "2026-08-19"),  # same day
    (6, "BOS", "KEF", 250.0, "2026-09-12", 0, None, "2026-08-18"),  # NULL in the key
    (7, "BOS", "KEF", 250.0, "2026-09-12", 0, None, "2026-08-19"),  # repeat of 6
    (8, "BOS", "KEF", 251.0, "2026-09-12", 0, "2026-08-18T00:00:00.5", "2026-08-19"),  # fraction
]


@pytest.fixture(scope="module")
def edge(spark):
    return _bronze(spark, EDGE_ROWS)


def _ids(df):
    return sorted(int(r["raw_json"][6:-1]) for r in df.select("raw_json").collect())


def test_staging_keeps_first_sightings(edge):
    s = staging.stage_observations(edge)
    assert _ids(s) == [1, 3, 4, 5, 6, 8]
    flags = {int(r["raw_json"][6:-1]): r["is_daily_aggregate"] for r in s.collect()}
    assert flags == {1: False, 3: True, 4: False, 5: False, 6: None, 8: True}
    first = {int(r["raw_json"][6:-1]): r["first_seen_pull_date"] for r in s.collect()}
    assert first[1] == dt.date(2026, 8, 18) and first[6] == dt.date(2026, 8, 18)


def test_fact_rows(edge):
    fact = marts.fact_price_observations(staging.stage_observations(edge, keep_raw_json=False))
    got = {
        (r["route"], r["price"]): (r["is_nonstop"], r["is_daily_aggregate"], r["days_before_departure"],
                                   r["depart_day_of_week"])
        for r in fact.collect()
    }
    assert got == {
        ("JFK-LHR", 400.0): (True, False, 21, "Monday"),
        ("JFK-LHR", 300.0): (False, True, 22, "Tuesday"),
        ("JFK-LHR", 500.0): (None, False, 0, "Tuesday"),
        ("BOS-KEF", 251.0): (True, True, 25, "Saturday"),
    }


def test_daily_summary(edge):
    daily = marts.route_daily_summary(staging.stage_observations(edge, keep_raw_json=False))
    got = {
        (r["route"], r["pull_date"].isoformat()): tuple(r)[4:]
        for r in daily.collect()
    }
    assert got == {
        ("JFK-LHR", "2026-08-18"): (3, 200.0, 300.0, 400.0, 100.0, 400.0, 1),
        ("JFK-LHR", "2026-08-19"): (1, 500.0, 500.0, 500.0, None, None, 0),
        ("BOS-KEF", "2026-08-18"): (1, 250.0, 250.0, 250.0, None, 250.0, 1),
        ("BOS-KEF", "2026-08-19"): (1, 251.0, 251.0, 251.0, None, 251.0, 1),
    }
    assert sum(r["observations"] for r in daily.collect()) == staging.stage_observations(edge).count()


def test_route_summary_in_order(edge):
    rows = [tuple(r) for r in marts.rank_routes(marts.route_summary(edge)).collect()]
    assert rows == [("JFK", "LHR", 5, 2, 200.0, 360.0, 500.0), ("BOS", "KEF", 3, 2, 250.0, 250.0, 251.0)]


def test_half_cent_mean_rounds_away_from_zero(spark):
    rows = [(i, "JFK", "LHR", v, "2026-09-07", 0, f"2026-08-17T09:3{i}:00", "2026-08-18")
            for i, v in enumerate([1.0, 1.01, 1.0, 1.01])]
    daily = marts.route_daily_summary(staging.stage_observations(_bronze(spark, rows)))
    assert daily.collect()[0]["avg_price"] == 1.01  # exact mean 1.005


def test_untypable_text_is_quarantined(spark):
    rows = [
        (1, "JFK", "LHR", 10.0, "2026-09", 0, "2026-08-17T09:30:00", "2026-08-18"),
        (2, "JFK", "LHR", 11.0, "06/12/2026", 0, "2026-08-17T09:30:00", "2026-08-18"),
        (3, "JFK", "LHR", 12.0, "2026-02-30", 0, "2026-08-17T09:30:00", "2026-08-18"),
        (4, "JFK", "LHR", 13.0, "", 0, "2026-08-17T09:30:00", "2026-08-18"),
        (5, "JFK", "LHR", 14.0, "2026-09-01", 0, "2026-08-17 09:30:00", "2026-08-18"),
        (6, "JFK", "LHR", 15.0, None, 0, "2026-08-17T09:30:00", "2026-08-18"),
    ]
    b = _bronze(spark, rows)
    assert _ids(staging.stage_observations(b)) == [6]
    bad = {(int(r["raw_json"][6:-1]), r["bad_column"]) for r in staging.bronze_cast_failures(b).collect()}
    assert bad == {(1, "depart_date"), (2, "depart_date"), (3, "depart_date"), (4, "depart_date"),
                   (5, "found_at")}


SPLIT_ROWS = [
    ("DTW", "LHR", "2026-09-10", 600.0), ("DTW", "LHR", "2026-09-10", 650.0),
    ("DTW", "KEF", "2026-09-10", 250.0), ("DTW", "KEF", "2026-09-12", 200.0),
    ("KEF", "LHR", "2026-09-09", 10.0), ("KEF", "LHR", "2026-09-10", 120.0),
    ("KEF", "LHR", "2026-09-11", 90.0), ("KEF", "LHR", "2026-09-12", 20.0),
    ("DTW", "DUB", "2026-09-10", 580.0), ("DUB", "LHR", "2026-09-10", 50.0),
    ("DTW", "JFK", "2026-09-10", 80.0), ("JFK", "LHR", "2026-09-10", 300.0),
]


def test_split_tickets_worked_example(spark):
    rows = [(i, o, d, v, dep, 0, "2026-08-17T09:30:00", "2026-08-18") for i, (o, d, dep, v) in enumerate(SPLIT_ROWS)]
    got = [tuple(r) for r in connections.rank_savings(
        connections.split_ticket_opportunities(_bronze(spark, rows))).collect()]
    assert got == [
        ("2026-09-10", "KEF", 1, 600.0, 250.0, 90.0, 340.0, 260.0),
        ("2026-09-10", "KEF", 0, 600.0, 250.0, 120.0, 370.0, 230.0),
        ("2026-09-10", "DUB", 0, 600.0, 580.0, 50.0, 630.0, -30.0),
    ]


def test_multi_hop_worked_example(spark):
    rows = [
        (1, "AAA", "BBB", 300.0, "2026-09-10", 0, None, "2026-08-18"),
        (2, "AAA", "KEF", 100.0, "2026-09-10", 0, None, "2026-08-18"),
        (3, "KEF", "BBB", 200.0, "2026-09-11", 0, None, "2026-08-18"),
        (4, "AAA", "DUB", 50.0, "2026-09-10", 0, None, "2026-08-18"),
        (5, "DUB", "KEF", 200.0, "2026-09-10", 0, None, "2026-08-18"),
        (6, "KEF", "EEE", 10.0, "2026-09-11", 0, None, "2026-08-18"),
        (7, "ZZZ", "DUB", 5.0, "2026-09-10", 0, None, "2026-08-18"),
        (8, "ZZZ", "EEE", 1000.0, "2026-09-10", 0, None, "2026-08-18"),
        (9, "KEF", "EEE", 0.0, "2026-09-10", 0, None, "2026-08-18"),  # not a sane fare
        (10, "DUB", "EEE", 5.0, "2026-09-12", 0, None, "2026-08-18"),  # too late after 09-10
    ]
    hubs = spark.createDataFrame([("KEF", "x"), ("DUB", "y"), ("KEF", "x")], "hub string, region string")
    got = {(r["origin"], r["dest"], r["depart_date"].isoformat()): (r["legs"], r["total_price"])
           for r in connections.cheapest_multi_hop_fares(_bronze(spark, rows), hubs).collect()}
    assert got[("AAA", "BBB", "2026-09-10")] == (1, 300.0)  # one leg ties two legs at 300
    assert got[("AAA", "EEE", "2026-09-10")] == (2, 110.0)  # via KEF; via DUB and KEF costs 260
    assert got[("ZZZ", "EEE", "2026-09-10")] == (3, 215.0)  # via DUB then KEF beats 1000 direct
    assert got[("DUB", "EEE", "2026-09-10")] == (2, 210.0)  # the 09-12 leg cannot follow 09-10
    assert got[("DUB", "EEE", "2026-09-12")] == (1, 5.0)
    assert ("KEF", "EEE", "2026-09-10") not in got  # its only fare is not sane


def _entries(spark, rows):
    return spark.createDataFrame(rows, ROUTE_ENTRIES)


def test_route_expansion_order_and_fallbacks(spark):
    rows = [
        (1, "JFK", None, "LHR", None),
        (2, None, ["JFK", "BOS"], None, ["LHR", "KEF"]),
        (3, "SFO", [], None, ["NRT"]),
        (4, "SFO", ["LAX"], "LAX", None),
    ]
    got = [tuple(r) for r in routes.expand_routes(_entries(spark, rows)).orderBy("route_pos").collect()]
    assert got == [(1, "JFK", "LHR"), (2, "JFK", "KEF"), (3, "BOS", "LHR"), (4, "BOS", "KEF"),
                   (5, "SFO", "NRT"), (6, "LAX", "LAX")]


def test_entry_without_a_side_fails(spark):
    with pytest.raises(Exception, match="no usable origin or destination"):
        routes.expand_routes(_entries(spark, [(1, None, None, "LHR", None)])).collect()


def test_validation_flags_malformed_codes(spark):
    rows = [(1, "dtw", None, "LHR", []), (2, None, ["JFK", "JFK "], None, None), (3, "ABCD", [], "LHR", None)]
    got = sorted(tuple(r) for r in routes.validate_route_entries(_entries(spark, rows)).collect())
    assert got == sorted([(1, "origin", "dtw"), (2, "origin", "JFK "), (2, "destination", None),
                          (3, "origin", "ABCD")])
