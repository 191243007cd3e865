"""Randomised fare graphs: made-up fares against the exhaustive DuckDB enumerations."""

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farelake.operators import connections as c
from farelake.schemas import BRONZE
from farelake.sources.tables import bronze_fares, hubs
from tests.oracle import assert_same

AIRPORTS = ["DTW", "LHR", "KEF", "DUB", "JFK"]
FARE = st.tuples(
    st.sampled_from(AIRPORTS), st.sampled_from(AIRPORTS),
    st.sampled_from(["2026-09-10", "2026-09-11", "2026-09-12", "2026-9-11", None]),
    st.sampled_from([None, -1.0, 0.0, 50.0, 100.0, 150.0, 250.0, 600.0, 25000.0]),
)
HUBS = st.lists(st.sampled_from(["KEF", "DUB", "JFK", "DTW"]), min_size=1, max_size=4)


def _write(fares, hub_list) -> str:
    folder = tempfile.mkdtemp(prefix="farelake-graph-")
    n = len(fares)
    cols = {f.name: [None] * n for f in BRONZE.fields}
    for i, (o, d, day, v) in enumerate(fares):
        cols["origin_requested"][i], cols["destination_requested"][i] = o, d
        cols["depart_date"][i], cols["value"][i] = day, v
        cols["currency"][i], cols["raw_json"][i] = "usd", "{}"
        cols["pulled_at_utc"][i], cols["pull_date"][i] = "2026-09-01T15:00:00+00:00", "2026-09-01"
    types = {"value": pa.float64(), "number_of_changes": pa.int32(), "distance": pa.int64()}
    pq.write_table(pa.table({k: pa.array(v, type=types.get(k, pa.string())) for k, v in cols.items()}),
                   f"{folder}/bronze_fares.parquet")
    pq.write_table(pa.table({"hub": hub_list, "region": ["x"] * len(hub_list)}), f"{folder}/hubs.parquet")
    for name in ("fare_responses", "route_entries"):
        pq.write_table(pa.table({"id": pa.array([], type=pa.int64())}), f"{folder}/{name}.parquet")
    return folder


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(FARE, min_size=1, max_size=30), HUBS)
def test_random_graphs_match_enumeration(spark, fares, hub_list):
    folder = _write(fares, hub_list)
    b, h = bronze_fares(spark, folder), hubs(spark, folder)
    assert_same(c.split_ticket_opportunities(b), c.SPLIT_TICKET_OPPORTUNITIES_SQL, folder)
    assert_same(c.split_tickets_all_routes(b, h), c.SPLIT_TICKETS_ALL_ROUTES_SQL, folder)
    assert_same(c.best_split_per_date(c.split_tickets_all_routes(b, h)), c.BEST_SPLIT_PER_DATE_SQL, folder)
    assert_same(c.cheapest_multi_hop_fares(b, h), c.CHEAPEST_MULTI_HOP_FARES_SQL, folder)
