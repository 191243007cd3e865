"""Randomised staging checks: made-up dirty bronze batches against the DuckDB statements."""

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farelake.operators import marts, staging
from farelake.schemas import BRONZE
from farelake.sources.tables import bronze_fares
from tests.oracle import assert_same

ROUTES = st.sampled_from([("JFK", "LHR"), ("BOS", "KEF"), ("dtw", "LHR")])
DAYS = st.sampled_from(["2026-08-18", "2026-08-19", "2026-08-20"])
DEPART = st.sampled_from([None, "2026-09-07", "2026-09-08", "2026-09", "2026-02-30", "", "07/09/2026"])
FOUND = st.sampled_from([
    None, "2026-08-17T09:30:00", "2026-08-17T00:00:00", "2026-08-18T00:00:00.5", "2026-08-17 09:30:00",
    "2026-08-17T25:00:00",
])
PRICE = st.sampled_from([None, 0.0, -5.0, 100.0, 100.01, 250.5, 20000.0, 20000.01])
STOPS = st.sampled_from([None, 0, 1, 2])

ROW = st.tuples(ROUTES, PRICE, st.sampled_from(["usd", "eur"]), DEPART, st.sampled_from([None, "2026-09-14"]),
                STOPS, FOUND, st.sampled_from([None, 5540]), DAYS, st.sampled_from(["00", "03"]))


def _write(rows) -> str:
    folder = tempfile.mkdtemp(prefix="farelake-random-")
    cols = {f.name: [] for f in BRONZE.fields}
    for i, ((o, d), v, cur, dep, ret, ch, found, km, day, minute) in enumerate(rows):
        for name, val in zip(
            cols,
            (o, d, v, cur, dep, ret, ch, found, km, f'{{"id":{i % 3}}}', f"{day}T15:{minute}:00+00:00", day),
        ):
            cols[name].append(val)
    types = {"value": pa.float64(), "number_of_changes": pa.int32(), "distance": pa.int64()}
    table = pa.table({n: pa.array(v, type=types.get(n, pa.string())) for n, v in cols.items()})
    pq.write_table(table, f"{folder}/bronze_fares.parquet")
    for name, schema in (("fare_responses", "response_id BIGINT"), ("route_entries", "entry_id BIGINT"),
                         ("hubs", "hub VARCHAR")):
        pq.write_table(pa.table({schema.split()[0]: pa.array([], type=pa.int64() if "BIGINT" in schema
                                                              else pa.string())}), f"{folder}/{name}.parquet")
    return folder


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25))
def test_random_batches_match_the_statements(spark, rows):
    folder = _write(rows)
    b = bronze_fares(spark, folder)
    assert_same(staging.stage_observations(b), staging.STAGE_OBSERVATIONS_SQL, folder)
    assert_same(marts.route_daily_summary(staging.stage_observations(b)), marts.ROUTE_DAILY_SUMMARY_SQL, folder)
    assert_same(marts.fact_price_observations(staging.stage_observations(b)), marts.FACT_PRICE_OBSERVATIONS_SQL,
                folder)
