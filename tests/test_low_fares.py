import json

from farelake.schemas import BRONZE, RESPONSES
from farelake.sources.lake import append_landed
from farelake.sources.tables import bronze_fares, fare_responses
from farelake.sources.workspace import fresh_dir
from farelake.streaming import low_fares
from tests.conftest import data_root
from tests.oracle import assert_same


def test_alerts_match_all_fares_compared_at_once(spark):
    tables = f"{data_root()}/sf0.01"
    landing, lows, checkpoint = (fresh_dir(spark, n) for n in ("landing", "lows", "checkpoint"))
    append_landed(fare_responses(spark, tables), landing, files=2)
    low_fares.watch_available(spark, landing, lows, checkpoint, files_per_batch=3)
    alerts = low_fares.trip_low_alerts(spark, lows, bronze_fares(spark, tables))
    assert assert_same(alerts, low_fares.TRIP_LOW_ALERTS_SQL, tables) > 0


def test_a_run_split_over_restarts_alerts_once(spark):
    landing, lows, checkpoint = (fresh_dir(spark, n) for n in ("landing", "lows", "checkpoint"))
    past = [("JFK", "LHR", 400.0, "usd", "2026-10-01", None, 0, None, None, "{}", "2026-08-31T15:00:00+00:00", "2026-08-31")]
    history = spark.createDataFrame(past, BRONZE)

    def land(number, day, *fares):
        # Made-up responses of one run.
        body = json.dumps({"success": True, "data": [{"value": f, "depart_date": "2026-10-01"} for f in fares]})
        row = (number, "JFK", "LHR", "usd", 200, body, f"{day}T15:00:00+00:00", day)
        append_landed(spark.createDataFrame([row], RESPONSES), landing)
        low_fares.watch_available(spark, landing, lows, checkpoint)
        return [(r.pull_date, r.previous_low, r.new_low) for r in low_fares.trip_low_alerts(spark, lows, history).orderBy("pull_date").collect()]

    assert land(1, "2026-09-01", 400.0) == []
    assert land(2, "2026-09-02", 390.0, 395.0) == [("2026-09-02", 400.0, 390.0)]
    assert land(3, "2026-09-02", 380.0) == [("2026-09-02", 400.0, 380.0)]
    assert land(4, "2026-09-03", 385.0) == [("2026-09-02", 400.0, 380.0)]
