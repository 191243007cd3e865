from farelake.operators.routes import build_requests, expand_routes
from farelake.plans.pull import pull_reports, run_daily_pull
from farelake.schemas import ROUTE_ENTRIES
from farelake.sources.lake import read_bronze, read_manifests
from farelake.sources.workspace import fresh_dir


def serve(*working):
    """A made-up fare service that answers for the given origins only."""

    def transport(batch):
        ok = batch["origin"].isin(working)
        body = '{"success":true,"data":[{"value":310},{"value":320}]}'
        return batch.assign(status=ok.map({True: 200, False: 503}), body=ok.map({True: body, False: "busy"}))

    return transport


def test_pulls_replace_their_day_and_repeat_without_effect(spark):
    entries = spark.createDataFrame([(1, None, ["JFK", "BOS"], "LHR", None)], ROUTE_ENTRIES)
    requests = build_requests(expand_routes(entries))
    landing, lake, manifests = (fresh_dir(spark, n) for n in ("landing", "lake", "manifests"))

    def pull(hour, *working):
        return run_daily_pull(requests, serve(*working), landing, lake, manifests, f"2026-09-11T{hour}:00:00+00:00", 2)

    failed = pull("09")
    assert (failed.routes_attempted, failed.routes_succeeded, failed.day_rows, failed.exit_code) == (2, 0, 0, 1)
    full = pull("10", "JFK", "BOS")
    assert (full.routes_succeeded, full.records, full.day_rows, full.exit_code) == (2, 4, 4, 0)
    # The same pull again does not ask the service, which would fail now.
    assert pull("10") == full
    part = pull("11", "JFK")
    assert (part.routes_succeeded, part.day_rows) == (1, 2)
    # When every route fails, the day keeps its rows and the manifest says so.
    assert (pull("12").day_rows, pull("12").exit_code) == (2, 1)
    assert read_bronze(spark, lake).count() == 2
    assert [(m["routes_attempted"], m["routes_succeeded"]) for m in read_manifests(spark, manifests).collect()] == [(2, 0)]
    assert pull_reports(spark, [failed, full]).count() == 2
