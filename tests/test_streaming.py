from farelake.schemas import RESPONSES
from farelake.sources.lake import append_landed, read_bronze, read_manifests
from farelake.sources.workspace import fresh_dir
from farelake.streaming import ingest_stream


def _run(day, stamp, bodies, start_id):
    # Made-up responses of one run; each body is (route, status, text).
    return [
        (start_id + i, o, d, "usd", status, text, f"{day}T{stamp}+00:00", day)
        for i, ((o, d), status, text) in enumerate(bodies)
    ]


RECORDS = '{"success":true,"data":[{"value":300,"depart_date":"2026-10-01","found_at":"2026-09-01T08:00:00"},{"value":"310.5"}]}'
EMPTY = '{"success":true,"data":[]}'
RESPONSES_ROWS = (
    _run("2026-09-01", "15:00:00", [(("JFK", "LHR"), 200, RECORDS), (("BOS", "LHR"), 503, "down")], 1)
    + _run("2026-09-01", "18:00:00", [(("JFK", "LHR"), 429, "slow down"), (("BOS", "LHR"), 200, "{bad")], 10)
    + _run("2026-09-02", "15:00:00", [(("JFK", "LHR"), 200, RECORDS), (("BOS", "LHR"), 200, RECORDS)], 20)
    + _run("2026-09-02", "19:00:00", [(("JFK", "LHR"), 200, EMPTY), (("BOS", "LHR"), 200, EMPTY)], 30)
)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _manifests(spark, root):
    return sorted(
        (r["pull_date"], r["started_at_utc"], r["routes_attempted"], r["routes_succeeded"],
         tuple(sorted(r["records_per_route"].items())), tuple(sorted(r["failures"])))
        for r in read_manifests(spark, root).collect()
    )


def test_a_replayed_batch_changes_nothing(spark):
    lake, manifests, kept = (fresh_dir(spark, n) for n in ("lake", "manifests", "decoded"))
    handle = ingest_stream.ingest_batch(spark, lake, manifests, kept)
    parts = [spark.createDataFrame([r], RESPONSES) for r in RESPONSES_ROWS if r[0] in (20, 21)]
    for number in (0, 1, 1, 0):
        handle(parts[number], number)
    assert read_bronze(spark, lake).count() == 4


def test_touched_day_reread_prunes_the_landing_folder(spark):
    import io
    from contextlib import redirect_stdout

    from pyspark.sql import functions as F

    from farelake.streaming.ingest_stream import read_landed

    landing = fresh_dir(spark, "landing")
    append_landed(spark.createDataFrame(RESPONSES_ROWS, RESPONSES), landing)
    df = read_landed(spark, landing).filter(F.col("pull_date").isin(["2026-09-02"]))
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    assert "PartitionFilters: [isnotnull(pull_date" in buf.getvalue()
    assert df.count() == 4
