"""What jobs read and how many files they write, seen in plans and folders."""

import datetime as dt
import os

from pyspark.sql import functions as F
from farelake.plans import incremental as inc
from farelake.schemas import STAGING


def response(day, hour="15", body='{"success":true,"data":[]}'):
    return (1, "JFK", "LHR", "usd", 200, body, f"{day}T{hour}:00:00+00:00", day)


def plan(df):
    return df._jdf.queryExecution().toString()


def test_files_follow_the_size_of_days_not_the_number_of_tasks(spark, tmp_path):
    root = str(tmp_path / "staging")
    rows = spark.range(4000, numPartitions=40).select(*(
        (F.date_add(F.lit("2026-08-01").cast("date"), (F.col("id") % 5).cast("int")) if f.name == "first_seen_pull_date" else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in STAGING.fields
    ))
    inc.write_staging_table(rows, root)
    files = {d: len([f for f in os.listdir(f"{root}/{d}") if f.endswith(".parquet")]) for d in os.listdir(root) if "=" in d}
    assert len(files) == 5 and set(files.values()) == {1}


def test_one_late_sighting_does_not_widen_the_scan(spark, monkeypatch):
    found = ["2026-05-02 10:00:00", "2026-08-30 23:59:59", "2026-08-31 00:00:00"]
    keys = spark.createDataFrame([(f,) for f in found], "found_at string").select(F.col("found_at").cast("timestamp_ntz"))
    days = inc._found_days(keys)
    late, end = dt.date(2026, 5, 2), dt.date(2026, 9, 1)
    assert days == inc.FoundDays(((late, dt.date(2026, 5, 3)), (dt.date(2026, 8, 30), end)), False)
    texts = ["2026-05-02T00:00:00", "2026-05-03T00:00:00", "2026-07-01T12:00:00", "2026-08-31T23:59:59.5", "2026-09-01T00:00:00", None]
    raw = spark.createDataFrame([(t,) for t in texts], "found_at string")
    typed = raw.select(F.to_timestamp_ntz("found_at").alias("found_at"))
    assert inc._found_near(raw, days).count() == inc._found_near(typed, days).count() == 2
    undated = inc._found_days(keys.limit(0).union(spark.sql("SELECT CAST(NULL AS timestamp_ntz)")))
    assert undated == inc.FoundDays((), True) and inc._found_near(raw, undated).count() == 1
    monkeypatch.setattr(inc, "MOST_STRETCHES", 1)
    assert inc._found_days(keys).stretches == ((late, end),)
