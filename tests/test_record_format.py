import pytest
from pyspark.sql import functions as F

from farelake.operators import record_format
from tests.oracle import assert_same

# Made-up raw records, some of them damaged on purpose.
RECORDS = {
    '{"a": 1, "b": "1", "c": 1.5e3, "d": null, "e": [1, "x"], "f": {"g": 1}, "h": true, "i": ""}': [
        ("a", "number"), ("b", "string"), ("c", "number"), ("d", "null"), ("e", "array"), ("f", "object"), ("h", "boolean"),
        ("i", "string")],
    r'{"café": "{\"x\": 1}", " A ": "[", "a\"b:": "c\\", "": "true"}': [
        ("café", "string"), (" A ", "string"), ('a"b:', "string"), ("", "string")],
    '{"a": {"b": 1, "b": 2}, "a": {}}': [("a", "object")],
    "{}": [],
    ' {"a" : "b:" }\n': [("a", "string")],
    **dict.fromkeys(
        ['{"a": 1} more', '{"a": 1}, {"b": 1}', '{"a": 1}, {}', '[{"a": 1}]', "7", "null", "", "{'a': 1}", '{"a": NaN}', r'{"a": "\q"}', '{"a": 1'],
        [(None, "invalid")]),
}


def test_fields_are_typed_as_written(spark):
    rows = spark.createDataFrame([(r,) for r in RECORDS], "raw_json string")
    got = {r["raw_json"]: list(map(tuple, r["f"])) for r in rows.withColumn("f", record_format.field_types()).collect()}
    assert got == RECORDS


def test_each_record_is_decoded_once(spark):
    rows = spark.createDataFrame([("2026-05-01", r) for r in RECORDS], "pull_date string, raw_json string")
    plan = record_format.record_format_drift(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") + plan.count("from_json") == 1


def test_damaged_characters_do_not_stop_the_job(spark):
    # Made up: a byte that is not UTF-8, and half of a surrogate pair.
    rows = spark.createDataFrame([(bytearray(b'{"\xff": 1}'),), (bytearray(rb'{"\ud800": 1}'),)], "raw binary").select(F.col("raw").cast("string").alias("raw_json"))
    assert [r["f"][0]["field"] for r in rows.select(record_format.field_types().alias("f")).collect()] == ["\ufffd", "?"]


def test_very_long_texts_are_read(spark):
    rows = spark.range(1).select(F.concat(F.lit('{"a": "'), F.repeat(F.lit(r"x\n"), 500_000), F.lit('"}')).alias("raw_json"))
    assert rows.select(F.explode(record_format.field_types()).alias("f")).select("f.*").collect() == [("a", "string")]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, which, request):
    tables = request.getfixturevalue(which)
    assert assert_same(record_format.record_format_drift_from_tables(spark, tables), record_format.RECORD_FORMAT_DRIFT_SQL, tables) > 0
