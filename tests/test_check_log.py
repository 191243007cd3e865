from pyspark.sql import functions as F

from farelake.operators.quality import run_checks, staging_checks
from farelake.plans.check_log import check_changed_days, forget_days
from farelake.sources.workspace import fresh_dir

DAY = "first_seen_pull_date"
KINDS = "origin string, destination string, price double, depart_date string, currency string, first_seen_pull_date string"


def _fare(day, price=1.0, currency="USD"):
    return ("JFK", None if price == 2.0 else "LHR", price, "2026-10-01", currency, day)


def test_only_changed_days_are_read(spark):
    root = fresh_dir(spark, "checked")

    def write(*rows):
        spark.createDataFrame(rows, KINDS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(root)

    def gate():
        return check_changed_days(spark.read.schema(KINDS).parquet(root), root, DAY, staging_checks())

    def whole():
        return {r["check_name"]: r["failures"] for r in run_checks(spark.read.schema(KINDS).parquet(root), staging_checks()).collect()}

    write(_fare("2026-08-01", 2.0), _fare("2026-08-01", -1.0, "EUR"), _fare("2026-08-02", 1.0, "EUR"), _fare("2026-08-02", None, "GBP"), _fare(None, 0.0))
    first = gate()
    assert first == whole() and first["currency_accepted"] == 2 and first["price_sane"] == 2
    # Changed without notice, a day keeps its old results: it was not read again.
    write(_fare("2026-08-02"))
    assert gate() == first != whole()
    forget_days(spark, root, ["2026-08-02"])
    assert gate() == whole() == gate()
    lines = spark.read.parquet(f"{root}/_checks")
    assert lines.filter(F.col("number") == 3).select("day").distinct().collect() == [("2026-08-02",)]
