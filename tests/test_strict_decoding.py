import json

from pyspark.sql import functions as F

from farelake.operators.insights import booking_window
from farelake.operators.staging import type_observations
from farelake.schemas import RESPONSES
from farelake.sources.tables import bronze_fares


def responses(spark, bodies):
    """Made-up responses, all with status 200."""
    values = {"origin": "JFK", "destination": "LHR", "currency": "usd", "status": 200, "pulled_at_utc": "2026-09-01T15:00:00+00:00", "pull_date": "2026-09-01"}
    return spark.createDataFrame([tuple((values | {"response_id": i, "body": b})[f.name] for f in RESPONSES.fields) for i, b in enumerate(bodies)], RESPONSES)


def test_line_breaks_and_huge_numbers(spark, small_dir):
    row = bronze_fares(spark, small_dir).limit(1).withColumns({"found_at": F.lit("2026-08-01T10:00:00.5\n"), "distance": F.lit(1 << 40)})
    typed = type_observations(row).first()
    assert typed["found_at"] is None and typed["_quarantined"] and typed["distance_km"] is None


def test_equal_means_share_a_rank(spark):
    fact = spark.createDataFrame([("A-B", 1, 100.1), *[("A-B", 8, 100.1)] * 3], "route string, days_before_departure long, price double")
    assert [r["price_rank"] for r in booking_window(fact).collect()] == [1, 1]
