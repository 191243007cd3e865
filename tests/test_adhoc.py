from farelake.plans import adhoc
from farelake.sources.tables import bronze_fares


def test_weekend_premium_compares_departures(spark):
    # Made-up facts: leaving on a Saturday costs twice as much as on a Tuesday.
    days = [("2026-08-01", 200.0)] * 5 + [("2026-08-04", 100.0)] * 5
    facts = spark.createDataFrame([("JFK-LHR", d, p) for d, p in days] + [("JFK-MAN", *days[0])], "route string, day string, price double")
    facts.selectExpr("route", "CAST(day AS DATE) AS depart_date", "price").createOrReplaceTempView("fct_price_observations")
    got = adhoc.run_sql(spark, adhoc.example_sql("weekend_premium.sql")).collect()
    assert [tuple(r) for r in got] == [("JFK-LHR", 5, 200.0, 100.0)]


def test_named_parameters_and_every_view(spark, small_dir):
    adhoc.register_views(spark, bronze_fares(spark, small_dir))
    for view in adhoc.VIEWS:
        assert adhoc.run_sql(spark, f"SELECT count(*) AS n FROM {view}").collect()[0]["n"] > 0
    n = adhoc.run_sql(
        spark, "SELECT count(*) AS n FROM route_daily_summary WHERE route = :route", {"route": "JFK-LHR"}
    ).collect()[0]["n"]
    assert n > 0


def test_route_pulse_example_runs(spark, small_dir):
    adhoc.register_views(spark, bronze_fares(spark, small_dir))
    rows = adhoc.run_sql(spark, adhoc.example_sql()).collect()
    assert len(rows) > 0 and {"route", "latest_min_price", "vs_typical"} <= set(rows[0].asDict())
