import io
import re
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from farelake.operators import connections, staging
from farelake.schemas import BRONZE
from farelake.sources.lake import empty_days, read_bronze, write_bronze
from farelake.sources.tables import bronze_fares, hubs
from farelake.sources.workspace import fresh_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_staging_does_not_depend_on_partitioning(spark, odd_dir):
    b = bronze_fares(spark, odd_dir)
    assert _rows(staging.stage_observations(b.repartition(1))) == _rows(
        staging.stage_observations(b.repartition(7, "raw_json"))
    )


def test_later_pulls_of_known_records_change_nothing(spark, small_dir):
    b = bronze_fares(spark, small_dir)
    later = b.withColumn("pull_date", F.date_format(F.date_add(F.to_date("pull_date"), 400), "yyyy-MM-dd"))
    assert _rows(staging.stage_observations(b)) == _rows(staging.stage_observations(b.unionByName(later)))


def test_lake_writes_are_idempotent_and_replace_whole_days(spark, small_dir):
    b = bronze_fares(spark, small_dir)
    root = fresh_dir(spark, "lake")
    write_bronze(b, root)
    write_bronze(b, root)
    assert _rows(read_bronze(spark, root)) == _rows(b)

    days = sorted(r[0] for r in b.select("pull_date").distinct().collect())
    one, other = days[0], days[1]
    replacement = b.filter(F.col("pull_date") == one).limit(1)
    write_bronze(replacement, root)
    assert read_bronze(spark, root).filter(F.col("pull_date") == one).count() == 1
    empty_days(spark, root, [one])
    lake = read_bronze(spark, root)
    assert lake.filter(F.col("pull_date") == one).count() == 0
    assert _rows(lake.filter(F.col("pull_date") == other)) == _rows(b.filter(F.col("pull_date") == other))
    assert lake.schema == BRONZE


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_fare_graph_plans_are_equi_joins_without_python(spark, small_dir):
    b, h = bronze_fares(spark, small_dir), hubs(spark, small_dir)
    for df in (
        connections.split_ticket_opportunities(b),
        connections.split_tickets_all_routes(b, h),
        connections.cheapest_multi_hop_fares(b, h),
    ):
        plan = _plan(df)
        assert not [f for f in FORBIDDEN if f in plan]


def test_single_route_predicate_reaches_the_scan(spark, small_dir):
    plan = _plan(connections.dated_fares(bronze_fares(spark, small_dir).filter(
        (F.col("origin_requested") == "DTW") | (F.col("destination_requested") == "LHR"))))
    assert "PushedFilters" in plan and "EqualTo(origin_requested,DTW)" in plan


def test_staging_limits_each_key_before_the_shuffle(spark, small_dir):
    plan = _plan(staging.stage_observations(bronze_fares(spark, small_dir), keep_raw_json=False))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert "raw_json" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_union_of_batches_keeps_repeats(spark, small_dir):
    from farelake.sources.lake import union_batches

    b = bronze_fares(spark, small_dir)
    first, rest = b.filter(F.col("pull_date") < "2026-07-01"), b.filter(F.col("pull_date") >= "2026-07-01")
    both = union_batches(rest, first, first)
    assert both.count() == b.count() + first.count()
    assert both.columns == b.columns
