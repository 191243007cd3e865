"""Command line for the daily jobs: ``python -m farelake <command> ...``.

Commands:

* ``fetch``   call the fare service for every configured route, land the answers and apply them to the lake
* ``ingest``  apply landed response files to the lake and write manifests
* ``build``   run the quality-gated mart build over the lake
* ``daily``   ingest, then build; exits 1 when a run had no successful route or a check failed
* ``daily-incremental``  ingest, then refresh only affected partitions of persisted staging and marts
* ``stream``  ingest landed response files incrementally from a checkpoint, then stop
* ``sql``     run a SQL file over the registered lake and marts and show the result

``ingest``, ``daily`` and ``daily-incremental`` handle each landed run once: with
nothing new they change nothing and exit 0. ``fetch`` exits 1 when no route succeeded.

The Spark session comes from ``spark-submit`` or the environment; jobs that
persist intermediate results use the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="farelake")
    sub = p.add_subparsers(dest="command", required=True)

    def paths(cmd, *names):
        for n in names:
            cmd.add_argument(f"--{n}", required=True)

    fetch = sub.add_parser("fetch")
    paths(fetch, "routes", "service", "landing", "lake", "manifests")
    fetch.add_argument("--started", default=None, help="run start, YYYY-MM-DDTHH:MM:SS+00:00; default: now")
    fetch.add_argument("--concurrency", type=int, default=8)
    paths(sub.add_parser("ingest"), "landing", "lake", "manifests")
    paths(sub.add_parser("build"), "lake", "marts")
    paths(sub.add_parser("daily"), "landing", "lake", "manifests", "marts")
    paths(sub.add_parser("daily-incremental"), "landing", "lake", "manifests", "staging", "marts")
    stream = sub.add_parser("stream")
    paths(stream, "landing", "lake", "manifests", "checkpoint")
    stream.add_argument("--files-per-batch", type=int, default=None)
    sql = sub.add_parser("sql")
    sql.add_argument("file")
    paths(sql, "lake")
    sql.add_argument("--marts", default=None)
    sql.add_argument("--param", action="append", default=[], help="name=value for :name in the SQL")
    sql.add_argument("--rows", type=int, default=100)
    return p


def _apply_new_runs(spark: SparkSession, args: argparse.Namespace, landed: DataFrame) -> int:
    """Run an ingesting command on the runs not handled yet; 1 if one of them failed or a check did."""
    from farelake.plans.build import daily_refresh
    from farelake.plans.incremental import incremental_daily_refresh
    from farelake.plans.ingest import apply_landed_runs, find_new_runs

    new = find_new_runs(spark, landed, f"{args.manifests}/_handled_runs")
    if new is None:
        print("no new runs")
        return 0
    work = (spark, new.responses, args.lake, args.manifests)
    report = None
    if args.command == "ingest":
        apply_landed_runs(*work, new.manifest_days)
    elif args.command == "daily":
        report = daily_refresh(*work, args.marts, new.manifest_days).build.report
    else:
        report, days = incremental_daily_refresh(*work, args.staging, args.marts, new.manifest_days)
        print("recomputed first-seen days:", ", ".join(days) or "none")
    new.remember()
    if report is not None:
        report.show(truncate=False)
    return int(new.any_failed or (report is not None and not report.filter("status = 'fail'").isEmpty()))


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"farelake-{args.command}").getOrCreate()
    from farelake.sources.lake import read_bronze, read_table_at
    from farelake.streaming.ingest_stream import ingest_available, read_landed

    if args.command == "fetch":
        from farelake.operators.routes import build_requests, expand_routes
        from farelake.plans.pull import pull_reports, run_daily_pull
        from farelake.schemas import ROUTE_ENTRIES
        from farelake.sources.fetch import HttpTransport

        started = args.started or dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")
        requests = build_requests(expand_routes(spark.read.schema(ROUTE_ENTRIES).parquet(args.routes)))
        report = run_daily_pull(
            requests, HttpTransport(args.service), args.landing, args.lake, args.manifests, started, args.concurrency
        )
        pull_reports(spark, [report]).show(truncate=False)
        return report.exit_code
    if args.command in ("ingest", "daily", "daily-incremental"):
        return _apply_new_runs(spark, args, read_landed(spark, args.landing))
    if args.command == "build":
        from farelake.plans.build import build_marts_gated

        result = build_marts_gated(read_bronze(spark, args.lake), args.marts)
        result.report.show(truncate=False)
        return 0 if result.ok else 1
    if args.command == "stream":
        ingest_available(spark, args.landing, args.lake, args.manifests, args.checkpoint, args.files_per_batch)
        return 0
    if args.command == "sql":
        from farelake.plans.adhoc import register_views, run_sql_file
        from farelake.plans.build import FACT_TABLE, SUMMARY_TABLE
        from farelake.sources.versions import published_tables

        marts = None
        if args.marts:
            # The incremental job keeps its marts beside the published versions, under their own names.
            marts = published_tables(spark, args.marts) or {
                name: read_table_at(spark, f"{args.marts}/{name}") for name in (FACT_TABLE, SUMMARY_TABLE)
            }
        register_views(spark, read_bronze(spark, args.lake), marts)
        params = dict(p.split("=", 1) for p in args.param)
        run_sql_file(spark, args.file, params or None).show(args.rows, truncate=False)
        return 0
    return 2


if __name__ == "__main__":
    sys.exit(main())
