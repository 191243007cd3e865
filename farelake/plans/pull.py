"""The daily collection job: fetch every configured route, store the day, report the run."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.responses import parse_responses
from farelake.plans.ingest import ingest_new_runs, run_outcomes, seed_lake
from farelake.schemas import BRONZE
from farelake.sources.fetch import Transport, fetch_and_land
from farelake.sources.lake import read_bronze

PULL_REPORT = (
    "pull_date string, pulled_at_utc string, routes_attempted bigint, routes_succeeded bigint, "
    "records bigint, day_rows bigint, exit_code int"
)


@dataclass
class PullReport:
    """What one pull did; ``day_rows`` are the lake's rows of its pull day afterwards."""

    pull_date: str
    pulled_at_utc: str
    routes_attempted: int
    routes_succeeded: int
    records: int
    day_rows: int

    @property
    def exit_code(self) -> int:
        return 0 if self.routes_succeeded else 1


def pull_reports(spark: SparkSession, reports: list[PullReport]) -> DataFrame:
    return spark.createDataFrame([(*astuple(r), r.exit_code) for r in reports], PULL_REPORT)


def run_daily_pull(
    requests: DataFrame, transport: Transport, landing_dir: str, lake_root: str, manifest_root: str,
    pulled_at_utc: str, concurrency: int = 8,
) -> PullReport:
    """Fetch every planned request, land the answers once, apply them to the lake and report.

    Failed routes are landed too and stop nothing. If every route failed, the
    day's rows stay and only its manifest is written. Repeating a pull with the
    same ``pulled_at_utc`` neither calls the service nor changes the lake.
    """
    spark, day = requests.sparkSession, pulled_at_utc[:10]
    landed = fetch_and_land(requests, transport, landing_dir, pulled_at_utc, day, concurrency)
    seed_lake(spark.createDataFrame([], BRONZE), lake_root)  # so that the lake exists
    ingest_new_runs(spark, landed, lake_root, manifest_root, f"{manifest_root}/_handled_runs")
    counts = run_outcomes(parse_responses(landed), F.count(F.lit(1)).alias("_routes")).first()
    attempted, succeeded, records = (counts["_routes"], counts["_ok"], counts["_records"]) if counts else (0, 0, 0)
    day_rows = read_bronze(spark, lake_root).filter(F.col("pull_date") == day).count()
    return PullReport(day, pulled_at_utc, attempted, succeeded, records, day_rows)
