"""Continuous ingestion of landed responses.

Landed response files are read as a file stream. A micro-batch decodes its own
responses and keeps what it found beside the stream's progress: a line per
response, and the records served. Each pull day it touched is then replaced
whole from what is kept of that day, by its latest run with a successful route.
Nothing is decoded twice, however often a day is touched.

What a micro-batch keeps is filed under its number, so a batch replayed after
a crash replaces its own earlier attempt. A run split across micro-batches, or
a stop and restart from the checkpoint, converge on the batch result too.
Streaming deduplication is deliberately not used: first sightings depend on
all history, and a rerun can withdraw records, which a keep-first-arrival
stream cannot undo.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from farelake.operators.responses import shape_records
from farelake.plans.ingest import apply_decoded_runs, decoded_responses
from farelake.schemas import BRONZE_COLUMNS, RESPONSES
from farelake.sources.lake import gathered, read_bronze

#: What is kept of each decoded response: enough to choose runs and to write manifests.
DECODED = StructType([
    StructField("pulled_at_utc", StringType()), StructField("route", StringType()), StructField("status", IntegerType()),
    StructField("outcome", StringType()), StructField("n_records", IntegerType()), StructField("_excerpt", StringType()),
    StructField("pull_date", StringType()),
])


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed responses; the folder is partitioned by pull day, so day filters prune it."""
    return spark.read.schema(RESPONSES).parquet(landing_dir).select(*[f.name for f in RESPONSES.fields])


def _keep(rows: DataFrame, root: str, batch_id: int) -> None:
    """File rows under their pull day and the micro-batch that decoded them."""
    (
        gathered(rows.withColumn("batch", F.lit(batch_id)), "pull_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("pull_date", "batch").parquet(root)
    )


def ingest_batch(spark: SparkSession, lake_root: str, manifest_root: str, decoded_root: str):
    """The micro-batch handler: decode the batch's responses, then replace the days they touch."""
    responses_root, records_root = f"{decoded_root}/responses", f"{decoded_root}/records"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = decoded_responses(batch)
        days = [r[0] for r in parsed.select("pull_date").distinct().collect()]  # one row per day
        if not days:
            return
        _keep(shape_records(parsed).select(*BRONZE_COLUMNS), records_root, batch_id)
        _keep(parsed.select(*DECODED.names), responses_root, batch_id)
        touched = F.col("pull_date").isin(days)
        known = spark.read.schema(DECODED).parquet(responses_root).filter(touched)
        records = read_bronze(spark, records_root).filter(touched)
        apply_decoded_runs(
            spark, known, lambda runs: records.join(runs, ["pull_date", "pulled_at_utc"]), lake_root, manifest_root)

    return handle


def start_ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    lake_root: str,
    manifest_root: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting landed response files; ``available_now`` processes what is there and stops.

    ``checkpoint_dir`` holds the stream's progress and what it has decoded. The
    two belong together: to start anew, give another folder.
    """
    reader = spark.readStream.schema(RESPONSES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.parquet(landing_dir)
        .writeStream.foreachBatch(ingest_batch(spark, lake_root, manifest_root, f"{checkpoint_dir}/decoded"))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_available(
    spark: SparkSession,
    landing_dir: str,
    lake_root: str,
    manifest_root: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Process every landed file not yet processed, then stop."""
    query = start_ingest_stream(
        spark, landing_dir, lake_root, manifest_root, checkpoint_dir, files_per_batch
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
