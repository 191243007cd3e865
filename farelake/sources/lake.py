"""The bronze lake, run manifests and published marts.

Bronze is a Parquet dataset with one Hive-style folder per pull date
(``{root}/pull_date=YYYY-MM-DD/``). A pull day is always replaced whole: a
rerun of a day swaps in exactly that run's records, even when there are
none, and every other day is left untouched. Manifests live under their own
root so that replacing a day's data never deletes its audit record.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.schemas import BRONZE, BRONZE_COLUMNS, MANIFEST

_DATA_SCHEMA = StructType([f for f in BRONZE.fields if f.name != "pull_date"])


def day_path(root: str, pull_date: str) -> str:
    return f"{root.rstrip('/')}/pull_date={pull_date}"


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Read every pull day of the lake with the fixed bronze schema.

    ``pull_date`` comes back as text from the folder names; a filter on it
    prunes whole folders before any file is opened.
    """
    return spark.read.schema(BRONZE).parquet(root).select(*BRONZE_COLUMNS)


def write_bronze(bronze: DataFrame, root: str, columns: Iterable[str] = BRONZE_COLUMNS) -> None:
    """Write ``columns`` of bronze rows, replacing exactly the pull days present in ``bronze``.

    Dynamic partition overwrite swaps each day's folder and leaves the rest
    of the lake alone, so loading the same rows twice gives the same lake.
    """
    (
        bronze.select(*columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pull_date")
        .parquet(root)
    )


def empty_days(spark: SparkSession, root: str, pull_dates: Iterable[str]) -> None:
    """Replace each listed day with an empty folder (a run that served nothing).

    Dynamic overwrite cannot express "this day now has no rows", so each such
    day's folder is overwritten on its own with a schema-only file.
    """
    empty = spark.createDataFrame([], _DATA_SCHEMA)
    for d in pull_dates:
        empty.coalesce(1).write.mode("overwrite").parquet(day_path(root, d))


def write_manifests(manifests: DataFrame, root: str) -> None:
    """Write one JSON manifest per pull day; a later write replaces that day's record."""
    (
        manifests.select(*[f.name for f in MANIFEST.fields])
        .repartition("pull_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("pull_date")
        .json(root)
    )


def read_manifests(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(MANIFEST).json(root).select(*[f.name for f in MANIFEST.fields])


def publish_table(df: DataFrame, path: str) -> None:
    """Fully rebuild a mart or quarantine table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def read_table_at(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def gathered(df: DataFrame, day_column: str) -> DataFrame:
    """Bring each day's rows together before a write partitioned by day.

    A day then has as many files as its size calls for, however many tasks
    made its rows: small days share a task, and a large one is split.
    """
    return df.hint("rebalance", day_column)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate bronze batches by column name, keeping every repeated row."""
    out = batches[0].select(*BRONZE_COLUMNS)
    for b in batches[1:]:
        out = out.unionByName(b.select(*BRONZE_COLUMNS))
    return out


def write_bronze_lake_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored bronze table as a lake partitioned by pull day and read it back whole."""
    from farelake.sources.tables import bronze_fares
    from farelake.sources.workspace import fresh_dir

    root = fresh_dir(spark, "lake")
    write_bronze(bronze_fares(spark, tables_dir), root)
    return read_bronze(spark, root)


def append_landed(responses: DataFrame, landing_dir: str, files: int | None = None) -> None:
    """Append landed responses to the landing folder as new files, one folder per pull day.

    Partitioning by pull day lets a refresh re-read only the days it touches.
    """
    out = responses.repartition(files) if files else responses
    out.write.mode("append").partitionBy("pull_date").parquet(landing_dir)


# Reading the lake back must give exactly the stored bronze rows.
WRITE_BRONZE_LAKE_SQL = "SELECT * FROM bronze_fares"
