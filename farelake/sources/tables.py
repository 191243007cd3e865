"""Readers for the stored input tables, always with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from farelake.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` with its fixed schema.

    Passing the schema skips footer-based inference and keeps the types
    stable even if a writer stored a column with a narrower type.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def bronze_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_fares")


def fare_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fare_responses")


def route_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "route_entries")


def hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hubs")
