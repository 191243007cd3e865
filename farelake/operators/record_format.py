"""Which fields and JSON types the raw records carry, and since when."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_TYPES = "array<struct<field:string,json_type:string>>"
JSON_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", list: "array", dict: "object"}
INVALID = ((None,), (None,))


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


#: Takes only what the JSON standard allows, and numbers of any length.
DECODER = json.JSONDecoder(parse_int=float, parse_constant=_refuse)


def _shape(raw_json: bytes | None) -> tuple[tuple, tuple]:
    """The field names of a record and the Python types of their values."""
    try:
        record = DECODER.decode((raw_json or b"").decode(errors="replace"))
    except (ValueError, RecursionError):
        return INVALID
    return (tuple(record), tuple(map(type, record.values()))) if type(record) is dict else INVALID


def _listed(names: tuple, types: tuple) -> list[dict[str, str | None]]:
    """A shape as it is reported; half a surrogate pair in a name becomes a question mark."""
    return [
        {"field": None if n is None else n.encode(errors="replace").decode(), "json_type": JSON_TYPES.get(t, "invalid")}
        for n, t in zip(names, types, strict=True)
    ]


def _field_types(raw_json: pa.Array) -> pa.Array:
    shapes: dict[tuple[tuple, tuple], int] = {}
    at = [shapes.setdefault(_shape(text), len(shapes)) for text in raw_json.cast(pa.binary()).to_pylist()]
    kind = pa.list_(pa.struct([("field", pa.string()), ("json_type", pa.string())]))
    return pa.array([_listed(*shape) for shape in shapes], kind).take(pa.array(at, pa.int32()))


def field_types(raw_json: str = "raw_json") -> Column:
    """``(field, json_type)`` of each top-level field of a raw record, each name once.

    A text that is not a JSON object gives one NULL field of type ``invalid``.
    Each record is decoded once, and records of one shape share one list.
    """
    return F.arrow_udf(_field_types, FIELD_TYPES)(F.col(raw_json))


def record_format_drift(bronze: DataFrame) -> DataFrame:
    """One row per field name and JSON type: how many records carry it, and on which pull days.

    Field names come from the records alone, so a new one shows up by itself.
    Counts are first taken per pull day, which leaves few rows for the rest.
    """
    # A plain explode would first filter on its input, for which Spark decodes every record a second time.
    seen = bronze.select("pull_date", F.explode_outer(field_types()).alias("f")).select("f.*", "pull_date").where("json_type IS NOT NULL")
    daily = seen.groupBy("field", "json_type", "pull_date").agg(F.count("*").alias("n"))
    return daily.groupBy("field", "json_type").agg(
        F.sum("n").alias("records"), F.count("pull_date").alias("pull_days"),
        F.min("pull_date").alias("first_pull_date"), F.max("pull_date").alias("last_pull_date"),
    )


def record_format_drift_from_tables(spark, tables_dir: str) -> DataFrame:
    """The record format over all stored pull days."""
    from farelake.sources.tables import bronze_fares

    return record_format_drift(bronze_fares(spark, tables_dir))


RECORD_FORMAT_DRIFT_SQL = """
WITH records AS (SELECT row_number() OVER () AS id, pull_date, raw_json FROM bronze_fares),
checked AS (SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS doc FROM records),
fields AS (
    SELECT c.id, c.pull_date, j.key AS field, any_value(CASE j.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END) AS json_type
    FROM checked c, json_each(c.doc) j WHERE c.doc IS NOT NULL GROUP BY ALL
    UNION ALL SELECT id, pull_date, NULL, 'invalid' FROM checked WHERE doc IS NULL
)
SELECT field, json_type, count(*) AS records, count(DISTINCT pull_date) AS pull_days,
       min(pull_date) AS first_pull_date, max(pull_date) AS last_pull_date
FROM fields GROUP BY field, json_type
"""
