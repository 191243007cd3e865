"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.sources.tables import read_table
from farelake.sources.workspace import fresh_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never causes the work before this point to run again.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """One number for a row's identity; only rows equal in ``columns`` share it."""
    return F.xxhash64(*(F.col(c) for c in columns))


def word_runs(data: bytes, overlap: int = 0, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Split ``data`` into words at ASCII white space, about ``size`` bytes at a time.

    Each list after the first begins with the last ``overlap`` words before it,
    so memory stays bounded for any length of text and no n-gram is lost.
    """
    start, carried = 0, []
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        words = carried + data[start:end].split()
        yield words
        carried = words[-overlap:] if overlap else []
        start = end


def in_small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at a time, so that less of what is made of them is held at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def beside_any_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let an operator whose own columns begin with "_" take tables that have such columns too.

    They pass through under other names. One that the operator adds itself is replaced.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        named = {a for a in (*args, *kwargs.values()) if isinstance(a, str)}
        hidden = {c: f"column{i}_" for i, c in enumerate(docs.columns) if c.startswith("_") and c not in named}
        done = operator(docs.withColumnsRenamed(hidden), *args, **kwargs)
        replaced = [new for old, new in hidden.items() if old in done.columns]
        return done.drop(*replaced).withColumnsRenamed({new: old for old, new in hidden.items()})

    return run
