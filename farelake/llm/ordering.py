"""Running totals in a hashed order, computed slice by slice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plain_key(column: Column) -> Column:
    """A text key that is never null, so that rows without a value join like any other."""
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def running_total(rows: DataFrame, by: list[str], order: str, ties: str, amount: Column) -> DataFrame:
    """Add ``_before``, the amount of all earlier rows of the group, and ``_total``, the group's.

    ``order`` is a long column spread over its whole range. Its top 12 bits cut
    every group into slices; each slice is summed before the shuffle and sorted
    on its own, so a group that holds most of the rows is shared by many tasks.
    Only rows equal in ``order`` and ``ties`` may swap places.
    """
    rows = rows.withColumn("_slice", F.shiftright(order, 52))
    group = Window.partitionBy(*by)
    slices = (
        rows.groupBy(*by, "_slice").agg(F.sum(amount).alias("_own"))
        .withColumn("_total", F.sum("_own").over(group))
        .withColumn("_earlier", F.sum("_own").over(group.orderBy("_slice")) - F.col("_own"))
        .drop("_own")
    )
    here = Window.partitionBy(*by, "_slice").orderBy(order, ties).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(slices, [*by, "_slice"])
        .withColumn("_before", F.col("_earlier") + F.sum(amount).over(here) - amount)
        .drop("_slice", "_earlier")
    )
