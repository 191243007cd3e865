"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import stored


def component_roots(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every linked node: columns ``node`` and ``root``.

    ``links`` has two integer columns; direction, repeats and self-links do not
    matter. Each round moves every node's larger neighbours, then its smaller
    ones, under its smallest neighbour, which leaves the components as they are
    and ends with one link from each node to its root. All steps are joins and
    pre-aggregated minima, so no component is ever gathered in one place.
    A root itself has no row.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where("node > root").distinct(), "links",
    )
    before = None
    while (now := _fingerprint(links)) != before and now[0]:
        before = now
        links = stored(_small_star(_large_star(links)), "links")
    return links


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free hash of all links: equal when a round changed nothing."""
    return tuple(links.agg(
        F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    ).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("node", "root").union(links.select(F.col("root"), F.col("node"))).toDF("node", "near")
    lowest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
    return both.where("near > node").join(lowest, "node").select(F.col("near").alias("node"), "root").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(lowest, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(lowest.toDF("node", "root")).distinct()
