"""Exact search for the highest inner products, by the threshold algorithm."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.sources.tables import read_table

SCALE = 1024
BLOCK_ROWS = 8192
BLOCK_QUERIES = 2048


class SortedLists:
    """A block of vectors with one list of rows per dimension, sorted by that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.lists = np.argsort(vectors, axis=0, kind="stable")

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows, equal scores by smaller id, without the query's own row.

        All lists are read downwards from their best end, a few rows deeper each
        time, and every row met is scored in full. A row not met yet cannot
        score more than the components now reached would give together. Reading
        ends once the k-th score is above that bound.
        """
        n = len(self.ids)
        columns = np.flatnonzero(query)
        scores = np.zeros(n, np.int64)
        new = np.zeros(n, bool)
        left = self.ids != own
        depth, step = 0, max(1, k)
        while depth < n and len(columns):
            upto = min(n, depth + step)
            down = [self.lists[n - upto:n - depth, c] if query[c] > 0 else self.lists[depth:upto, c] for c in columns]
            new[:] = False
            new[np.concatenate(down)] = True
            new &= left
            rows = np.flatnonzero(new)
            scores[rows] = self.vectors[rows] @ query
            left[rows] = False
            met = np.flatnonzero(~left & (self.ids != own))
            ends = np.where(query[columns] > 0, n - upto, upto - 1)
            bound = int(self.vectors[self.lists[ends, columns], columns] @ query[columns])
            depth, step = upto, step * 2
            if len(met) >= k and np.partition(scores[met], len(met) - k)[len(met) - k] > bound:
                break
        else:
            met = np.flatnonzero(self.ids != own)
        best = met[np.lexsort((self.ids[met], -scores[met]))[:k]]
        return self.ids[best], scores[best]


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy().reshape(table.num_rows, -1)


def _search(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    found = []
    if queries.num_rows and rows.num_rows:
        lists = SortedLists(rows.column("id").to_numpy(), _matrix(rows))
        for at, own, query in zip(queries.column("at").to_numpy(), queries.column("id").to_numpy(), _matrix(queries), strict=True):
            ids, scores = lists.top(query, own, k)
            found.append((np.full(len(ids), at), np.full(len(ids), own), ids, scores))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4
    return pa.table(columns, ["at", "query_id", "id", "score"])


def whole_numbers(vector: Column) -> Column:
    """Each component times 1024, rounded down; null if the vector or a component has no finite value."""
    number = lambda x: x.cast("double")
    finite = lambda x: F.coalesce(F.abs(number(x)) < float("inf"), F.lit(False)) & ~F.isnan(number(x))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(number(x) * SCALE)))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query row.

    Returns query_id, rank (from 1), the match's id and score. Rows and queries
    are dealt into blocks of bounded size; each pair of blocks is searched on
    its own, and the best of all blocks are merged.

    Vectors without a finite value in every component, empty ones and rows
    without an id take no part. Vectors only meet others of their own length.
    A repeated row counts as often as it occurs, but never as its own match.
    """
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col)).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .where("id is not null and size(vector) > 0")
        .withColumn("at", F.monotonically_increasing_id()).withColumn("width", F.size("vector"))
    )
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = (max(1, -(-n // most)) for n, most in zip(sizes, (BLOCK_ROWS, BLOCK_QUERIES), strict=True))
    dealt = lambda n: F.pmod(F.xxhash64("at"), F.lit(n).cast("long"))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    held = rows.select("id", "vector", "width", dealt(row_blocks).alias("row_block"), each(query_blocks).alias("query_block"))
    asked = rows.where("asks").select("at", "id", "vector", "width", dealt(query_blocks).alias("query_block"), each(row_blocks).alias("row_block"))
    keys = ["width", "row_block", "query_block"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(partial(_search, k=k), "at long, query_id long, id long, score long")
    best = Window.partitionBy("at").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def top_matches_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best matches among all embeddings for every hundredth one."""
    return top_matches(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


#: The same result by comparing every pair, for DuckDB.
TOP_MATCHES_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2]))::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id % 100 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""
