"""Whitening of embeddings: uncorrelated components of equal spread, strongest first."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.common import stored
from farelake.sources.tables import read_table

#: Fixed-point form of a component: times ``SCALE``, rounded down, plus ``OFFSET``, which makes it positive.
SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Relative size below which a direction counts as having no spread.
NOTHING = 1e-13


def fixed_point(vector: Column) -> Column:
    """Whole numbers for a vector; null unless every component has a value below a million or so."""
    number = lambda x: x.cast("double") * SCALE
    fits = lambda x: F.coalesce(F.abs(number(x)) < float(1 << 30), F.lit(False))
    return F.when(F.forall(vector, fits), F.transform(vector, lambda x: (F.floor(number(x)) + OFFSET).cast("int")))


def _block(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)


def _partial_sums(batches: Iterator[pa.RecordBatch], of: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    parts = [of(_block(b)) for b in batches if b.num_rows]
    if parts:
        yield pa.record_batch([pa.array([sum(parts)])], ["sums"])


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``of(block)`` over all blocks of rows. Each task adds up its own blocks first."""
    sums = rows.select("x").mapInArrow(partial(_partial_sums, of=of), f"sums array<{kind}>")
    total = sums.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect()
    return np.array([value for _, value in sorted(map(tuple, total))])


@dataclass(frozen=True)
class Axes:
    """What whitening needs to know of all rows: their number, sums, main directions and variances."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / np.sqrt(self.variances))


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):
        for b in basis:
            vector = vector - (b @ vector) * b
    return vector


def main_axes(rows: DataFrame, width: int, components: int = COMPONENTS, seed: int = 5) -> Axes:
    """The directions in which ``x``, of ``width`` whole numbers, varies most.

    The centred rows C are reduced to two diagonals, one column a pass. A pass
    multiplies C by a vector and the product, which stays with the rows, by C
    transposed. The left vectors are as long as the table, but each is C times
    a short vector. So only short ones are kept, and every new vector on either
    side is made orthogonal to all before it without another pass.

    It ends after ``width`` passes, or once the wanted directions are settled
    and all spread not seen yet is less than the weakest of them has.
    Directions without any spread are left out, so there may be fewer than ``components``.
    """
    n, *sums = _summed(rows, lambda x: np.array([len(x), *x.sum(axis=0)]), "long").tolist() or [0]
    axes = Axes(n, np.array(sums, np.int64), np.zeros((width, 0)), np.zeros(0), 0.0)
    if n == 0:
        return axes
    centred, random = axes.centred, np.random.default_rng(seed)
    spread = float(_summed(rows, lambda x: np.array([np.square(centred(x)).sum()]))[0])
    if spread == 0:
        return axes
    right: list[np.ndarray] = []
    left: list[np.ndarray] = []
    images: list[np.ndarray] = []
    diagonal, beside = [], []
    ahead = random.normal(size=width)
    ahead /= np.linalg.norm(ahead)
    while True:
        right.append(ahead)
        way = ahead - beside[-1] * left[-1] if beside else ahead

        def there_and_back(x: np.ndarray, way: np.ndarray = way) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ way)

        image = _summed(rows, there_and_back)
        for _ in range(2):
            for w, g in zip(left, images, strict=True):
                shared = w @ image
                way, image = way - shared * w, image - shared * g
        alpha = float(np.sqrt(max(way @ image, 0.0)))
        if alpha <= NOTHING * np.sqrt(spread):
            alpha, way, image = 0.0, np.zeros(width), np.zeros(width)
        else:
            way, image = way / alpha, image / alpha
        left.append(way)
        images.append(image)
        diagonal.append(alpha)
        ahead = _orthogonal(image, right)
        beta = float(np.linalg.norm(ahead))
        small = np.diag(diagonal) + np.diag(beside, 1)
        ends, sizes, turned = np.linalg.svd(small)
        if len(right) == width:
            break
        unseen = spread - float(np.square(small).sum()) + alpha * beta
        if len(sizes) >= components and unseen <= sizes[components - 1] ** 2 and (beta * np.abs(ends[-1, :components]) <= NOTHING * sizes[0]).all():
            break
        if beta <= NOTHING * np.sqrt(spread):
            # Nothing new can be reached from here, so go on in any direction not seen yet.
            beta, ahead = 0.0, _orthogonal(random.normal(size=width), right)
        beside.append(beta)
        ahead = ahead / np.linalg.norm(ahead)
    kept = sizes[:components] > 1e-7 * sizes[0]
    directions = np.array(right).T @ turned[:components][kept].T
    return Axes(n, axes.sums, directions, np.square(sizes[:components][kept]) / n, spread / n)


def _described(batches: Iterator[pa.RecordBatch], axes: Axes, error: float) -> Iterator[pa.RecordBatch]:
    explained, count = axes.variances / axes.trace, len(axes.variances)
    for batch in batches:
        if not batch.num_rows or not count:
            continue
        x = _block(batch)
        off = axes.n * x - axes.sums
        if float(np.abs(off).max()) ** 2 * off.shape[1] < 2 ** 62:
            total = np.square(off).sum(axis=1).tolist()
        else:
            total = np.square(off.astype(object)).sum(axis=1).tolist()
        total = [Decimal(t) if t < 10 ** 38 else None for t in total]
        each = np.repeat(np.arange(len(x)), count)
        yield pa.record_batch(
            [
                batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), axes.n)), pa.array(total, pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(axes.whitened(x).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error)),
            ],
            ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
        )


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's first whitened components, one row per vector and component.

    Returns ``id``, ``component`` (from 1, by falling variance), ``n`` (vectors used), ``deviation``
    (squared distance of ``n`` times the fixed-point vector from the sum of all), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far
    the covariance of the whitened values is from the identity, at most).

    Vectors that are null, empty or hold a null, infinite or huge component take
    no part, nor do those whose length is not the most common one (on a
    tie, the longest). Null ids and repeated rows count like others. Equal vectors have no
    variance and therefore no components, so they give no rows.
    """
    named = vectors.select(F.col(id_col).alias("id"), fixed_point(F.col(vector_col)).alias("x")).where("size(x) > 0")
    common = named.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    rows = stored(named.where(F.size("x") == width), "vectors")
    axes, error = main_axes(rows, width, components), 0.0
    if count := len(axes.variances):
        products = _summed(rows, lambda x: (axes.whitened(x).T @ axes.whitened(x)).ravel())
        error = float(np.abs(products.reshape(count, count) / axes.n - np.eye(count)).max())
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    return rows.mapInArrow(partial(_described, axes=axes, error=error), schema)


def whitened_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every stored embedding."""
    found = whiten(read_table(spark, tables_dir, "embeddings"))
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
