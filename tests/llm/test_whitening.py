import numpy as np
import pytest

from farelake.llm.whitening import OFFSET, SCALE, whiten, whitened_from_tables


def by_definition(vectors: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whitened values, explained shares and deviations from the full covariance matrix."""
    x = np.floor(SCALE * vectors.astype(float)).astype(np.int64) + OFFSET
    off = len(x) * x - x.sum(axis=0)
    centred = off / len(x)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    return centred @ (directions / np.sqrt(values)), values / np.square(centred).sum() * len(x), np.square(off).sum(axis=1)


def compare(rows: list, vectors: np.ndarray, components: int) -> None:
    white, explained, deviation = by_definition(vectors, components)
    found = np.array([r["whitened"] for r in rows]).reshape(len(vectors), components)
    sign = np.sign((found * white).sum(axis=0))
    assert np.abs(found * sign - white).max() < 1e-9
    assert np.allclose([r["explained"] for r in rows[:components]], explained, rtol=1e-12)
    assert [int(r["deviation"]) for r in rows[::components]] == deviation.tolist()
    assert {r["n"] for r in rows} == {len(vectors)} and max(r["identity_error"] for r in rows) < 1e-9


def table(spark, rows):
    return spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<float>, x string").repartition(3)


@pytest.mark.parametrize(("width", "spread"), [(6, 1.0), (20, 0.5), (3, 0.01)])
def test_components_equal_those_of_the_covariance(spark, width, spread):
    rng = np.random.default_rng(width)
    vectors = (rng.normal(size=(300, width)) * spread ** np.arange(width) + 5).astype(np.float32)
    vectors[7] = vectors[8]
    odd = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")] * width), (904, [float("inf")] * width), (905, [1e18] * width), (906, [1.0] * (width + 1))]
    components = min(3, width)
    rows = whiten(table(spark, [*enumerate(vectors.tolist()), *odd]), components).orderBy("id", "component").collect()
    assert [(r["id"], r["component"]) for r in rows] == [(i, c) for i in range(300) for c in range(1, components + 1)]
    compare(rows, vectors, components)


def test_directions_of_equal_spread_are_all_found(spark):
    vectors = np.concatenate([np.eye(5), -np.eye(5)]).astype(np.float32)
    rows = whiten(table(spark, enumerate(vectors.tolist()))).collect()
    assert len(rows) == 50 and max(r["identity_error"] for r in rows) < 1e-9
    assert np.allclose([r["explained"] for r in rows], 0.2)


def test_directions_without_spread_are_left_out(spark):
    rng = np.random.default_rng(4)
    flat = np.round(rng.normal(size=(50, 1)) * 8) / 8 * np.array([[1, 2, -1, 0]])
    rows = whiten(table(spark, enumerate(flat.tolist()))).collect()
    assert len(rows) == 50 and {r["component"] for r in rows} == {1} and {round(r["explained"], 9) for r in rows} == {1.0}
    assert whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])])).count() == 0
    assert whiten(table(spark, [(1, None)])).count() == 0


def test_stored_embeddings(spark, small_dir):
    rows = whitened_from_tables(spark, small_dir).orderBy("vec_id", "component").collect()
    stored = spark.read.parquet(f"{small_dir}/embeddings.parquet").where("embedding is not null").orderBy("vec_id").collect()
    compare(rows, np.array([r["embedding"] for r in stored], np.float32), 8)
