"""Quality classifier: a linear support-vector model over Naive Bayes scaled n-grams."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.common import beside_any_columns, documents, in_small_batches
from farelake.sources.tables import read_table

TOKEN = re.compile(rb"[A-Za-z0-9_\x80-\xff]+|[^\sA-Za-z0-9_\x80-\xff]+")
SLOTS = 1 << 20
PIECE = 1 << 20
KEEP_FROM = 0.3
#: Most labelled documents that one model is fitted on.
MAX_TRAINING_ROWS = 12_000


@dataclass(frozen=True)
class QualityModel:
    """Weight of each n-gram slot, an offset, and the line that turns margins into log-odds."""

    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability, from 0 to 1, that each text is good."""
        margins = np.array([_margin(self.weights, ngram_slots(t)) for t in texts]) + self.offset
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def ngram_slots(text: bytes | None) -> np.ndarray:
    """Distinct hashed slots of a text's single tokens and neighbouring pairs.

    Tokens are runs of word characters or of marks, in the case they have.
    """
    text, slots, last = text or b"", np.zeros(0, np.int64), np.zeros(0, np.uint64)
    start = 0
    while start < len(text):
        end = start + PIECE
        if end < len(text):
            end = (m.start() if (m := re.compile(rb"\s").search(text, end)) else len(text))
        one = np.fromiter(map(zlib.crc32, TOKEN.findall(text, start, end)), np.uint64)
        one = np.concatenate([last, one])
        pairs = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(44)
        slots = np.unique(np.concatenate([slots, (one % np.uint64(SLOTS)).astype(np.int64), pairs.astype(np.int64)]))
        last, start = one[-1:], end
    return slots


def _margin(weights: np.ndarray, slots: np.ndarray) -> float:
    return float(weights[slots].sum()) / max(1, len(slots)) ** 0.5


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per slot, the log of its smoothed share among good rows over that among the others."""
    counts = [np.ones(SLOTS), np.ones(SLOTS)]
    for slots, g in zip(rows, good, strict=True):
        counts[int(g)][slots] += 1
    bad, fine = (np.log(c / c.sum()) for c in counts)
    return (fine - bad).astype(np.float32)


def dual_coordinate_descent(
    rows: list[np.ndarray], ratios: np.ndarray, good: np.ndarray, cost: float = 1.0, passes: int = 15, seed: int = 7
) -> tuple[np.ndarray, float]:
    """Weights and offset of the hinge-loss model over ratio-scaled indicators.

    Each step solves one row's dual variable exactly, within 0 and ``cost``.
    Rows of the rarer class get a cost higher by the ratio of the class sizes.
    """
    sign = np.where(good, 1.0, -1.0)
    share = good.mean()
    limit = np.where(good, cost * min(1, (1 - share) / share), cost * min(1, share / (1 - share)))
    values = [ratios[s] / max(1, len(s)) ** 0.5 for s in rows]
    norms = np.array([float(v @ v) + 1 for v in values])
    dual, weights, offset = np.zeros(len(rows)), np.zeros(SLOTS, np.float32), 0.0
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            gap = 1 - sign[i] * (float(weights[rows[i]] @ values[i]) + offset)
            new = min(max(dual[i] + gap / norms[i], 0.0), limit[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[rows[i]] += (step * values[i]).astype(np.float32)
                offset += step
                dual[i] = new
    return weights, offset


def log_odds_line(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits margins of rows not trained on."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones(len(margins))])
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        line += np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 1e-3 * np.eye(2), x @ (target - p) - 1e-3 * line)
    return max(float(line[0]), 0.0), float(line[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on four rows of five, then set the score's scale on the fifth.

    With fewer than ten rows of either class every text gets the share of good rows.
    """
    if min(good.sum(), (~good).sum()) < 10:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(SLOTS, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    aside = np.arange(len(rows)) % 5 == 4
    learn = [r for r, a in zip(rows, aside, strict=True) if not a]
    ratios = log_count_ratios(learn, good[~aside])
    weights, offset = dual_coordinate_descent(learn, ratios, good[~aside])
    weights = weights * ratios
    margins = np.array([_margin(weights, r) for r, a in zip(rows, aside, strict=True) if a]) + offset
    return QualityModel(weights, offset, *log_odds_line(margins, good[aside]))


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [ngram_slots(t.as_py()).astype(np.int32).tobytes() for t in batch.column("text")]
        yield pa.record_batch([batch.column("id"), batch.column("good"), pa.array(found, pa.binary())], ["id", "good", "slots"])


def _fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((i, s, g) for b in batches for i, g, s in zip(*(b.column(k).to_pylist() for k in ("id", "good", "slots")), strict=True))
    model = fit([np.frombuffer(s, np.int32) for _, s, _ in rows], np.array([g for *_, g in rows], bool))
    yield pa.RecordBatch.from_pylist([{"weights": model.weights.astype(np.float32).tobytes(), "line": [model.offset, model.slope, model.shift]}])


def held_out(id_col: str) -> Column:
    """Whether a document's label is kept for measuring, never for learning: one id in five."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on the labelled documents that are not held out, at most ``max_rows`` of them.

    ``labels`` has ``id_col`` and ``quality`` (1: good). Above the bound the ids
    with the lowest hashes are taken, so the choice is the same on every run.
    Null labels and null ids are left out; of several labels of an id the highest counts,
    of several texts the last in byte order.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col("quality") == 1).alias("good")).where("id is not null and good is not null")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    chosen = (
        known.where(~held_out("id")).groupBy("id").agg(F.max("good").alias("good"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id").limit(max_rows)
    )
    # At most max_rows ids and flags are broadcast.
    one_each = texts.join(F.broadcast(chosen), "id").groupBy("id", "good").agg(F.max("text").alias("text"))
    rows = one_each.mapInArrow(_slots, f"id {texts.schema['id'].dataType.simpleString()}, good boolean, slots binary")
    found = rows.repartition(1).mapInArrow(_fit_all, "weights binary, line array<double>").first()
    offset, slope, shift = found["line"]
    return QualityModel(np.frombuffer(found["weights"], np.float32), offset, slope, shift)


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in in_small_batches(batches):
        at = batch.schema.get_field_index("_text")
        scores = model.scores([t.as_py() for t in batch.column(at)])
        kept = [k for k in range(batch.num_columns) if k != at]
        yield pa.record_batch([*(batch.column(k) for k in kept), pa.array(scores)], [*(batch.schema.names[k] for k in kept), "_score"])


@beside_any_columns
def score_documents(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a last column ``_score``: how likely the whole text is good, from 0 to 1.

    The text alone decides. Null counts as empty; an empty text gets the
    model's score for no evidence. Other columns are carried along unchanged.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.withColumn("_text", F.col(text_col).cast("binary")).mapInArrow(
        partial(_score, model=model), f"{fields}, _score double"
    )


@beside_any_columns
def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Learn from the labels and drop every document that scores below ``keep_from``."""
    return score_documents(docs, train(docs, labels)).where(F.col("_score") >= keep_from).drop("_score")


def quality_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, with the labels' held-out fifth marked for measuring."""
    docs = documents(spark, tables_dir)
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("_score").alias("score"),
        (F.col("_score") >= KEEP_FROM).cast("int").alias("predicted"),
    )
