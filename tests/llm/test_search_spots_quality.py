import hashlib
import random

import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F

from farelake.llm.nearest import top_matches
from farelake.llm.quality import _score, held_out, score_documents, train
from farelake.llm.spots import edited, fingerprint, fingerprints_and_edits, likeness, near_copy_groups


def test_search_equals_scoring_every_pair(spark):
    rng = np.random.default_rng(6)
    vectors = [[float(x) for x in np.round(rng.normal(size=5), 1)] for _ in range(300)]
    vectors[7] = vectors[8] = vectors[9]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [float("nan")] * 5), (903, [0.0] * 5)]
    found = top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3), F.col("vec_id") % 50 == 0, k=6)
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in [*enumerate(vectors), (903, [0.0] * 5)]}
    wanted = [
        (q, rank, i, int(-s)) for q in range(0, 300, 50)
        for rank, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:6], 1)
    ]
    assert sorted(map(tuple, found.collect())) == wanted


def test_every_text_meets_the_next_one(spark):
    rng = random.Random(8)
    words = "the boat left a harbour of grey stone and it was seen by nobody on the long quay".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(120)]
    texts[3] = None
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    found = {r["doc_id"] // 3: r for r in fingerprints_and_edits(docs).collect()}
    assert len(found) == 120
    for i, t in enumerate(texts):
        own, after = t or "", texts[(i + 1) % 120] or ""
        assert found[i]["edited_sha256"] == hashlib.sha256(edited(own, after).encode()).hexdigest()
        assert found[i]["near_next"] == likeness(fingerprint(own), fingerprint(after))
    one = fingerprints_and_edits(docs.where("doc_id = 6")).first()
    assert one["near_next"] == 1.0 and fingerprints_and_edits(docs.limit(0)).count() == 0
    assert likeness(np.arange(4), np.arange(10), 0.8) == 0.0 and likeness(np.arange(8), np.arange(10), 0.8) == 0.8


def test_classifier_tells_held_out_texts_apart(spark):
    rng = random.Random(9)
    # Made-up texts: plain sentences are good, those full of marks are not.
    words = "boat left harbour grey stone seen nobody long quay dawn rope sail".split()
    text = lambda good: " ".join(rng.choice(words) + ("" if good else rng.choice(["###", "!!", "&&&"])) for _ in range(40))
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(900, None)], "doc_id long, quality int")
    scored = score_documents(docs, train(docs, labels)).where(held_out("doc_id")).collect()
    assert len(scored) > 40 and all((r["_score"] >= 0.3) == (r["doc_id"] % 3 > 0) for r in scored if r["doc_id"] != 900)
    assert score_documents(docs, train(docs, labels.limit(0))).where("_score between 0 and 1").count() == 402


def test_only_some_texts_of_a_batch_are_held_while_they_are_scored():
    class Counting:
        def scores(self, texts):
            held.append(len(texts))
            return np.zeros(len(texts))

    held, batch = [], pa.record_batch({"n": range(2500), "_text": [b"the boat"] * 2500})
    scored = pa.Table.from_batches(_score(iter([batch]), Counting()))
    assert max(held) <= 1000 and scored["n"].to_pylist() == list(range(2500)) and scored.column_names == ["n", "_score"]


def test_an_id_with_many_rows_is_learnt_from_once(spark):
    rng = random.Random(10)
    # Made-up texts: plain sentences are good, those full of marks are not.
    words = "boat left harbour grey stone seen nobody long quay dawn rope sail".split()
    rows = [(i, " ".join(rng.choice(words) + "#" * (i % 2) for _ in range(20))) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    often = docs.where(~held_out("doc_id")).orderBy("doc_id").limit(1).select("doc_id", F.explode(F.sequence(F.lit(1), F.lit(300))).alias("n"))
    more = docs.union(often.select("doc_id", F.concat(F.lit("A boat "), "n")))
    once, many = train(docs, labels), train(more, labels)
    assert np.array_equal(once.weights, many.weights) and (once.offset, once.slope, once.shift) == (many.offset, many.slope, many.shift)


def test_near_copies_are_found_wherever_they_stand(spark):
    rng = random.Random(11)
    words = [f"{a}{b}" for a in "boat quay rope sail stone".split() for b in range(40)] + ["the", "of", "and", "was"] * 25
    texts = [None, " ", "boat"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randrange(10, 150))]
        for changes in (0, 0, 1, 2, 3, 5, 8):
            copy = base + rng.choices(words, k=changes)
            for _ in range(changes // 2):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    group = list(range(len(texts)))
    marks = [fingerprint(t or "") for t in texts]
    for i, a in enumerate(marks):
        for j, b in enumerate(marks[:i]):
            if likeness(a, b) >= 0.8 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert 12 < len(set(group)) < len(texts) - 12
    assert dict(map(tuple, near_copy_groups(docs).collect())) == dict(enumerate(group))
    assert near_copy_groups(docs.limit(0)).count() == 0
