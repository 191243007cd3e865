from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from farelake.llm.language_model import language_scores_from_tables, score_documents


def plain_scores(texts, order):
    words = [(t or "").lower().split() for t in texts]
    grams = {n: [Counter(tuple(w[i:i + n]) for i in range(len(w) - n + 1)) for w in words] for n in range(1, order + 1)}
    total = {n: sum(c, Counter()) for n, c in grams.items()}
    shared = {n: {g for g in total[n] if sum(g in c for c in grams[n]) > 1} for n in grams}
    out = []
    for w in words:
        score = 0.0
        for i in range(len(w)):
            for n in range(order, 0, -1):
                g = tuple(w[i - n + 1:i + 1]) if i >= n - 1 else None
                if n == 1:
                    score += log(total[1][g] / sum(total[1].values()))
                elif g in shared[n]:
                    score += log(total[n][g] / total[n - 1][g[:-1]])
                    break
                if n > 1:
                    score += log(0.4)
        out.append((len(w), score / len(w) if w else None))
    return out


@pytest.mark.parametrize(("order", "batch_bytes"), [(1, 1 << 20), (2, 1 << 20), (2, 40), (3, 40)])
def test_scores_match_counting_by_hand(spark, order, batch_bytes):
    # Made-up sentences, with empty, repeated and one-word texts.
    texts = ["the boat left the quay", "The boat left at dawn", "a boat", None, " ", "dawn", "the the the the", "a boat left the quay at dawn"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).withColumn("batch", F.lit("other"))
    found = {r["doc_id"]: (r["n_words"], r["score"]) for r in score_documents(docs, order, batch_bytes=batch_bytes).collect()}
    for i, (n, score) in enumerate(plain_scores(texts, order)):
        assert found[i] == (n, None if score is None else pytest.approx(score))


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "low tide"), (1, "low tide"), (None, "low tide"), (None, None)], "doc_id long, text string")
    found = score_documents(docs, order=2).collect()
    assert sorted((r["n_words"] for r in found)) == [0, 2, 2, 2]
    assert all(r["score"] == pytest.approx(log(0.4 * 3 / 6) / 2) for r in found if r["n_words"])
    assert score_documents(docs.limit(0)).count() == 0


def test_stored_documents_are_judged_by_phrases_of_three_words(spark, tmp_path):
    # Made-up sentences: "the grey boat" is shared, and "grey boat" also follows other words.
    texts = ["the grey boat left", "the grey boat sank", "a grey boat", "one grey boat", "the grey stone"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r["score"] for r in language_scores_from_tables(spark, str(tmp_path)).collect()}
    assert found == {i: pytest.approx(score) for i, (_, score) in enumerate(plain_scores(texts, 3))}
