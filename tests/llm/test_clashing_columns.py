import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farelake.llm import mixing, quality, repeats, simhash, token_counts
from farelake.llm.common import documents

#: Names that the operators use inside or add themselves.
NAMES = ["_text", "_score", "_key", "_kept", "_row", "_spans", "_removed", "_runs", "_k0", "_times", "_full", "_epoch", "_tokens", "_pieces"]


@pytest.fixture
def docs(spark):
    rows = [(i, f"the boat {i} left the grey harbour of stone " * (i % 4 + 1), "en", f"src{i % 3}") for i in range(30)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns({n: F.lit(n) for n in NAMES})


def test_columns_of_any_name_stay_as_they_are(spark, docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    for done in (
        quality.keep_good(docs, labels, keep_from=0.0), simhash.drop_near_copies(docs, shingle_words=3, max_distance=2),
        repeats.drop_repeats(docs), corpus_pipeline.mix(spark, docs, ""),
    ):
        assert sorted(done.columns) == sorted(docs.columns)
        rows = done.collect()
        # A mixture says itself in which epoch a document is taken.
        assert rows and all(r[n] == n for r in rows for n in NAMES if n != "_epoch")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")
def test_a_column_that_an_operator_adds_is_replaced(docs):
    counted = token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert sorted(counted.columns) == sorted(docs.columns)
    assert all(r["_tokens"] > 5 and r["_text"] == "_text" for r in counted.collect())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")
def test_the_pipeline_encodes_what_its_stages_keep(spark, small_dir):
    found = corpus_pipeline.run(spark, small_dir).collect()
    names = {r["doc_id"] for r in documents(spark, small_dir).select("doc_id").collect()}
    assert 0 < len(found) < len(names) and {r["doc_id"] for r in found} <= names
    assert all(r["restored"] and len(r["pieces"]) == r["n_pieces"] for r in found)
