from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farelake.llm.mixing import mix_sources
from farelake.llm.sharding import shard_evenly


def test_every_shard_holds_the_mixture(spark):
    rows = [(i, "big" if i % 3 else f"small{i % 7}", "x") for i in range(2000)] + [(5, None, "y"), (5, None, "y"), (None, "big", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, shard string")
    found = shard_evenly(docs, 8).collect()
    sizes, slots, mixture = Counter(), defaultdict(set), defaultdict(Counter)
    for r in found:
        sizes[r["shard"]] += 1
        slots[r["shard"]].add(r["slot"])
        mixture[r["source"]][r["shard"]] += 1
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(slots[s] == set(range(n)) for s, n in sizes.items())
    assert all(max(c[s] for s in range(8)) - min(c[s] for s in range(8)) <= 4 for c in mixture.values())
    assert shard_evenly(docs.limit(0), 8).count() == 0


@pytest.mark.parametrize("epochs", [1, 2])
def test_shortages_are_shared_by_siblings_first(spark, epochs):
    # Made-up texts of ten words. Of the 3000 words wanted, half should come from each domain.
    counts = {("a", "x"): 20, ("a", "y"): 280, ("b", "x"): 300}
    rows = [(i, d, s, "one two three four five six seven eight nine ten") for i, (d, s) in enumerate(k for k, n in counts.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, source string, text string")
    levels = {"domain": F.col("domain"), "source": F.col("source")}
    got = Counter((r["domain"], r["source"]) for r in mix_sources(docs, levels, {("a",): 1.0, ("b",): 1.0}, 0.5, epochs).collect())
    assert got[("a", "x")] == 20 * epochs and abs(got[("a", "y")] - (150 - 20 * epochs)) <= 1 and abs(got[("b", "x")] - 150) <= 1
    odd = docs.withColumn("text", F.lit(None).cast("string")).withColumn("source", F.lit(None).cast("string"))
    assert mix_sources(odd, levels, {}, 0.5).count() == len(rows) and mix_sources(docs.limit(0), levels, {}, 0.5).count() == 0
