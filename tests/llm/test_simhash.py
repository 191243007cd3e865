import numpy as np
import xxhash
from pyspark.sql import functions as F

from farelake.llm.components import component_roots
from farelake.llm.simhash import close_pairs, drop_near_copies, fingerprint, near_copy_groups

# Invented sentences.
WORDS = "one small boat left the grey harbour before dawn while nobody on the quay was looking at it".split()


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits, radius):
    root = list(range(len(bits)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(bits))]


def test_fingerprints_follow_the_majority_of_all_shingles():
    for text in ["", " \n", "One", "One two", " ".join(WORDS), "a b c " * 50, "é\x0bB c\td", "x" * 3_000_000 + " b", ("a" * 500 + " b ") * 2500]:
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_bit_planes_find_exactly_the_close_pairs():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 6, dtype=np.uint64)
    bits = np.array([b ^ np.uint64(sum(1 << int(k) for k in set(rng.integers(0, 64, rng.integers(0, 5))))) for b in np.repeat(base, 60)])
    group = np.sort(rng.integers(0, 3, len(bits)))
    for radius in range(4):
        i, j = close_pairs(group, bits, radius)
        wanted = {(a, b) for b in range(len(bits)) for a in range(b) if group[a] == group[b] and (int(bits[a]) ^ int(bits[b])).bit_count() <= radius}
        assert set(zip(i.tolist(), j.tolist(), strict=True)) == wanted and len(i) == len(wanted)


def test_long_chains_reach_their_smallest_node(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(
        spark.createDataFrame([(900, 500), (500, 900), (7, 7)], "a long, b long"))
    found = {r["node"]: r["root"] for r in component_roots(links).collect()}
    assert found == {n: 1 for n in range(2, 201)} | {900: 500}


def test_groups_match_comparing_every_pair(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", "  ", "one", "One"]
    for _ in range(12):
        words = list(rng.choice(WORDS, 150))
        texts.append(" ".join(words))
        for _ in range(4):
            words[rng.integers(0, 150)] = "changed"
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(i + 10, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(5)
    found = {r["id"]: r for r in near_copy_groups(docs).collect()}
    bits = [plain_fingerprint(t) for t in texts]
    assert [int(found[i + 10]["fingerprint"], 16) for i in range(len(texts))] == bits
    assert [found[i + 10]["component"] - 10 for i in range(len(texts))] == plain_groups(bits, 2)


def test_one_document_of_each_group_stays(spark):
    schema = "doc_id long, text string, bits string, id int"
    rows = [(3, "a b c d", "x", 1), (2, "A b c D", "y", 2), (2, "A b c D", "z", 2), (None, "a b c d", None, 3), (None, "alone here", None, 4), (9, None, "n", 5), (8, "", "n", 6)]
    kept = drop_near_copies(spark.createDataFrame(rows, schema))
    assert kept.columns == ["doc_id", "text", "bits", "id"]
    assert sorted((r["doc_id"] or 0, r["id"]) for r in kept.collect()) == [(0, 4), (2, 2), (8, 6)]
    assert drop_near_copies(spark.createDataFrame([], schema)).count() == 0
