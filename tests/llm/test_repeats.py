import random

import pytest

from farelake.llm import repeats
from farelake.llm.repeats import cut_repeats, drop_repeats


def plainly_cut(texts, length):
    """Remaining bytes and number of runs by comparing every start with every other."""
    seen = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(t, gone, strict=True) if not g), sum(gone), runs))
    return out


@pytest.mark.parametrize("most_together", [1000, 2])
def test_matches_comparing_every_start(spark, monkeypatch, most_together):
    monkeypatch.setattr(repeats, "MOST_TOGETHER", most_together)
    rng = random.Random(5)
    # Made-up letters: shared passages, near and exact copies, periodic and very long stretches.
    text = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passages = [text(n) for n in (150, 199, 200, 230, 700)]
    texts = [None, "", "short", "short", "x" * 450, "ab" * 300, "ab" * 90, text(600) * 2]
    for _ in range(25):
        texts.append(text(rng.randrange(300)) + rng.choice(passages) + text(rng.randrange(300)) + rng.choice(passages))
    copy = text(2000)
    texts += [copy, copy, copy[:900] + "?" + copy[900:], copy[:500] + copy[650:], text(530_000) + passages[3] + text(5000) + "z" * 700]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(4)
    found = {r["doc_id"]: (bytes(r["_kept"]), r["_removed"], r["_runs"]) for r in cut_repeats(docs).collect()}
    wanted = plainly_cut([(t or "").encode() for t in texts], 200)
    assert [found[i] for i in range(len(texts))] == wanted


def test_odd_rows_and_columns(spark):
    line = "é" * 150
    rows = [(None, line, 1), (1, line + "tail", 2), (1, line + "tail", 2), (2, None, 3), (3, "own", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a int")
    out = drop_repeats(docs)
    assert out.columns == docs.columns
    assert sorted((r["a"] or 0, r["text"]) for r in out.collect()) == [(0, "own"), (1, ""), (2, ""), (2, ""), (3, "")]
    assert drop_repeats(docs.limit(0)).count() == 0
