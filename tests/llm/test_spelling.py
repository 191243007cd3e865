import random

import pytest

from farelake.llm import spelling


def near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_automata_find_every_pair_once():
    rng = random.Random(1)
    for _ in range(500):
        words = sorted({"".join(rng.choice("abc") for _ in range(rng.randrange(6))) for _ in range(rng.randrange(25))})
        wanted = [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if near(words[i], words[j])]
        assert sorted(tuple(sorted(p)) for p in spelling.one_edit_apart(words)) == wanted


@pytest.mark.parametrize("together", [20_000, 20, 1])
def test_groups_of_any_size_lose_and_repeat_no_pair(spark, monkeypatch, together):
    monkeypatch.setattr(spelling, "MOST_TOGETHER", together)
    rng = random.Random(2)
    words = sorted({"".join(rng.choice("abc") for _ in range(rng.randrange(7, 11))) for _ in range(500)})
    found = spelling.near_words(spark.createDataFrame([(w, 2) for w in words], "word string, n long")).collect()
    assert sorted((r["word"], r["near"]) for r in found) == [(a, b) for a in words for b in words if near(a, b)]


def test_words_lead_to_their_commonest_form(spark):
    # Made-up misspellings of one word, two and three edits away from it.
    texts = [
        "Harbours " * 400, "harbour, " * 4000, "harbourz! " * 30, "harbourzz-" * 3, "HARBOUR_1", None, "", "short shor",
        "schließen SCHLIEßEN schliessen", "once-only", "x" * 3_000_000 + " " + "x" * 3_000_000,
    ]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_groups(docs).collect()}
    long = found.pop("x" * 3_000_000)
    assert long == (None, "x" * 3_000_000, 2, 0, None)
    assert found == {
        "harbour": (None, "harbour", 4001, 2, None),
        "harbours": ("harbour", "harbour", 400, 2, 4001),
        "harbourz": ("harbour", "harbour", 30, 3, 4001),
        "harbourzz": ("harbourz", "harbour", 3, 1, 30),
        "schließen": (None, "schließen", 2, 0, None),
    }
    assert spelling.spelling_groups(docs.limit(0)).count() == 0


def test_equally_common_forms_are_taken_in_code_point_order(spark):
    docs = spark.createDataFrame([("lanternb " * 50 + "lanternà " * 50 + "lanternz " * 2,)] * 2, "text string")
    found = {r["word"]: r["form"] for r in spelling.spelling_groups(docs).collect()}
    assert found == {"lanternb": None, "lanternà": None, "lanternz": "lanternb"}
