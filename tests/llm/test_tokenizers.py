import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from farelake.llm import pieces, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
#: Made-up fragments with white space, marks, other scripts and strings that look special.
PARTS = ["a", "b", "the", "tion", " ", "  ", "     ", "\n", "\n\n ", "\xa0", "\x1f", "'s", "'LL", "é", "日本", "1", "99", "!", "&&&", "▁", "<s>", "<|endoftext|>"]

pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")


def texts(n, longest):
    rng = random.Random(3)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(longest))) for _ in range(n)]


@pytest.mark.parametrize("chunk", [1 << 16, 7])
def test_token_counts_equal_the_library(monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    counter, library = token_counts.TokenCounter(*token_counts.vocabulary(path)), Tokenizer.from_file(path)
    for text in texts(3000, 40):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


@pytest.mark.parametrize("chunk", [2048, 23])
def test_pieces_equal_the_library_and_decode_to_the_text(monkeypatch, chunk):
    monkeypatch.setattr(pieces, "CHUNK", chunk)
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    encoder, library = pieces.PieceEncoder(pieces.read_vocabulary(path)), SentencePieceProcessor(model_file=path)
    unbroken = "".join(random.Random(4).choice("abcdefghij") for _ in range(6000))
    for text in [*texts(2000, 60), unbroken]:
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert encoder.decode(ids) == text.replace("▁", " ")


def test_words_end_where_no_piece_reaches_further():
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    encoder, library = pieces.PieceEncoder(pieces.read_vocabulary(path)), SentencePieceProcessor(model_file=path)
    rng, parts = random.Random(5), [*encoder.vocabulary.ids, "²", ".", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12))).replace("▁", " ")
        assert encoder.encode(text).tolist() == library.encode(text), text


def test_an_encoder_keeps_a_word_once_whatever_marks_surround_it():
    encoder = pieces.PieceEncoder(pieces.read_vocabulary(os.path.join(FOLDER, "piece_bpe_32k.model")))
    marks, words = [".", ",", ";", "!", "?", ")", "\n", ".\n"], ["boat", "harbour", "stone", "grey", "left"]
    for mark in marks:
        encoder.encode(" ".join(f"{w}{mark}" for w in words))
    assert len(encoder) <= len(words) + len(marks)


def test_texts_are_found_by_any_column_expression_and_handed_over_once(spark):
    vocabulary = pieces.read_vocabulary(os.path.join(FOLDER, "piece_bpe_32k.model"))
    docs = spark.createDataFrame([("the boat", ("the grey boat",))], "text string, page struct<text: string>")
    found = {name: pieces.encode_pieces(docs, vocabulary, name) for name in ("text", "TEXT", "page.text")}
    assert all(df.columns == ["text", "page", "_pieces"] for df in found.values())
    assert [len(df.first()["_pieces"]) for df in found.values()] == [2, 2, 3]
    assert "_text" not in found["text"]._jdf.queryExecution().optimizedPlan().toString()


def test_a_long_text_of_short_words_is_cut_into_chunks(monkeypatch):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    encoder, library = pieces.PieceEncoder(pieces.read_vocabulary(path)), SentencePieceProcessor(model_file=path)
    text, spans, transfer = " ".join(texts(3000, 20)), [], encoder.transfer
    monkeypatch.setattr(encoder, "transfer", lambda t, a, b: spans.append((a, b)) or transfer(t, a, b))
    assert encoder.encode(text).tolist() == library.encode(text)
    assert len(text) > 2 * pieces.CHUNK and len(spans) == -(-(len(text) + 1) // pieces.CHUNK)


def test_matrices_combine_in_any_order():
    rng = np.random.default_rng(0)
    a, b, c = (np.where(rng.random((4, 4)) < 0.5, 0.0, -np.inf) for _ in range(3))
    assert (pieces.combine(pieces.combine(a, b), c) == pieces.combine(a, pieces.combine(b, c))).all()


def test_tables_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "", None), (None, "the boat", 7)], "doc_id long, text string, n int")
    counted = token_counts.count_tokens(docs, os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert sorted(r["_tokens"] for r in counted.collect()) == [0, 0, 2] and counted.columns == [*docs.columns, "_tokens"]
    assert sorted((r["n_pieces"], r["restored"]) for r in pieces.pieces_of(docs, FOLDER).collect()) == [(0, True), (0, True), (2, True)]
    assert pieces.pieces_of(docs.limit(0), FOLDER).count() == 0
