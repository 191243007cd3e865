import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from farelake.llm import token_files
from farelake.llm.elias_fano import Rising, pack

FOLDER = os.environ.get("TOKENIZER_DIR", "")
#: Made-up fragments with white space of several kinds, other scripts and a string that looks special.
PARTS = ["a", "The", "tion", " ", "  ", "   ", "\n", "\n\n ", "\t", "\xa0", "\x1f", "!\x1f", "'s", "é", "日本", "12", "&&", "<|endoftext|>"]


@pytest.mark.parametrize(("count", "largest"), [(0, 1), (1, 7), (5, 0), (1000, 10), (1000, 10**9), (700, 2**62)])
def test_packed_sequences_give_back_every_entry(count, largest):
    values = np.sort(np.random.default_rng(1).integers(-min(largest, 50), largest + 1, count))
    packed = pack(values)
    read = Rising(packed)
    assert len(read) == count and (read.all() == values).all()
    assert [read[i] for i in range(count)] == values.tolist()
    with pytest.raises(IndexError):
        read[count]
    # Two bits an entry and its low bits, besides samples and a header.
    assert len(packed) <= 24 + count * (2.5 + max(0, np.log2((largest + 51) / max(count, 1)))) / 8 + 4 * count / 256


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
@pytest.mark.parametrize("block", [1 << 20, 50])
def test_files_hold_what_the_tokenizer_gives(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block)
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(60))) for _ in range(400)]
    texts[5], texts[6] = None, "a b " * 200_000
    names = [None, None, *(i // 2 * 3 for i in range(398))]
    docs = spark.createDataFrame([(n, t, i) for i, (n, t) in enumerate(zip(names, texts, strict=True))], "doc_id long, text string, ids long")
    path, tokenizer = str(tmp_path / "files"), os.path.join(FOLDER, "byte_bpe_50k.json")
    token_files.write_token_files(docs.repartition(7), path, tokenizer)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r["id"] for r in found] == sorted(names, key=lambda n: -1 if n is None else n)
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()
    library = Tokenizer.from_file(tokenizer)
    ids = lambda t: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
    assert sorted((r["id"] or -1, bytes(r["ids"])) for r in found) == sorted((n or -1, ids(t)) for n, t in zip(names, texts, strict=True))
    assert all(len(r["ids"]) == 4 * r["n_tokens"] for r in found)


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
def test_stored_documents_lie_one_after_the_other(spark, small_dir):
    found = token_files.token_files_from_tables(spark, small_dir).orderBy("doc_id").collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    library, start = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), 0
    assert len(found) == len(texts)
    for row in found:
        ids = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
def test_later_tasks_find_the_words_of_earlier_ones(monkeypatch):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        stored = file.read()
    text = "The words, the 12 words and theirs."
    first = token_files.shared_encoder(stored, "H").encode(text)
    later = token_files.shared_encoder(stored, "H")
    monkeypatch.setattr(later, "model", None)
    assert later.encode(text) == first


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
def test_an_empty_table_gives_no_documents(spark, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_token_files(spark.createDataFrame([], "doc_id int, text string"), path, os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, path).count() == 0
