"""Files of token ids: one long array of ids with the places where documents end."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.common import documents
from farelake.llm.elias_fano import Rising, pack
from farelake.llm.token_counts import WORD, byte_letters
from farelake.operators.sizing import broadcast_if_small
from farelake.sources.workspace import fresh_dir

END_ID = 2
#: A block is closed at so many ids or documents; one longer document still has a block of its own.
BLOCK_IDS, BLOCK_DOCUMENTS = 1 << 20, 1 << 16
#: Stretches whose ids a Python worker keeps, about 200 bytes each.
MOST_KEPT = 600_000
DOUBLE_SPACE = re.compile(r" (?<=\s )")
GAP = re.compile(r"(?<=\S)(?=[ \t\n\r])")
#: One row per block. ``start`` counts the ids before it in the same ``part``; parts follow each other.
SCHEMA = "part int, start long, tokens long, unnamed int, id_bytes int, ids binary, ends binary, names binary"


class Stretches(dict):
    """Packed ids of stretches between spaces, ``lead`` being what stands before each."""

    def __init__(self, encoder: DocumentEncoder, lead: str) -> None:
        super().__init__()
        self.encoder, self.lead = encoder, lead

    def __missing__(self, stretch: str) -> bytes:
        if stretch.isalpha():
            found = self.encoder.merged(self.lead + stretch)
        else:
            found = self.encoder.cut(self.lead, stretch)
        # Common stretches come early, so a full cache has them, and what comes later is mostly rare.
        if len(self) < MOST_KEPT and len(stretch) < 64:
            self[stretch] = found
        return found


class DocumentEncoder:
    """Encodes whole texts with a byte-level tokenizer, stretch by stretch.

    Such a tokenizer always cuts where white space follows something else. So a
    text's ids are those of its stretches, and even a very long text needs
    little memory.
    """

    def __init__(self, stored: str, kind: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.kind = Tokenizer.from_str(stored), kind
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.bare, self.spaced = Stretches(self, ""), Stretches(self, " ")

    def merged(self, word: str) -> bytes:
        """Packed ids of a single word, merged by the tokenizer's model."""
        if word.isascii() and word.isprintable():
            written = word.replace(" ", self.letters[32])
        else:
            written = word.encode().decode("latin-1").translate(self.letters)
        return array(self.kind, [t.id for t in self.model.tokenize(written)]).tobytes()

    def cut(self, lead: str, stretch: str) -> bytes:
        """Packed ids of a stretch that may hold several words, each of which is looked up by itself."""
        text = lead + stretch
        for special in self.special:
            if special in text:
                return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if stretch[-1:] in punctuation and stretch[:-1].isalpha():
            return (self.spaced if lead else self.bare)[stretch[:-1]] + self.bare[stretch[-1]]
        words = WORD.findall(text)
        if len(words) == 1:
            return self.merged(text)
        return b"".join([self.spaced[w[1:]] if w[0] == " " else self.bare[w] for w in words])

    def encode(self, text: str) -> bytes:
        if DOUBLE_SPACE.search(text):
            return b"".join(map(self.bare.__getitem__, GAP.split(text)))
        first, *rest = text.split(" ")
        return self.bare[first] + b"".join(map(self.spaced.__getitem__, rest))


@lru_cache(maxsize=1)
def shared_encoder(stored: str, kind: str) -> DocumentEncoder:
    """One encoder for all tasks that a Python worker runs, so that later ones find the words of earlier ones."""
    return DocumentEncoder(stored, kind)


def _blocks(batches: Iterator[pa.RecordBatch], stored: str, end_id: int, kind: str) -> Iterator[pa.RecordBatch]:
    encoder, number = shared_encoder(stored, kind), array(kind)
    end, part, start = array(kind, [end_id]).tobytes(), TaskContext.get().partitionId(), 0
    ids, ends, names, unnamed = bytearray(), [], [], 0

    def block() -> pa.RecordBatch:
        row = {
            "part": part, "start": start, "tokens": len(ids) // number.itemsize, "unnamed": unnamed, "id_bytes": number.itemsize,
            "ids": bytes(ids), "ends": pack(np.array(ends, np.int64)), "names": pack(np.array(names, np.int64)),
        }
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.record_batch([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row))

    for batch in batches:
        for name, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
            ids += encoder.encode(text.as_py() or "") + end
            ends.append(len(ids) // number.itemsize)
            if name is None:
                unnamed += 1
            else:
                names.append(name)
            if ends[-1] >= BLOCK_IDS or len(ends) >= BLOCK_DOCUMENTS:
                yield block()
                start += ends[-1]
                ids, ends, names, unnamed = bytearray(), [], [], 0
    if ends:
        yield block()


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of their ids.

    The result is a Parquet table of blocks. A block holds the ids of its documents in
    one array (two bytes an id if the vocabulary allows it), and where each document
    ends and what it is called as packed rising sequences. It can be
    used on its own: document ``i`` lies between entries ``i - 1`` and ``i`` of ``ends``.

    ``tokenizer_file`` is a byte-level tokenizer in JSON form, ``id_col`` a whole number. Null texts
    are empty and have only ``end_id``. Documents without an id come first; rows that share an id
    follow each other. An empty table gives no blocks.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        stored = file.read()
    largest = max(end_id, Tokenizer.from_str(stored).get_vocab_size() - 1)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # The last column lets rows that share an id spread over several tasks.
    order = ["id", F.xxhash64("text"), "at"]
    lined = rows.withColumn("at", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    encode = partial(_blocks, stored=stored, end_id=end_id, kind="H" if largest < 1 << 16 else "I")
    lined.select("id", "text").mapInArrow(encode, SCHEMA).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            value = lambda name: batch.column(name)[row]
            ids = np.frombuffer(value("ids").as_buffer(), f"<u{value('id_bytes').as_py()}").astype("<u4")
            ends = Rising(value("ends").as_py()).all()
            names = [None] * value("unnamed").as_py() + Rising(value("names").as_py()).all().tolist()
            starts = np.concatenate([[0], ends[:-1]])
            for few in range(0, len(ends), 4096):
                some = slice(few, few + 4096)
                cut = [ids[a:b].tobytes() for a, b in zip(starts[some], ends[some], strict=True)]
                yield pa.record_batch(
                    [pa.array(names[some], pa.int64()), pa.array(starts[some] + value("start").as_py()), pa.array(ends[some] - starts[some]), pa.array(cut, pa.binary())],
                    ["id", "start", "n_tokens", "ids"],
                )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids before the document in the whole collection, and
    ``ids`` holds its ids as little-endian unsigned 32-bit numbers.
    """
    blocks = spark.read.schema(SCHEMA).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("tokens").alias("own"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("part", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))
    placed = blocks.join(broadcast_if_small(before), "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.drop("before", "part", "tokens").mapInArrow(_documents, "id long, start long, n_tokens long, ids binary")


def token_files_from_tables(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and describe where each document lies."""
    path = fresh_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(documents(spark, tables_dir), path, tokenizer)
    return read_token_files(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
