"""SentencePiece encoding and decoding with a merge-ranked vocabulary."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.common import beside_any_columns, documents, in_small_batches
from farelake.llm.merges import MergeRules

SPACE = "▁"
#: Where a space follows something else. No piece spans such a gap.
GAP = re.compile(f"(?<=[^{SPACE}]){SPACE}")
#: Characters of a long text that are encoded together. Words of up to a 128th of that are merged step by step.
CHUNK = 1 << 14
#: Words whose ids an encoder keeps while its task runs, about 200 bytes each, and the longest of them.
MOST_KEPT, LONGEST_KEPT = 200_000, 64
#: A place between pieces: where the piece that reaches or spans a cut starts and what it is.
Crossing = tuple[int, str | None]


@dataclass(frozen=True)
class PieceVocabulary:
    """Ids of all pieces, the rank at which each is merged, the bytes each id stands for, and what cuts a text into words."""

    ids: dict[str, int]
    ranks: dict[str, float]
    words: re.Pattern[str]
    bytes_of: tuple[bytes, ...]
    byte_ids: tuple[int, ...]


def word_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Matches the words of a text: the smallest stretches that no piece reaches beyond.

    Characters that share a piece are in one group, so a word is a run of one group's
    characters with the spaces before it. Words without the marks around them are fewer.
    """
    groups: dict[str, set[str]] = {}
    for piece in pieces:
        if len(letters := piece.lstrip(SPACE)) > 1:
            known = [groups.setdefault(c, {c}) for c in letters]
            if any(k is not known[0] for k in known):
                joined = set().union(*known)
                groups.update(dict.fromkeys(joined, joined))
    runs = sorted({"".join(sorted(g)) for g in groups.values()}, key=len, reverse=True)
    return re.compile(f"{SPACE}*(?:{'|'.join([*(f'[{re.escape(r)}]+' for r in runs), f'[^{SPACE}]'])})|{SPACE}+")


def read_vocabulary(path: str) -> PieceVocabulary:
    """Read a SentencePiece model file whose pieces are merged by score and fall back to bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids, ranks, out, single = {}, {}, [], [0] * 256
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            single[int(piece[3:5], 16)] = i
            out.append(bytes((int(piece[3:5], 16),)))
        elif model.is_control(i) or model.is_unknown(i):
            out.append(b"")
        else:
            ids[piece], ranks[piece] = i, -model.get_score(i)
            out.append(piece.replace(SPACE, " ").encode())
    return PieceVocabulary(ids, ranks, word_pattern(ids), tuple(out), tuple(single))


class PieceEncoder(dict):
    """Encodes whole texts; as a dict it keeps the ids, packed, of the words seen."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        super().__init__()
        self.vocabulary, self.rules = vocabulary, MergeRules(vocabulary.ranks)

    def __missing__(self, word: str) -> bytes:
        found = self._packed(self.rules.merge(word)) if len(word) <= CHUNK // 128 else self._chunked(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.clear()
            self[word] = found
        return found

    def _packed(self, pieces: list[str]) -> bytes:
        ids, single = self.vocabulary.ids, self.vocabulary.byte_ids
        out = array("i")
        for p in pieces:
            if p in ids:
                out.append(ids[p])
            else:
                out.extend(single[b] for b in p.encode())
        return out.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text. One longer than a chunk is cut into chunks, whatever its words are."""
        if not text:
            return np.zeros(0, np.int32)
        text = SPACE + text.replace(" ", SPACE)
        return np.frombuffer(self._chunked(text) if len(text) > CHUNK else self._words(text), np.int32)

    def _words(self, text: str) -> bytes:
        """Packed ids of whole words. No piece spans two of them, so they are encoded one by one."""
        return b"".join(map(self.__getitem__, self.vocabulary.words.findall(text)))

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for, without the space put before it."""
        text = b"".join(map(self.vocabulary.bytes_of.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(" ")

    def _walk(self, text: str, entry: Crossing, start: int, end: int) -> tuple[dict[int, Crossing], list[Crossing]]:
        """Follow fitting pieces from an entry; the piece that reaches each place, and those that cross ``end``."""
        reached: dict[int, Crossing] = {start: entry}
        leaving = [entry] if start >= end else []
        for at in range(start, end):
            if at not in reached:
                continue
            last = reached[at][1]
            for stop in range(at + 1, min(at + self.rules.longest, len(text)) + 1):
                piece = text[at:stop]
                if (stop == at + 1 or piece in self.rules.order) and self.rules.fits(last, piece):
                    if stop < end:
                        reached[stop] = at, piece
                    else:
                        leaving.append((at, piece))
        return reached, leaving

    def _crossings(self, text: str, cut: int) -> list[Crossing]:
        """Every piece that may reach or span a cut, whatever stands around it."""
        if cut == 0:
            return [(0, None)]
        found = []
        for at in range(max(0, cut - self.rules.longest), cut):
            for stop in range(cut, min(at + self.rules.longest, len(text)) + 1):
                if stop == at + 1 or text[at:stop] in self.rules.order:
                    found.append((at, text[at:stop]))
        return [c for c in found if len(c[1]) + c[0] == len(text)] if cut == len(text) else found

    def transfer(self, text: str, start: int, end: int) -> np.ndarray:
        """Max-plus matrix of a chunk: 0 where an entry can lead to an exit, else minus infinity."""
        entries, exits = self._crossings(text, start), {c: k for k, c in enumerate(self._crossings(text, end))}
        matrix = np.full((len(entries), len(exits)), -np.inf)
        if gaps := _gaps(text, start, end):
            # Every way through the chunk meets both gaps, so only its edges matter.
            ways = [bool(self._walk(text, e, e[0] + len(e[1] or ""), gaps[0])[1]) for e in entries]
            leaving = self._walk(text, (gaps[1], None), gaps[1], end)[1]
            matrix[np.ix_(ways, [exits[c] for c in leaving])] = 0.0
            return matrix
        seen: dict[tuple, list[Crossing]] = {}
        for row, entry in enumerate(entries):
            at = entry[0] + len(entry[1] or "")
            # Entries soon lead to the same places; from there on they share what follows.
            probe = min(at + 4 * self.rules.longest, end)
            reached, leaving = self._walk(text, entry, at, probe)
            if probe < end:
                key = tuple(sorted(leaving))
                if key not in seen:
                    seen[key] = self._resume(text, leaving, probe, end)[1]
                leaving = seen[key]
            for c in leaving:
                matrix[row, exits[c]] = 0.0
        return matrix

    def _resume(self, text: str, crossing: list[Crossing], start: int, end: int) -> tuple[dict[int, Crossing], list[Crossing]]:
        reached: dict[int, Crossing] = {}
        leaving = []
        for c in crossing:
            stop = c[0] + len(c[1] or "")
            if stop >= end:
                leaving.append(c)
            else:
                reached[stop] = c
        for at in range(start, end):
            if at in reached:
                more, out = self._walk(text, reached[at], at, at + 1)
                for c in out:
                    stop = c[0] + len(c[1])
                    if stop >= end:
                        leaving.append(c)
                    else:
                        reached[stop] = c
        return reached, leaving

    def _chunked(self, text: str) -> bytes:
        """Packed ids of a long text or word, cut into chunks that are each summed up by a transfer matrix.

        Matrices combine by (max, +). Going back over the combined ones fixes the
        piece at every cut, and each chunk is then traced back on its own.
        """
        cuts = [*range(0, len(text), CHUNK), len(text)]
        matrices = [self.transfer(text, a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
        prefix = [matrices[0]]
        for m in matrices[1:]:
            prefix.append(combine(prefix[-1], m))
        at, states = int(prefix[-1][0].argmax()), []
        for k in range(len(matrices) - 1, -1, -1):
            states.append(self._crossings(text, cuts[k + 1])[at])
            if k:
                at = int((prefix[k - 1][0] + matrices[k][:, at]).argmax())
        chosen = [(0, None), *states[::-1]]
        out = []
        for k, (entry, leave) in enumerate(zip(chosen, chosen[1:], strict=False)):
            if entry != leave:
                out.append(self._between(text, entry, leave, cuts[k], cuts[k + 1]))
        return b"".join(out)

    def _between(self, text: str, entry: Crossing, leave: Crossing, start: int, end: int) -> bytes:
        """Packed ids of a chunk after ``entry``, up to and with ``leave``."""
        if not (gaps := _gaps(text, start, end)):
            return self._packed(self._trace(text, entry, leave, end))
        first, last = gaps
        at = entry[0] + len(entry[1] or "")
        head = self._trace(text, entry, self._walk(text, entry, at, first)[1][0], first) if at < first else []
        return self._packed(head) + self._words(text[first:last]) + self._packed(self._trace(text, (last, None), leave, end))

    def _trace(self, word: str, entry: Crossing, leave: Crossing, end: int) -> list[str]:
        start = entry[0] + len(entry[1] or "")
        reached, _ = self._walk(word, entry, start, end)
        found, at = [leave[1]], leave[0]
        while at > start:
            at, piece = reached[at]
            found.append(piece)
        return found[::-1]


def _gaps(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The first and the last gap from ``start`` to before ``end``."""
    if not (found := GAP.search(text, start, end)):
        return None
    last = text.rindex(SPACE, start, end)
    while last > found.start() and text[last - 1] == SPACE:
        last -= 1
    return found.start(), last


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Max-plus product: the best way through two neighbouring chunks for each entry and exit."""
    return reduce(np.maximum, (left[:, k, None] + right[None, k] for k in range(len(right))))


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: PieceVocabulary, at: int) -> Iterator[pa.RecordBatch]:
    encoder = PieceEncoder(vocabulary)
    for batch in in_small_batches(batches):
        ids = [encoder.encode(t.as_py() or "") for t in batch.column(at)]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        packed = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
        yield batch.append_column("_pieces", packed)


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: PieceVocabulary) -> Iterator[pa.RecordBatch]:
    encoder = PieceEncoder(vocabulary)
    for batch in in_small_batches(batches):
        at = batch.schema.get_field_index("_pieces")
        texts = [encoder.decode(p.values.to_numpy()) if p.is_valid else None for p in batch.column(at)]
        yield batch.append_column("_decoded", pa.array(texts, pa.string()))


def _fields(df: DataFrame, without: str = "") -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != without)


@beside_any_columns
def encode_pieces(docs: DataFrame, vocabulary: PieceVocabulary, text_col: str = "text") -> DataFrame:
    """``docs`` with ``_pieces``, the ids of each whole text. Null and empty texts have none."""
    if text_col not in docs.columns:  # a field of a struct, or a name in other letter case
        return encode_pieces(docs.withColumn("_text", F.col(text_col)), vocabulary, "_text").drop("_text")
    encode = partial(_encode, vocabulary=vocabulary, at=docs.columns.index(text_col))
    return docs.mapInArrow(encode, f"{_fields(docs)}, _pieces array<int>")


def decode_pieces(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``encoded`` with ``_decoded``, the text of its ``_pieces``; null stays null."""
    return encoded.mapInArrow(partial(_decode, vocabulary=vocabulary), f"{_fields(encoded)}, _decoded string")


def pieces_of(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Ids of every document, and whether decoding them gives back the text.

    Only texts that hold the vocabulary's own mark for a space come back changed.
    """
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    both = decode_pieces(encode_pieces(docs.select("doc_id", "text"), vocabulary), vocabulary)
    return both.select(
        "doc_id", F.size("_pieces").alias("n_pieces"), F.col("_pieces").alias("pieces"),
        (F.col("_decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


def pieces_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every stored document."""
    return pieces_of(documents(spark, tables_dir))
