"""From raw documents to encoded training text: filter, deduplicate, mix and encode.

Every stage is a function of (spark, docs, tables_dir). What it returns is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelake.llm import mixing, pieces, quality, repeats, simhash
from farelake.llm.common import documents, stored
from farelake.sources.tables import read_table

#: Share of the remaining tokens that the mixture takes.
MIXTURE_SHARE = 0.8


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from the labels, rejects."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_distance=2)


def drop_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages of 200 bytes or more that occur more than once out of all texts."""
    return repeats.drop_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents so that domains, languages and sources have their target shares."""
    mixed = mixing.mix_sources(docs, mixing.source_tree(), mixing.WEIGHTS, share=MIXTURE_SHARE)
    return mixed.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn every text into SentencePiece ids, checked by decoding them."""
    return pieces.pieces_of(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_copies", drop_near_copies),
    ("repeats", drop_repeats),
    ("mixture", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
