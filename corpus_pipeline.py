"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, folder of tables) and works on what the stage
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from prefpairs.llm import bpe, exact_dedup, mixing, quality, shingle_join
from prefpairs.llm.queries import BYTE_RANKS
from prefpairs.tables import materialize, read_table

#: Documents are near duplicates from 80 % common shingles of five words on.
NEAR_DUPLICATE = shingle_join.Similarity(words=5, num=4, den=5)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that are unlikely in a corpus of good texts."""
    return quality.keep_good_documents(docs, read_table(spark, root, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of those whose texts are equal but for white space."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return shingle_join.drop_similar(docs, NEAR_DUPLICATE)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats and leaves out documents until the sources have their target weights."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode_texts(docs, BYTE_RANKS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("keep_good", keep_good),
    ("drop_copies", drop_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, root), "corpus", name)
    return docs
