"""From raw documents to tokens for training: filter, deduplicate, mask secrets, mix, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feederflow.llm import bpe, mixing, quality, secrets, similar
from feederflow.llm.common import read_documents, stored
from feederflow.llm.queries import vocabulary_file


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays: those that share 80 % of their runs of five words."""
    return similar.keep_one_of_each(docs, percent=80, width=5)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Credentials that look live are replaced in the texts."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each source is drawn down or repeated until it has its share of words."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its tokens."""
    return bpe.encode_documents(docs, vocabulary_file())


#: In order; each works on what the one before it kept.
STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("secret scan", mask_live_secrets),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``. What each returns is stored and read again."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
