"""Each text operator applied to the stored documents, one function of (session, folder) each.

They return compact digests of what the operators find, for comparing runs and reporting.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederflow.llm import (
    bpe,
    classifier,
    divergence,
    fingerprint,
    html,
    mixing,
    passages,
    pii,
    quality,
    secrets,
    similar,
    token_counts,
    whitening,
)
from feederflow.llm.common import read_documents, span_digest


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with how many are live and how many are widely copied examples."""
    found = secrets.find_secrets(read_documents(spark, folder))
    live = F.size(F.filter("secrets", lambda s: s["live"]))
    return found.select("doc_id", *(c.alias(n) for n, c in span_digest(F.col("secrets"), secrets.KINDS[:3]).items()),
                        live.alias("n_live"), (F.size("secrets") - live).alias("n_copied"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one holds."""
    found = passages.remove_repeats(read_documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, of the document half rewritten, and how alike they are."""
    return fingerprint.edit_report(read_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score for every document."""
    docs = read_documents(spark, folder)
    model = classifier.train_quality(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return classifier.score_quality(docs, model)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document."""
    found = pii.find_personal_data(read_documents(spark, folder))
    return found.select("doc_id", *(c.alias(n) for n, c in span_digest(F.col("personal"), pii.KINDS).items()))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the training mix takes every document."""
    return mixing.mix_sources(read_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar.similar_documents(read_documents(spark, folder))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its tokens and of the text they decode to."""
    both = bpe.encode_documents(read_documents(spark, folder), vocabulary_file(), keep=["doc_id"], decode=True)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances and verdict of the quality rules for every document."""
    return quality.quality_verdicts(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def encoded_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """For every encoded length: what the corpus holds if its documents are cut to it."""
    return token_counts.context_limits(token_counts.length_histogram(read_documents(spark, folder), vocabulary_file()))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four strongest components of the distinct vectors, with unit variance."""
    return whitening.whiten_embeddings(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = html.extract_pages(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark out each source."""
    return divergence.source_divergence(read_documents(spark, folder))
