"""Exact histogram of encoded lengths, and what it says about every context limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feederflow.llm.bpe import encode_documents
from feederflow.llm.common import stored

#: Lengths are summed in blocks of this many first.
BLOCK = 1024


def length_histogram(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``n_tokens`` and ``documents``: how many rows of ``docs`` have that encoded length. Missing
    and empty texts have length 0; repeated rows count each; an empty table has no lengths."""
    encoded = encode_documents(docs.select("text"), vocabulary_file, keep=[])
    return encoded.groupBy(F.size("ids").cast("long").alias("n_tokens")).agg(F.count("*").alias("documents"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """The histogram with ``documents_from`` and ``tokens_from``: documents of at least that length
    and their tokens. Sums run over blocks of lengths and inside each block."""
    sized = histogram.withColumn("tokens", F.col("n_tokens") * F.col("documents")).withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    longer = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = sized.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block", F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("d"), F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("t"))
    inside = Window.partitionBy("block").orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sized.join(blocks, "block").select(
        "n_tokens", "documents", (F.sum("documents").over(inside) + F.col("d")).alias("documents_from"),
        (F.sum("tokens").over(inside) + F.col("t")).alias("tokens_from"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each occurring length as a context limit: what a corpus cut to it holds.

    ``truncated_tokens`` are the tokens left if every document is cut to ``n_tokens``,
    ``whole_documents`` those that fit uncut and ``quantile`` their share. Between two occurring
    lengths the truncated total grows by the longer documents for each token, so the rows answer
    every limit exactly: see ``truncated_total``.
    """
    histogram = stored(histogram, "token-lengths")
    d, t = histogram.agg(F.sum("documents"), F.sum(F.col("documents") * F.col("n_tokens"))).first()
    whole = (d or 0) - F.col("documents_from") + F.col("documents")
    return with_suffix_sums(histogram).select(
        "*", whole.alias("whole_documents"), (whole / (d or 1)).alias("quantile"),
        ((t or 0) - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("truncated_tokens"))


def truncated_total(limits: DataFrame, limit: int) -> int:
    """Tokens left if every document is cut to ``limit``, for any limit from 0 on."""
    row = limits.where(F.col("n_tokens") <= limit).agg(F.max(F.struct(
        "n_tokens", "truncated_tokens", "documents_from", "documents")).alias("r")).first()["r"]
    if row is None:  # every document is longer
        longer = limits.agg(F.max("documents_from")).first()[0] or 0
        return limit * longer
    return row["truncated_tokens"] + (limit - row["n_tokens"]) * (row["documents_from"] - row["documents"])
