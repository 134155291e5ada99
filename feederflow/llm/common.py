"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feederflow.session import run_folder

#: One or more white-space characters that separate words: space and the control characters 9 to 13.
SPACES = r"[\x20\x09-\x0D]+"
#: A word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def whole_text(name: str = "text") -> Column:
    """The text of a document; a missing text counts as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` worked out once for each row, also where lambdas use it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the cluster's shared checkpoint folder and read back, so
    that later steps neither repeat its work nor depend on the executors that did it."""
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def span_digest(spans: Column, kinds: tuple[str, ...]) -> dict[str, Column]:
    """Columns that sum up an array of spans (kind, start, end): the number of each of ``kinds``, the
    SHA-256 of the list of these, and the list of all spans, each written as kind:start:end."""
    def listed(s: Column) -> Column:
        return F.array_join(F.transform(s, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(*wanted: str) -> Column:
        return F.filter(spans, lambda x: x["kind"].isin(*wanted))

    return {f"n_{k}": F.size(of(k)).cast("long") for k in kinds} | {
        "base_sha256": F.sha2(listed(of(*kinds)).cast("binary"), 256), "spans": listed(spans)}


def same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    """Both sides agree in all of these columns; missing values agree with each other."""
    return reduce(and_, (left[n].eqNullSafe(right[n]) for n in names))


def key_map(rows: DataFrame, bits: int) -> np.ndarray:
    """One bit for each hash in the column ``key`` of ``rows``, at its remainder by ``bits``; 32 to a number."""
    place = F.pmod(F.col("key"), F.lit(bits))
    words = rows.select(place.alias("p")).groupBy(F.floor(F.col("p") / 32).alias("w")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p % 32 as int))")).alias("b")).toArrow()
    table = np.zeros(bits // 32, np.uint32)
    table[words.column("w").to_numpy()] = words.column("b").to_numpy().astype(np.uint32)
    return table


def among(key: Column, rows: DataFrame, bits: int = 1 << 24) -> Column:
    """Whether the hash ``key`` of a row may be in the column ``key`` of ``rows``: true for all that
    are, and for few others.

    The keys are known by one bit each of a map of fixed size, so that rows can be passed over where
    they are read. A map that fills up passes over fewer of them.
    """
    table = key_map(rows, bits)

    def known(keys: pa.Array) -> pa.Array:
        p = keys.to_numpy(zero_copy_only=False) % bits
        return pa.array((table[p // 32] >> (p % 32).astype(np.uint32) & np.uint32(1)).astype(bool))

    known.__annotations__ = {"keys": pa.Array, "return": pa.Array}
    return F.arrow_udf(known, "boolean")(key)
