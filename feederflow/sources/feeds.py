"""Read the landed raw feed tables and the DER type crosswalk."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederflow.model import FEED_NAMES
from feederflow.session import widen_shuffles


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


@dataclass
class Feeds:
    """The six raw feeds plus the crosswalk, as DataFrames of text cells with landing columns."""

    u1_circuits: DataFrame
    u2_circuits: DataFrame
    u1_installed_der: DataFrame
    u2_installed_der: DataFrame
    u1_planned_der: DataFrame
    u2_planned_der: DataFrame
    der_type_map: DataFrame

    def feed(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(n, self.feed(n)) for n in FEED_NAMES]

    def map(self, fn) -> "Feeds":
        """Apply fn(name, df) to every raw feed; the crosswalk is kept."""
        return Feeds(**{n: fn(n, df) for n, df in self.items()}, der_type_map=self.der_type_map)

    def upto(self, instant) -> "Feeds":
        """The rows ingested at or before an instant."""
        return self.map(lambda _, df: df.where(F.col("_ingested_at") <= F.lit(instant)))


def read_feeds(spark: SparkSession, folder: str) -> Feeds:
    """Every raw feed table and the crosswalk from one folder of Parquet tables.

    Shuffles are made wide enough for the largest feed; its rows are counted from the files' footers.
    """
    frames = {n: read_table(spark, folder, n) for n in FEED_NAMES}
    names = reduce(DataFrame.unionByName, (df.select(F.lit(n).alias("feed")) for n, df in frames.items()))
    widen_shuffles(spark, names.groupBy("feed").count().agg(F.max("count")).first()[0] or 0)
    return Feeds(**frames, der_type_map=read_table(spark, folder, "der_type_map"))
