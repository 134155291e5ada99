"""A copy of a keyed table that is kept up to date by sending it changed rows only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SyncedCopy:
    """The copy under ``folder``: the rows it was sent, by load, and the loads sent in full.

    Each load's rows go to a folder of their own and are noted last. A load that was stopped half-way is
    sent again over what there is of it, so a row is never lost or counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self.spark, self.folder, self.keys = spark, folder, list(keys)

    def _read(self, name: str, schema) -> DataFrame:
        # A folder without files yet reads as an empty table.
        self.spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def loads_sent(self) -> DataFrame:
        return self._read("sent", "loaded_at timestamp")

    def send(self, changes: DataFrame, load_times: Sequence) -> None:
        """Send the loads of ``load_times`` that the copy doesn't have yet, oldest first.

        ``changes`` has full rows with ``loaded_at`` and ``is_new``.
        """
        last = self.loads_sent().agg(F.max(F.unix_micros("loaded_at"))).first()[0]
        todo = self.spark.createDataFrame([(t,) for t in load_times], "loaded_at timestamp").where(
            F.lit(last is None) | (F.unix_micros("loaded_at") > F.lit(last or 0)))
        if todo.isEmpty():
            return
        load = F.date_format("loaded_at", "yyyyMMddHHmmssSSSSSS").alias("load")
        (changes.join(F.broadcast(todo), "loaded_at", "left_semi").select("*", load).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(f"{self.folder}/rows"))
        todo.coalesce(1).write.mode("append").parquet(f"{self.folder}/sent")

    def received(self, schema: StructType) -> DataFrame:
        """All rows the copy was sent in full loads."""
        rows = self.spark.read.schema(schema).parquet(f"{self.folder}/rows")
        return rows.join(F.broadcast(self.loads_sent()), "loaded_at", "left_semi").select(*schema.fieldNames())

    def rows(self, schema: StructType) -> DataFrame:
        """The copy's rows now: the last one sent for each key."""
        served = [c for c in schema.fieldNames() if c not in ("loaded_at", "is_new")]
        return self.received(schema).groupBy(*self.keys).agg(F.max_by(F.struct(*served), "loaded_at").alias("r")).select("r.*")

    def report(self, schema: StructType) -> DataFrame:
        """Per load sent: rows inserted and updated, and the copy's rows afterwards."""
        sums = self.received(schema).groupBy("loaded_at").agg(
            F.count_if("is_new").alias("inserted"), F.count_if(~F.col("is_new")).alias("updated"))
        filled = self.loads_sent().join(sums, "loaded_at", "left").select(
            "loaded_at", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "updated")))
        # One row per load: a single window holds them all.
        return filled.withColumn("copy_rows", F.sum("inserted").over(Window.orderBy("loaded_at")))
