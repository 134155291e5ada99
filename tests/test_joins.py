"""NULL-key left joins keep every row and scatter NULL keys over the shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from feederflow.operators.joins import left_join_spreading_nulls


def test_null_keys_are_kept_unmatched_and_spread(spark):
    # Made-up DER rows: one in four names circuit C1, the rest have no circuit.
    left = spark.range(4000).select(
        F.when(F.col("id") % 4 == 0, F.lit("C1")).alias("circuit_id"),
        F.lit("U1").alias("source_utility"), F.col("id"))
    right = spark.createDataFrame([("U1", "C1", True), ("U1", None, True)],
                                  "source_utility string, circuit_id string, hit boolean")
    out = left_join_spreading_nulls(left, right, ["source_utility", "circuit_id"])
    assert out.count() == 4000
    assert out.where("hit").count() == 1000
    assert out.where(F.col("circuit_id").isNull() & F.col("hit").isNotNull()).count() == 0
    # Force a shuffle join (no broadcast, no adaptive re-planning) to see where NULL keys land.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = left_join_spreading_nulls(left, right, ["source_utility", "circuit_id"])
        sizes = (shuffled.where(F.col("circuit_id").isNull())
                 .groupBy(F.spark_partition_id().alias("p")).count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(sizes) > 1
