"""Serving rows, top-k reports, quality rounding, stored-table writes and plan shapes."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from compare import data_dir
from feederflow.operators import serving
from feederflow.plans import jobs
from feederflow.sinks.tables import Lakehouse, change_feed, file_ranges, write_clustered

T = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _feeder(spark, caps):
    # Made-up feeder rows with the given capacities.
    rows = [(f"F{i}", "U2", c, 0, 0, 0, T) for i, c in enumerate(caps)]
    df = spark.createDataFrame(rows, "circuit_id string, source_utility string, max_hosting_capacity_mw double, "
                                     "installed_der_count bigint, planned_der_count bigint, total_der_count bigint, "
                                     "data_loaded_at timestamp")
    return serving.capacity_flag(df)


def test_threshold_is_strict_and_drops_null(spark):
    out = serving.feeders_over_threshold(_feeder(spark, [0.0, 8.0, 8.01, None]), 8.0).collect()
    assert [r["max_hosting_capacity_mw"] for r in out] == [8.01]
    flags = [r["has_capacity"] for r in _feeder(spark, [0.0, 8.0, 8.01, None]).orderBy("circuit_id").collect()]
    assert flags == [True, True, True, False]


def test_top_feeders_are_ranked_with_ties_broken(spark):
    out = serving.top_feeders_by_capacity(_feeder(spark, [9.0, 12.0, 9.0, 7.0, 30.0]), 8.0, 3).collect()
    assert [(r["rank"], r["circuit_id"]) for r in out] == [(1, "F4"), (2, "F1"), (3, "F0")]


def test_busiest_feeder_without_links_is_empty(spark):
    rows = spark.createDataFrame([("F1", "U1", "d1", False)], "circuit_id string, source_utility string, "
                                                              "der_id string, has_valid_circuit_link boolean")
    assert serving.busiest_feeder(rows).count() == 0


def test_clustered_files_hold_disjoint_sorted_ranges(spark):
    rows = spark.createDataFrame([(float(v) if v is not None else None,) for v in [5, 1, None, 3, 9, 1, None, 7, 2]],
                                 "max_hosting_capacity_mw double")
    path = tempfile.mkdtemp(prefix="clustered-") + "/feeder"
    write_clustered(rows, path, "max_hosting_capacity_mw", partitions=3)
    files = file_ranges(spark, path, "max_hosting_capacity_mw").collect()
    assert sum(r["rows"] for r in files) == 9
    ranges = sorted((r["min_mw"], r["max_mw"]) for r in files if r["min_mw"] is not None)
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    back = spark.read.parquet(path).select(F.col("_metadata.file_name").alias("f"), "max_hosting_capacity_mw")
    mixed = back.groupBy("f").agg(F.count_if(F.col("max_hosting_capacity_mw").isNull()).alias("n"),
                                  F.count("max_hosting_capacity_mw").alias("v")).where("n > 0 and v > 0")
    assert mixed.count() == 0


def test_change_feed_classes_keys(spark):
    before = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "k string, v int")
    after = spark.createDataFrame([("b", 3), ("c", None), ("d", 4)], "k string, v int")
    out = {r["k"]: r["change_type"] for r in change_feed(before, after, "k").collect()}
    assert out == {"a": "delete", "b": "update", "d": "insert"}


def test_keep_schema_overwrite_twice_and_add_column(spark):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"), "testenv")
    lake.bootstrap()
    rows = spark.createDataFrame([("F1", "U2", 9.5)], "circuit_id string, source_utility string, "
                                                      "max_hosting_capacity_mw double")
    for _ in range(2):
        lake.insert_overwrite_by_name("platinum", "feeder", rows)
    back = lake.read("platinum", "feeder")
    assert back.count() == 1 and len(back.columns) == 17 and back.first()["pipeline_version"] is None
    lake.add_columns("platinum", "feeder", "feeder_name STRING")
    assert lake.read("platinum", "feeder").first()["feeder_name"] is None


def test_serving_plan_pushes_threshold_and_has_no_cartesian_product(spark):
    df = jobs.feeders_over_threshold(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_entry_count_at_smallest_scale(spark):
    assert jobs.feeders_over_threshold(spark, data_dir("sf0.001")).count() > 0


def test_relinked_der_are_the_stale_flag_orphans(spark):
    folder = data_dir("odd")
    relinked = jobs.relinked_der(spark, folder)
    stale = jobs.orphan_der(spark, folder).where(F.col("reason") == "stale_flag").agg(F.sum("der_count")).first()[0]
    assert relinked.count() == (stale or 0)
    assert relinked.where(F.col("circuit_known_since").isNull()).count() == 0


def test_der_state_at_the_last_load_is_the_current_state(spark):
    folder = data_dir("sf0.001")
    last = jobs.der_rows(spark, folder)
    feeds_last = spark.read.parquet(f"{folder}/u1_circuits.parquet")
    instant = feeds_last.agg(F.max("_ingested_at")).first()[0]
    for name in ("u2_circuits", "u1_installed_der", "u2_installed_der", "u1_planned_der", "u2_planned_der"):
        t = spark.read.parquet(f"{folder}/{name}.parquet").agg(F.max("_ingested_at")).first()[0]
        instant = max(instant, t)
    as_of = jobs.der_state_as_of(spark, folder, instant)
    key = ["der_status", "source_utility", "der_id"]
    assert as_of.select(*key).exceptAll(last.select(*key)).count() == 0
    assert as_of.count() == last.count()
    early = jobs.der_state_as_of(spark, folder, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    assert early.count() == 0


def test_stored_serving_tables_push_filters_into_the_scan(spark):
    from feederflow.plans import stages
    from feederflow.sources.feeds import read_feeds
    from feederflow.operators import history as hist

    feeds = read_feeds(spark, data_dir("sf0.001"))
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="serve-"), "serve")
    stages.write_histories(lake, {e: hist.replay_history(feeds, e) for e in stages.ENTITY_ORDER})
    stages.platinum_build(lake)
    over = stages.serve_feeders_over_threshold(lake, 8.0)
    plan = over._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(max_hosting_capacity_mw,8.0)" in plan
    assert over.count() == jobs.feeders_over_threshold(spark, data_dir("sf0.001")).count()
    one = stages.serve_der_for_feeder(lake, "36_30_45151")
    assert "EqualTo(circuit_id,36_30_45151)" in one._jdf.queryExecution().executedPlan().toString()
