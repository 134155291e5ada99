"""History: the one-plan monthly backfill against loads applied one by one, and the laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import data_dir, normalized
from feederflow import session
from feederflow.model import ENTITIES, FEEDS, LANDING_COLUMNS
from feederflow.operators import conform as cf
from feederflow.operators import history as hist
from feederflow.sources.feeds import Feeds, read_feeds


def _plain(rows):
    out = []
    for r in rows:
        out.append(tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r))
    return out


def _load_by_load(feeds: Feeds, entity: str):
    """History built by applying every monthly load in turn: the brute-force way."""
    spark = feeds.u1_circuits.sparkSession
    spec = ENTITIES[entity]
    times = [r[0] for r in hist.load_calendar(feeds).orderBy(hist.LOAD_NO).select("load_time").collect()]
    history = None
    for t in times:
        seen = feeds.upto(t)
        circuits = cf.conform_circuit(seen)
        incoming = {"circuit": circuits,
                    "installed_der": cf.conform_installed_der(seen, circuits),
                    "planned_der": cf.conform_planned_der(seen, circuits)}[entity]
        if history is None:
            history = hist.empty_history(spark, spec, incoming)
        history, _ = hist.scd2_apply(history, incoming, spec, t)
        history = history.checkpoint()
    return history


@pytest.mark.parametrize("entity", ["circuit", "installed_der", "planned_der"])
def test_backfill_equals_loads_applied_one_by_one(spark, entity):
    feeds = read_feeds(spark, data_dir("sf0.001"))
    replayed = hist.replay_history(feeds, entity).collect()
    stepwise = _load_by_load(feeds, entity).collect()
    assert normalized(_plain(replayed)) == normalized(_plain(stepwise))


@pytest.mark.parametrize("entity", ["circuit", "planned_der"])
def test_history_laws_on_odd_rows(spark, entity):
    feeds = read_feeds(spark, data_dir("odd"))
    spec = ENTITIES[entity]
    h = hist.replay_history(feeds, entity).cache()
    per_key = h.groupBy(spec.key).agg(F.count_if("is_current").alias("c")).where("c != 1")
    assert per_key.count() == 0
    from pyspark.sql import Window
    w = Window.partitionBy(spec.key).orderBy("effective_from")
    gaps = h.withColumn("next_from", F.lead("effective_from").over(w)).where(
        ~F.col("effective_to").eqNullSafe(F.col("next_from")))
    assert gaps.count() == 0
    # Applying the last load again adds nothing.
    last = h.agg(F.max("effective_from")).first()[0]
    circuits = cf.conform_circuit(feeds)
    incoming = circuits if entity == "circuit" else cf.conform_planned_der(feeds, circuits)
    nxt, classified = hist.scd2_apply(h, incoming, spec, last + dt.timedelta(days=1))
    assert classified.where(F.col("change") != "unchanged").count() == 0
    assert nxt.count() == h.count()


def _feeds_with(spark, **rows) -> Feeds:
    frames = {}
    for name, spec in FEEDS.items():
        schema = ", ".join(f"`{c}` string" for c in spec.columns) + \
            ", _rescued_data string, _source_file string, _ingested_at timestamp, _batch_id string"
        frames[name] = spark.createDataFrame(rows.get(name, []), schema)
    xw = spark.createDataFrame([("U2", "Solar", "SOLAR")], "source_utility string, der_type_source string, "
                                                          "der_type_canonical string")
    return Feeds(**frames, der_type_map=xw)


def _queue_row(status, month, circuit="F1"):
    # A made-up U2 queue line for the tests below.
    at = dt.datetime(2025, month, 3, tzinfo=dt.timezone.utc)
    return ("Q1", circuit, "Solar", "1.5", None, None, "2027-01-01", status, None, "7", None,
            f"file:/landing/u2_planned_der/2025-{month:02d}/f.csv", at, at.strftime("%Y%m%d%H%M%S"))


def _circuit_row(cid, month):
    # A made-up U2 feeder line for the tests below.
    at = dt.datetime(2025, month, 2, tzinfo=dt.timezone.utc)
    return (cid, "13.2", "5", "1", None, "2025-01-01", "Green", "10", None,
            f"file:/landing/u2_circuits/2025-{month:02d}/c.csv", at, at.strftime("%Y%m%d%H%M%S"))


def test_status_moving_back_gives_three_abutting_versions(spark):
    feeds = _feeds_with(spark, u2_planned_der=[_queue_row("Pending", 1), _queue_row("Approved", 2),
                                               _queue_row("Pending", 3)])
    h = hist.replay_planned_history(feeds).orderBy("effective_from").collect()
    assert [r["project_status"] for r in h] == ["Pending", "Approved", "Pending"]
    assert [r["is_current"] for r in h] == [False, False, True]
    assert h[0]["effective_to"] == h[1]["effective_from"] and h[1]["effective_to"] == h[2]["effective_from"]


def test_link_flag_is_kept_from_the_opening_load(spark):
    # The DER arrives in January, its circuit in February; the DER does not change again.
    feeds = _feeds_with(spark, u2_planned_der=[_queue_row("Pending", 1), _queue_row("Pending", 2)],
                        u2_circuits=[_circuit_row("F1", 2)])
    h = hist.replay_planned_history(feeds).collect()
    assert len(h) == 1 and h[0]["has_valid_circuit_link"] is False and h[0]["is_current"]


def test_absent_key_stays_current(spark):
    feeds = _feeds_with(spark, u2_circuits=[_circuit_row("F1", 1), _circuit_row("F2", 2)])
    h = hist.replay_circuit_history(feeds).collect()
    assert sorted((r["circuit_id"], r["is_current"]) for r in h) == [("F1", True), ("F2", True)]


def test_landing_columns_are_the_last_four():
    for spec in FEEDS.values():
        assert spec.raw_columns[-4:] == LANDING_COLUMNS


def test_segments_current_over_the_same_loads_are_carried_as_few_rows(spark):
    def feed(name, rows=()):
        columns = FEEDS[name].columns + LANDING_COLUMNS
        schema = ", ".join(f"`{c}` {'timestamp' if c == '_ingested_at' else 'string'}" for c in columns)
        return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)

    def segment(n, month, length):
        return {"Circuits_Phase3_CIRCUIT": "f", "NYHCPV_csv_NSECTION": str(n), "Shape_Length": length, "_source_file": "a", "_batch_id": "b",
                "_ingested_at": dt.datetime(2025, month, 5, tzinfo=dt.timezone.utc)}

    rows = [segment(n, 1, "0.0004") for n in range(200)] + [segment(0, m, "1") for m in range(2, 13)]
    feeds = Feeds(**{n: feed(n, rows if n == "u1_circuits" else ()) for n in FEEDS}, der_type_map=None)
    calendar = hist.load_calendar(feeds)
    assert hist.segments_by_span(feeds, calendar).count() <= hist.FEEDER_PARTS + 12
    found = hist.circuits_by_load(feeds, calendar).select(hist.LOAD_NO, "segment_count", "shape_length").collect()
    # Lengths are rounded once, at the end: 200 times 0.0004, then 199 times and 1.
    assert sorted(map(tuple, found)) == [(1, 200, 0.08), *((n, 200, 1.08) for n in range(2, 13))]


@pytest.mark.parametrize("entity, feeds_moved", [("circuit", 2), ("planned_der", 2)])
def test_backfill_moves_each_feed_once_and_keeps_its_partitions(spark, entity, feeds_moved):
    feeds = _feeds_with(spark, u2_planned_der=[_queue_row("Pending", 1)], u2_circuits=[_circuit_row("F1", 1)])
    plan = hist.replay_history(feeds, entity)._jdf.queryExecution().executedPlan().toString()
    # Partitions of a fixed number are not merged into ones too large to sort in memory.
    assert plan.count("REPARTITION_BY_NUM") == feeds_moved
    assert "hashpartitioning(der_bk" not in plan


def test_all_loads_of_a_feeder_lie_together(spark):
    feeds = _feeds_with(spark, u2_circuits=[_circuit_row("F1", 1), _circuit_row("F1", 2)])
    plan = hist.replay_circuit_history(feeds)._jdf.queryExecution().executedPlan().toString()
    # Nothing is moved once more to be compared with the load before.
    assert "hashpartitioning(circuit_bk" not in plan and "hashpartitioning(circuit_id#" in plan


def test_large_feeds_are_dealt_over_more_partitions(spark, tmp_path, monkeypatch):
    feeds = _feeds_with(spark, u2_circuits=[_circuit_row(f"F{i}", 1) for i in range(60)])
    for name, df in [*feeds.items(), ("der_type_map", feeds.der_type_map)]:
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 2)
    try:
        large = read_feeds(spark, str(tmp_path))
        assert session.shuffle_width(spark) == 30
        calendar = hist.load_calendar(large)
        assert hist._monthly_winners(large, "u2_circuits").rdd.getNumPartitions() == 30
        assert hist.replay_circuit_history(large, calendar).count() == 60
    finally:
        spark.conf.unset(session.INITIAL_PARTITIONS)
