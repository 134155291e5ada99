"""Runnable jobs: each takes a Spark session and a folder of landed Parquet tables and
returns its result as a DataFrame.

Jobs that must store tables write them under a fresh folder of the shared root named by
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feederflow.functions import fingerprint_of
from feederflow.model import CIRCUIT_TRACKED, DER_FEEDS, ENTITIES, FEED_NAMES, FEEDS
from feederflow.operators import conform as cf
from feederflow.operators import history as hist
from feederflow.operators import quality, reports, serving, trends
from feederflow.plans import stages, withdraw
from feederflow.session import ensure_utc, run_folder
from feederflow.sinks.synced import SyncedCopy
from feederflow.sinks.tables import Lakehouse, change_feed, file_ranges, write_clustered
from feederflow.sources import landing as ld
from feederflow.sources.feeds import Feeds, read_feeds, table_path
from feederflow.streaming import ingest as stream_ingest

DEFAULT_LOAD_TIME = datetime(2026, 7, 10, tzinfo=timezone.utc)
DEFAULT_AS_OF = datetime(2025, 10, 1, tzinfo=timezone.utc)
DEFAULT_THRESHOLD_MW = 8.0


def _feeds(spark: SparkSession, data_dir: str) -> Feeds:
    ensure_utc(spark)
    return read_feeds(spark, data_dir)


def _histories(feeds: Feeds) -> dict[str, DataFrame]:
    calendar = hist.load_calendar(feeds)
    return {e: hist.replay_history(feeds, e, calendar) for e in stages.ENTITY_ORDER}


def _lake(spark: SparkSession, label: str) -> Lakehouse:
    """Tables of one job run: its own folder and its own environment name."""
    folder = run_folder(spark, label)
    return Lakehouse(spark, folder, "run_" + folder.rsplit("-", 1)[-1])


def _stored_histories(spark: SparkSession, feeds: Feeds, label: str) -> tuple[Lakehouse, dict[str, DataFrame]]:
    lake = _lake(spark, label)
    stages.write_histories(lake, _histories(feeds))
    return lake, stages.read_histories(lake)


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- cleaning functions

def normalize_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct number texts of the numeric feed columns and the doubles they read as."""
    return reports.normalize_numbers_report(_feeds(spark, data_dir))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct date texts of the date feed columns and the dates they read as."""
    return reports.normalize_dates_report(_feeds(spark, data_dir))


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conformed circuit's hash of its nine tracked columns."""
    circuits = cf.conform_circuit(_feeds(spark, data_dir))
    return circuits.select("circuit_bk", fingerprint_of(circuits, CIRCUIT_TRACKED).alias("row_hash"))


def business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (utility, DER id) of the conformed DER with their business keys."""
    feeds = _feeds(spark, data_dir)
    circuits = cf.conform_circuit(feeds)
    ids = (cf.conform_installed_der(feeds, circuits).select("source_utility", "der_id", "der_bk")
           .unionByName(cf.conform_planned_der(feeds, circuits).select("source_utility", "der_id", "der_bk")))
    return ids.distinct()


def technology_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept U1 installed DER, the map of its positive per-technology MW."""
    kept = cf.dedup_feed(_feeds(spark, data_dir).u1_installed_der, "u1_installed_der")
    return cf.conform_columns(kept, "u1_installed_der").select("der_id", "technology_mix")


def interconnection_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept U1 installed DER, its two charges added with missing ones as zero."""
    kept = cf.dedup_feed(_feeds(spark, data_dir).u1_installed_der, "u1_installed_der")
    return cf.conform_columns(kept, "u1_installed_der").select("der_id", "interconnection_cost")


def latest_rows_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and natural key, the latest delivered row."""
    return reports.latest_per_key_report(_feeds(spark, data_dir))


def u2_installed_common_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every U2 installed DER line in the common installed columns."""
    return cf.conform_columns(_feeds(spark, data_dir).u2_installed_der, "u2_installed_der")


def installed_lines_of_both_utilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every installed DER line of both utilities stacked by column name."""
    return cf.union_der(_feeds(spark, data_dir), "installed_der", dedup=False)


def crosswalk_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (utility, raw DER type) with its canonical type and line count."""
    return reports.crosswalk_report(_feeds(spark, data_dir))


# ---------------------------------------------------------------- conform

def conformed_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per utility and feeder."""
    return cf.conform_circuit(_feeds(spark, data_dir))


def conformed_installed_der(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, flagged row per installed DER."""
    return cf.conform_installed_der(_feeds(spark, data_dir))


def conformed_planned_der(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, flagged row per queued project."""
    return cf.conform_planned_der(_feeds(spark, data_dir))


def u1_feeder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """U1 segments rolled up to feeders."""
    circuits = cf.conform_circuit(_feeds(spark, data_dir))
    return circuits.where(F.col("source_utility") == "U1").select(
        "circuit_id", "voltage_kv", "max_hosting_capacity_mw", "min_hosting_capacity_mw",
        "hca_refresh_date", "map_color", "shape_length", "segment_count", "notes")


def circuit_link_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (utility, circuit id) pairs of the conformed circuits."""
    return cf.distinct_keys(cf.conform_circuit(_feeds(spark, data_dir)))


def der_link_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conformed DER with its circuit-link flag."""
    feeds = _feeds(spark, data_dir)
    circuits = cf.conform_circuit(feeds)
    cols = ["source_utility", "der_id", "circuit_id", "has_valid_circuit_link"]
    inst = cf.conform_installed_der(feeds, circuits).select(F.lit("installed").alias("entity"), *cols)
    plan = cf.conform_planned_der(feeds, circuits).select(F.lit("planned").alias("entity"), *cols)
    return inst.unionByName(plan)


def stored_table(spark: SparkSession, data_dir: str, environment: str = "dev", layer: str = "bronze",
                 name: str = "u2_circuits") -> DataFrame:
    """A stored raw table read by environment, layer and name."""
    lake = Lakehouse(spark, run_folder(spark, "tables"), environment)
    if layer == "bronze" and name in FEED_NAMES:
        lake.register(layer, name, table_path(data_dir, name))
    return lake.read(layer, name)


# ---------------------------------------------------------------- raw feed reports

def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feed_validation_report(_feeds(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_rows_report(_feeds(spark, data_dir))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_file_report(_feeds(spark, data_dir))


def distinct_der_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_der_approx(_feeds(spark, data_dir))


# ---------------------------------------------------------------- histories

def _stored_history(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """One entity's Type 2 history over the monthly loads, stored and read back."""
    lake = _lake(spark, f"{entity}-history")
    lake.bootstrap()
    feeds = _feeds(spark, data_dir)
    lake.rewrite("silver", entity, hist.replay_history(feeds, entity), sort_within=stages.LAYOUT[entity])
    return lake.read("silver", entity)


def circuit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 circuit history over the monthly loads, stored and read back."""
    return _stored_history(spark, data_dir, "circuit")


def installed_der_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 installed DER history over the monthly loads, stored and read back."""
    return _stored_history(spark, data_dir, "installed_der")


def planned_der_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 planned DER history over the monthly loads, stored and read back."""
    return _stored_history(spark, data_dir, "planned_der")


def _last_load(feeds: Feeds) -> tuple[DataFrame, DataFrame, object]:
    """Circuit history before the last monthly load, its incoming rows and load time."""
    calendar = hist.load_calendar(feeds)
    # One row per calendar month: small enough to bring to the Spark driver.
    times = [r["load_time"] for r in calendar.orderBy(hist.LOAD_NO).select("load_time").collect()]
    last = times[-1]
    before = (hist.replay_circuit_history(feeds.upto(times[-2])) if len(times) > 1
              else hist.empty_history(feeds.u1_circuits.sparkSession, ENTITIES["circuit"],
                                      cf.conform_circuit(feeds)))
    return before, cf.conform_circuit(feeds), last


def circuit_changes_in_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incoming circuit of the last load classed new, changed or unchanged."""
    before, incoming, _ = _last_load(_feeds(spark, data_dir))
    return hist.compare_load(before, incoming, ENTITIES["circuit"]).where("change <> 'absent'").select("circuit_bk", "change")


def circuit_versions_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circuit versions the last load ends."""
    before, incoming, t = _last_load(_feeds(spark, data_dir))
    spec = ENTITIES["circuit"]
    return hist.closed_versions(hist.compare_load(before, incoming, spec), spec, t).select(
        "circuit_bk", "effective_from", "effective_to")


def circuit_versions_opened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circuit versions the last load adds."""
    before, incoming, t = _last_load(_feeds(spark, data_dir))
    spec = ENTITIES["circuit"]
    return hist.opened_versions(hist.compare_load(before, incoming, spec), spec, t)


def planned_history_steps(spark: SparkSession, data_dir: str,
                          cutoff=datetime(2026, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Three loads of the planned DER history: rows before a cutoff, all rows, all rows again."""
    feeds = _feeds(spark, data_dir)
    early = feeds.map(lambda _, df: df.where(F.col("_ingested_at") < F.lit(cutoff)))
    spec = ENTITIES["planned_der"]
    lake = _lake(spark, "planned-steps")
    lake.bootstrap()
    last = stages.latest_ingest_time(feeds)
    steps = [(1, early, stages.latest_ingest_time(early)), (2, feeds, last), (3, feeds, last)]
    out, total = [], 0
    for step, view, t in steps:
        load = hist.compare_load(lake.read("silver", "planned_der"), cf.conform_planned_der(view), spec)
        lake.add_load("planned_der", hist.versions_after(load, spec, t), stages.LAYOUT["planned_der"])
        current, rows = lake.read("silver", "planned_der").agg(F.count_if("is_current"), F.count(F.lit(1))).first()
        out.append((step, rows - total, current, rows))
        total = rows
    return _rows(spark, out, "step int, versions_added bigint, current_rows bigint, total_rows bigint")


def silver_build(spark: SparkSession, data_dir: str, load_time=None) -> DataFrame:
    """One history load of all three entities from empty histories."""
    feeds = _feeds(spark, data_dir)
    t = load_time or stages.latest_ingest_time(feeds)
    report = stages.silver_build(_lake(spark, "silver"), feeds, t)
    return _rows(spark, report, "entity string, versions_added bigint, current_rows bigint")


def circuit_state_as_of(spark: SparkSession, data_dir: str, instant=DEFAULT_AS_OF) -> DataFrame:
    """Every circuit as it stood at an instant."""
    return hist.state_as_of(hist.replay_circuit_history(_feeds(spark, data_dir)), instant)


def current_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current circuit versions without history columns."""
    return hist.current_state(hist.replay_circuit_history(_feeds(spark, data_dir)))


def circuit_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circuits inserted, updated or deleted by the last monthly load."""
    feeds = _feeds(spark, data_dir)
    history = hist.replay_circuit_history(feeds)
    # One row per calendar month: small enough to bring to the Spark driver.
    times = [r["load_time"] for r in hist.load_calendar(feeds).orderBy(hist.LOAD_NO).select("load_time").collect()]
    before = hist.state_as_of(history, times[-2] if len(times) > 1 else None)
    return change_feed(before, hist.current_state(history), "circuit_bk")


def circuit_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current circuit, when its current version was loaded."""
    h = hist.replay_circuit_history(_feeds(spark, data_dir))
    return h.where("is_current").select("circuit_bk", F.col("effective_from").alias("data_loaded_at"))


def circuit_capacity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current circuit, whether its max hosting capacity is known."""
    return serving.capacity_flag(cf.conform_circuit(_feeds(spark, data_dir))).select(
        "circuit_bk", "max_hosting_capacity_mw", "has_capacity")


def capacity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.capacity_quantiles_approx(cf.conform_circuit(_feeds(spark, data_dir)))


def feeder_capacity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feeder_capacity_changes(hist.replay_circuit_history(_feeds(spark, data_dir)))


def queue_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.queue_status_transitions(hist.replay_planned_history(_feeds(spark, data_dir)))


# ---------------------------------------------------------------- serving

def _serving(spark: SparkSession, data_dir: str):
    feeds = _feeds(spark, data_dir)
    h = _histories(feeds)
    return feeds, h


def feeder_rows(spark: SparkSession, data_dir: str, pipeline_version: str | None = None) -> DataFrame:
    """The feeder serving rows: circuit history plus rollups of the conformed DER, which carry
    the same tracked values as the current DER versions (no DER backfill needed)."""
    feeds = _feeds(spark, data_dir)
    return serving.feeder_summary_of_current(
        hist.replay_circuit_history(feeds), cf.union_der(feeds, "installed_der", dedup=True),
        cf.union_der(feeds, "planned_der", dedup=True), pipeline_version)


def current_feeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every circuit as it now stands with its DER rollups, for questions that ask nothing of the
    past: the conformed circuits hold the same values as the current versions of their history."""
    feeds = _feeds(spark, data_dir)
    return serving.capacity_flag(serving.attach_rollups(
        cf.conform_circuit(feeds), cf.union_der(feeds, "installed_der", dedup=True), cf.union_der(feeds, "planned_der", dedup=True)))


def der_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DER serving rows."""
    _, h = _serving(spark, data_dir)
    return serving.der_by_feeder(h["installed_der"], h["planned_der"])


def current_der(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current DER of both kinds, tagged by status, in their tracked columns but for the type: the
    conformed rows hold the same values there as the current versions of the histories."""
    feeds = _feeds(spark, data_dir)
    installed, planned = (cf.union_der(feeds, f"{s}_der", dedup=True).withColumn("der_status", F.lit(s)) for s in ("installed", "planned"))
    return installed.unionByName(planned, allowMissingColumns=True)


def der_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.der_rollup(current_der(spark, data_dir))


def circuit_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installed and planned DER rollups on every current circuit."""
    return current_feeders(spark, data_dir).select("source_utility", "circuit_id", "installed_der_count", "installed_capacity_mw",
                      "planned_der_count", "planned_capacity_mw", "total_der_count")


def feeders_over_threshold(spark: SparkSession, data_dir: str, threshold_mw: float = DEFAULT_THRESHOLD_MW) -> DataFrame:
    """Serving query: feeders with max hosting capacity strictly above the threshold."""
    return serving.feeders_over_threshold(current_feeders(spark, data_dir), threshold_mw)


def der_for_feeder(spark: SparkSession, data_dir: str, circuit_id: str | None = None) -> DataFrame:
    """Serving query: the DER of one feeder id; by default the U1 feeder with the most rows.

    Only DER whose latest row names the feeder can be on it, so history is built for these alone.
    """
    feeds = _feeds(spark, data_dir)
    if circuit_id is None:
        # The answer to this top-1 question is one id.
        ids = feeds.u1_circuits.where(F.col("Circuits_Phase3_CIRCUIT").isNotNull()).groupBy("Circuits_Phase3_CIRCUIT").count()
        found = ids.orderBy(F.col("count").desc(), "Circuits_Phase3_CIRCUIT").take(1)
        circuit_id = found[0][0] if found else None
    calendar, own = hist.load_calendar(feeds), {}
    for name, df in feeds.items():
        spec = FEEDS[name]
        if name in DER_FEEDS:
            here = cf.dedup_feed(df, name).where(F.col(spec.mapping["circuit_id"]) == F.lit(circuit_id)).select(
                F.col(spec.id_column).alias("_id"))
            df = df.join(here, F.col(spec.id_column).eqNullSafe(F.col("_id")), "left_semi")
        own[name] = df
    some = Feeds(**own, der_type_map=feeds.der_type_map)
    return serving.der_for_feeder(serving.der_by_feeder(
        hist.replay_installed_history(some, calendar), hist.replay_planned_history(some, calendar)), circuit_id)


def top_feeders(spark: SparkSession, data_dir: str, threshold_mw: float = DEFAULT_THRESHOLD_MW, k: int = 5) -> DataFrame:
    return serving.top_feeders_by_capacity(current_feeders(spark, data_dir), threshold_mw, k)


def busiest_feeder(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.busiest_feeder(der_rows(spark, data_dir))


def busiest_feeder_der_sample(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return serving.feeder_der_sample(der_rows(spark, data_dir), k)


def freshest_feeders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return serving.freshest_feeders(feeder_rows(spark, data_dir), k)


def feeder_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.feeder_headroom(current_feeders(spark, data_dir))


def orphan_der(spark: SparkSession, data_dir: str) -> DataFrame:
    _, h = _serving(spark, data_dir)
    return reports.orphan_der_report(serving.der_by_feeder(h["installed_der"], h["planned_der"]), h["circuit"])


def cross_feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cross_feed_duplicate_projects(current_der(spark, data_dir))


def capacity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.capacity_by_type(der_rows(spark, data_dir))


def planned_queue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.planned_queue_by_month(hist.replay_planned_history(_feeds(spark, data_dir)))


def technology_mix_by_feeder(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.technology_mix_by_feeder(hist.replay_installed_history(_feeds(spark, data_dir)))


# ---------------------------------------------------------------- quality

def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality snapshot, replacing the monitoring table, read back."""
    lake = _lake(spark, "monitoring")
    _, h = _serving(spark, data_dir)
    lake.replace("monitoring", "data_quality", quality.data_quality(h))
    return lake.read("monitoring", "data_quality")


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = _feeds(spark, data_dir)
    current = {"circuit": cf.conform_circuit(feeds)} | {e: cf.union_der(feeds, e, dedup=True) for e in stages.ENTITY_ORDER[1:]}
    return quality.completeness(current)


def link_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    _, h = _serving(spark, data_dir)
    return quality.data_quality(h).select("entity", "source_utility", "valid_link_rows", "valid_link_pct")


def freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    _, h = _serving(spark, data_dir)
    return quality.data_quality(h).select("entity", "source_utility", "latest_loaded_at")


def sorted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    _, h = _serving(spark, data_dir)
    return quality.sorted_quality_report(quality.data_quality(h))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every table of every layer, stacked."""
    feeds, h = _serving(spark, data_dir)
    tables = [(n, "all", feeds.feed(n)) for n in FEED_NAMES] + [("der_type_map", "all", feeds.der_type_map)]
    for entity in stages.ENTITY_ORDER:
        name = f"{entity}_history"
        tables += [(name, "all", h[entity]), (name, "current", h[entity].where("is_current"))]
    tables += [("feeder_summary", "all", serving.feeder_summary(h["circuit"], h["installed_der"], h["planned_der"])),
               ("der_by_feeder", "all", serving.der_by_feeder(h["installed_der"], h["planned_der"]))]
    return quality.row_counts(tables)


# ---------------------------------------------------------------- stored tables

def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three current-state tables from stored histories."""
    lake, _ = _stored_histories(spark, _feeds(spark, data_dir), "gold")
    return _rows(spark, stages.gold_build(lake), "entity string, rows_written bigint")


def platinum_build(spark: SparkSession, data_dir: str, pipeline_version: str | None = None) -> DataFrame:
    """Refresh both serving tables from stored histories."""
    lake, _ = _stored_histories(spark, _feeds(spark, data_dir), "platinum")
    return _rows(spark, stages.platinum_build(lake, pipeline_version), "table_name string, rows_written bigint")


def _circuit_history_table(spark: SparkSession, data_dir: str, label: str) -> Lakehouse:
    """An environment with the circuit history as a declared table."""
    lake = _lake(spark, label)
    lake.bootstrap()
    lake.rewrite("silver", "circuit", hist.replay_circuit_history(_feeds(spark, data_dir)), sort_within=stages.LAYOUT["circuit"])
    return lake


def circuit_history_with_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored circuit history after adding a string column in place."""
    lake = _circuit_history_table(spark, data_dir, "add-columns")
    lake.add_columns("silver", "circuit", "feeder_name STRING")
    return lake.read("silver", "circuit")


def circuit_table_replaced_by_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored circuit history table replaced, rows and schema, by the current circuits."""
    lake = _circuit_history_table(spark, data_dir, "replace-schema")
    lake.replace("silver", "circuit", hist.current_state(lake.read("silver", "circuit")))
    return lake.read("silver", "circuit")


def feeder_table_overwritten_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared feeder table after two insert-overwrites by column name."""
    lake, h = _stored_histories(spark, _feeds(spark, data_dir), "keep-schema")
    rows = serving.feeder_summary(h["circuit"], h["installed_der"], h["planned_der"]).drop("pipeline_version")
    for _ in range(2):
        lake.insert_overwrite_by_name("platinum", "feeder", rows)
    return lake.read("platinum", "feeder")


def clustered_feeder_files(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Feeder rows written as files laid out by max capacity; one row per file."""
    _, h = _serving(spark, data_dir)
    rows = serving.feeder_summary(h["circuit"], h["installed_der"], h["planned_der"])
    path = run_folder(spark, "clustered") + "/feeder"
    write_clustered(rows, path, "max_hosting_capacity_mw", partitions)
    return file_ranges(spark, path, "max_hosting_capacity_mw")


# ---------------------------------------------------------------- delivered files

def _landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, "landing_lines")).select(
        "file_path", "line_no", "line", "arrived_at")


def _bound_lines(lines: DataFrame) -> DataFrame:
    return ld.bind_to_headers(lines.where("line_no > 1"), ld.file_headers(lines))


def landing_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names of each delivered file, raw and cleaned, with positions."""
    return ld.header_names(_landing_lines(spark, data_dir))


def landing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered data line as a map of cleaned header name to cell text."""
    bound = _bound_lines(_landing_lines(spark, data_dir))
    return bound.where(F.col("_guard").isNull()).select(
        "feed", F.col("file_path").alias("source_file"), "line_no", F.col("named").alias("cells"))


def landing_rescued_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered line, the cells that fit no known column of its feed."""
    bound = _bound_lines(_landing_lines(spark, data_dir))
    rescued = ld.rescued_cells(bound, ld.known_columns_of(F.col("feed")))
    return bound.where(F.col("_guard").isNull()).select(
        F.col("file_path").alias("source_file"), "line_no", rescued.alias("rescued")).where(F.size("rescued") > 0)


def landing_lineage(spark: SparkSession, data_dir: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Landing columns each delivered data line gets when loaded at one load time."""
    t = F.lit(load_time).cast("timestamp")
    return _landing_lines(spark, data_dir).where(F.col("line_no") > 1).select(
        F.col("file_path").alias("source_file"), "line_no", F.col("file_path").alias("_source_file"),
        t.alias("_ingested_at"), F.date_format(t, "yyyyMMddHHmmss").alias("_batch_id"))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: header differences from the feed's known columns and ragged lines."""
    lines = _landing_lines(spark, data_dir)
    headers = ld.file_headers(lines)
    known = ld.known_columns_of(F.col("feed"))
    names = F.col("names")
    in_header = F.filter(names, lambda x: F.array_contains(known, x))
    in_known = F.filter(known, lambda x: F.array_contains(names, x))
    per_file = headers.select(
        "file_path", "feed",
        F.exists("raw_names", lambda x: x.contains("\ufeff")).alias("has_bom"),
        F.size(F.filter("raw_names", lambda x: F.regexp_replace(x, r"^\s+|\s+$", "") != x)).cast("int").alias(
            "padded_names"),
        F.array_sort(F.array_except(names, known)).alias("unknown_columns"),
        F.array_sort(F.array_except(known, names)).alias("missing_columns"),
        (in_header != in_known).alias("reordered"),
        F.size(names).alias("_width"))
    data = lines.where(F.col("line_no") > 1).select("file_path", ld.cell_count("line").alias("n_cells"))
    widths = data.join(per_file.select("file_path", "_width"), "file_path").groupBy("file_path").agg(
        F.count_if(F.col("n_cells") > F.col("_width")).alias("surplus_lines"),
        F.count_if(F.col("n_cells") < F.col("_width")).alias("short_lines"))
    return per_file.join(widths, "file_path", "left").select(
        "feed", F.col("file_path").alias("source_file"), "has_bom", "padded_names", "unknown_columns",
        "missing_columns", "reordered",
        F.coalesce("surplus_lines", F.lit(0)).cast("bigint").alias("surplus_lines"),
        F.coalesce("short_lines", F.lit(0)).cast("bigint").alias("short_lines"))


# ---------------------------------------------------------------- streams over raw feeds

def streaming_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per feed and load batch, counted by a checkpointed streaming aggregation."""
    ensure_utc(spark)
    folder = run_folder(spark, "batch-counts")
    streams = {n: stream_ingest.feed_stream(spark, table_path(data_dir, n),
                                            spark.read.parquet(table_path(data_dir, n)).schema)
               for n in FEED_NAMES}
    stream_ingest.batch_counts_query(streams, f"{folder}/counts", f"{folder}/checkpoint").awaitTermination()
    return stream_ingest.read_batch_counts(spark, f"{folder}/counts").select("feed", "batch_id", "ingested_at", "rows")


def streaming_latest_per_key(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest U2 queue row per request id, kept by per-micro-batch upserts; the keyed table."""
    ensure_utc(spark)
    folder = run_folder(spark, "queue-upserts")
    path = table_path(data_dir, "u2_planned_der")
    base = spark.read.parquet(path)
    stream = stream_ingest.feed_stream(spark, path, base.schema, max_files_per_trigger)
    spec = FEEDS["u2_planned_der"]
    stream_ingest.latest_upserts_query(stream, spec.id_column, spec.columns, f"{folder}/upserts",
                                       f"{folder}/checkpoint").awaitTermination()
    upserts = spark.read.schema(base.schema).parquet(f"{folder}/upserts")
    return cf.dedup_feed(upserts, "u2_planned_der").select(*base.columns)


# ---------------------------------------------------------------- further history views

def der_state_as_of(spark: SparkSession, data_dir: str, instant=DEFAULT_AS_OF) -> DataFrame:
    """Every installed and planned DER as it stood at an instant, tagged by status."""
    feeds = _feeds(spark, data_dir)
    calendar = hist.load_calendar(feeds)
    cols = ["der_bk", "source_utility", "der_id", "circuit_id", "has_valid_circuit_link", "der_type",
            "nameplate_rating_mw", "source_file", "load_batch_id", "_ingested_at"]
    inst = hist.state_as_of(hist.replay_installed_history(feeds, calendar), instant).select(
        F.lit("installed").alias("der_status"), *cols)
    plan = hist.state_as_of(hist.replay_planned_history(feeds, calendar), instant).select(
        F.lit("planned").alias("der_status"), *cols)
    return inst.unionByName(plan)


def relinked_der(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current DER flagged unlinked although their circuit is now known, with the load that
    first knew the circuit: the flags a refresh of link flags would turn true."""
    feeds, h = _serving(spark, data_dir)
    rows = serving.der_by_feeder(h["installed_der"], h["planned_der"])
    known = h["circuit"].where("is_current").select("source_utility", "circuit_id")
    first_seen = (h["circuit"].groupBy("source_utility", "circuit_id")
                  .agg(F.min("effective_from").alias("circuit_known_since")))
    stale = rows.where(~F.col("has_valid_circuit_link")).join(known, ["source_utility", "circuit_id"], "left_semi")
    return stale.join(first_seen, ["source_utility", "circuit_id"], "left").select(
        "der_status", "source_utility", "der_id", "circuit_id", "nameplate_rating_mw", "circuit_known_since")


# ---------------------------------------------------------------- changes over time

def _histories_and_loads(feeds: Feeds) -> tuple[dict[str, DataFrame], list]:
    calendar = hist.load_calendar(feeds)
    times = [r["load_time"] for r in calendar.orderBy(hist.LOAD_NO).collect()]
    return {e: hist.replay_history(feeds, e, calendar) for e in stages.ENTITY_ORDER}, times


def feeder_capacity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feeder's hosting capacity and DER counts after every monthly load."""
    h, times = _histories_and_loads(_feeds(spark, data_dir))
    return trends.feeder_capacity_trend(trends.feeders_by_load(h["circuit"], h["installed_der"], h["planned_der"], times))


def feeder_saturation_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the planned queue would fill each feeder's hosting capacity."""
    feeds = _feeds(spark, data_dir)
    return trends.feeder_saturation_date(cf.conform_circuit(feeds), cf.union_der(feeds, "planned_der", dedup=True))


def queue_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long queued projects stayed in each status."""
    feeds = _feeds(spark, data_dir)
    return trends.queue_dwell_time(hist.replay_planned_history(feeds), stages.latest_ingest_time(feeds))


def late_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose newest content was overwritten by an older file loaded later."""
    return trends.late_overwrites(_feeds(spark, data_dir))


def serving_sync(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Bring an application's copies of both serving tables up to date after every monthly load; per
    load and table, the rows it was sent. A ``folder`` that has copies already is sent what it lacks."""
    h, times = _histories_and_loads(_feeds(spark, data_dir))
    by_load = trends.feeders_by_load(h["circuit"], h["installed_der"], h["planned_der"], times)
    folder = folder or run_folder(spark, "application-copy")
    parts = []
    for table, (changes, keys) in trends.serving_changes(by_load, h["installed_der"], h["planned_der"]).items():
        copy = SyncedCopy(spark, f"{folder}/{table}", keys)
        copy.send(changes, times)
        parts.append(copy.report(changes.schema).select("loaded_at", F.lit(table).alias("table_name"), "inserted", "updated", "copy_rows"))
    return parts[0].unionByName(parts[1])


def withdraw_delivery(spark: SparkSession, data_dir: str, feed: str = "u1_circuits", month: str = "2026-03") -> DataFrame:
    """The history versions that change when one month's delivery of a feed is taken back out."""
    feeds = _feeds(spark, data_dir)
    lake, _ = _stored_histories(spark, feeds, "withdraw")
    return withdraw.withdraw_delivery(lake, feeds, feed, month)
