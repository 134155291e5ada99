"""Type 2 history of the conformed entities.

Two ways to build it, with the same result:

* ``scd2_apply`` applies one load to a stored history: one comparison puts each key's current
  version beside its incoming row, and from that pair follow the versions the key has next. The
  history is written once per load, so no key is ever left without a current version.
* ``replay_*`` backfills the history of every monthly load in one plan. Loads are cumulative
  (load k sees every row ingested up to the end of its month), so a key's conformed value can
  only change in a month where the key has rows. The replay picks one winner per key and month,
  carries U1 segments forward over the loads in which they are current, rolls them up per
  feeder and load, and keeps the loads whose tracked values differ from the previous load.
  Every window here runs over at most one row per load for a key, so hot keys stay small; the
  load calendar has one row per calendar month, which bounds what is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feederflow.functions import fingerprint_of
from feederflow.model import DER_FEEDS, ENTITIES, FEED_NAMES, FEEDS, EntitySpec
from feederflow.operators import conform as cf
from feederflow.operators.joins import left_join_spreading_nulls
from feederflow.session import shuffle_width
from feederflow.sources.feeds import Feeds

LOAD_MONTH = "_load_month"
LOAD_NO = "_load_no"
LOAD_PART = "_load_part"
#: Parts into which the segments of each feeder are divided.
FEEDER_PARTS = 8


def load_month(ts: str | Column = "_ingested_at") -> Column:
    """Calendar month (UTC session time zone) holding a timestamp."""
    return F.date_trunc("month", F.col(ts) if isinstance(ts, str) else ts)


# ---------------------------------------------------------------- the load calendar

def load_calendar(feeds: Feeds) -> DataFrame:
    """One row per monthly load: month, load number (1..n), load time and number of loads.

    The load time is the latest ``_ingested_at`` of the month across the six feeds.
    """
    stamps = None
    for name in FEED_NAMES:
        part = feeds.feed(name).select(load_month().alias(LOAD_MONTH), "_ingested_at")
        stamps = part if stamps is None else stamps.unionByName(part)
    months = stamps.groupBy(LOAD_MONTH).agg(F.max("_ingested_at").alias("load_time"))
    # One row per calendar month, however large the feeds: it is computed once, brought to
    # the Spark driver and handed back as a small local table, so every join broadcasts it without
    # scanning the feeds again.
    rows = sorted(months.collect(), key=lambda r: r[LOAD_MONTH])
    spark = months.sparkSession
    schema = f"{LOAD_MONTH} timestamp, load_time timestamp, {LOAD_NO} int, n_loads int"
    return spark.createDataFrame(
        [(r[LOAD_MONTH], r["load_time"], i + 1, len(rows)) for i, r in enumerate(rows)], schema)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(LOAD_MONTH, load_month())


def _attach_load(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Load number, load time and load count for rows carrying their load month."""
    return df.join(F.broadcast(calendar), LOAD_MONTH, "inner")


def _monthly_winners(feeds: Feeds, feed: str, part: Column | None = None) -> DataFrame:
    """Per natural key and load month, the latest row delivered in that month.

    All rows of an id lie together, or those of each ``part`` of it, sorted by key and month. What
    follows a key over the loads then needs no further shuffle or sort. The number of partitions is
    given: merged by their compressed size, they would be too large to be sorted in memory.
    """
    rows, spec = feeds.feed(feed), FEEDS[feed]
    parts = [] if part is None else [LOAD_PART]
    if part is not None:
        rows = rows.withColumn(LOAD_PART, part)
    together = rows.repartition(shuffle_width(rows.sparkSession), spec.id_column, *parts)
    return cf.dedup_feed(_with_month(together), feed, extra_group=[*parts, LOAD_MONTH])


# ---------------------------------------------------------------- versions from load sequences

def opened_by_loads(rows: DataFrame, spec: EntitySpec, by_load: WindowSpec) -> DataFrame:
    """The rows that open a version, with its history columns, from one conformed row per key and load.

    A row opens a version when its tracked values differ from the key's previous load; each
    version ends where the key's next version begins. ``by_load`` has each key's rows in load order.
    """
    hashed = rows.withColumn("row_hash", fingerprint_of(rows, spec.tracked))
    opened = (hashed.withColumn("_prev_hash", F.lag("row_hash").over(by_load))
              .where(F.col("_prev_hash").isNull() | (F.col("_prev_hash") != F.col("row_hash"))))
    return (opened.withColumn("effective_from", F.col("load_time"))
            .withColumn("effective_to", F.lead("load_time").over(by_load))
            .withColumn("is_current", F.col("effective_to").isNull()))


# ---------------------------------------------------------------- per-load conformed rows

def segments_by_span(feeds: Feeds, calendar: DataFrame) -> DataFrame:
    """U1 segments rolled up with those of their feeder that are current over the same loads, from
    ``LOAD_NO`` to ``_load_last``.

    The winner of a load month stays the segment's current row until the segment's next delivery.
    Each feeder's segments lie together in ``FEEDER_PARTS`` parts, which also divides a very large
    feeder; there is one row per part and span.
    """
    section = FEEDS["u1_circuits"].keys[1]
    winners = _monthly_winners(feeds, "u1_circuits", F.pmod(F.xxhash64(section), F.lit(FEEDER_PARTS)))
    typed = _attach_load(cf.conform_columns(winners.withColumn("_load_section", F.col(section)), "u1_circuits"), calendar)
    seg_key = Window.partitionBy("circuit_id", "_load_section", LOAD_PART).orderBy(LOAD_MONTH)
    spans = typed.withColumn("_load_last", F.coalesce(F.lead(LOAD_NO).over(seg_key) - 1, "n_loads"))
    return cf.segment_rollup(spans, extra_group=[LOAD_PART, LOAD_NO, "_load_last"], partial=True)


def circuits_by_load(feeds: Feeds, calendar: DataFrame) -> DataFrame:
    """Conformed circuits as every load sees them: one row per circuit and load.

    U1 segments are rolled up before they are carried over the loads in which they are current, so
    that few rows are sent on, and copied only where they arrive. All loads of a feeder lie together.
    """
    carried = segments_by_span(feeds, calendar).repartition("circuit_id").withColumn(LOAD_NO, F.explode(F.sequence(LOAD_NO, "_load_last")))
    u1 = cf.segment_rollup(carried, extra_group=[LOAD_NO])
    u2 = _attach_load(cf.whole_feeders(_monthly_winners(feeds, "u2_circuits"), "u2_circuits"), calendar).select(*u1.columns)
    both = cf.with_circuit_key(u1.unionByName(u2), extra=[LOAD_NO])
    return both.join(F.broadcast(calendar.select(LOAD_NO, "load_time")), LOAD_NO)


def circuit_first_loads(feeds: Feeds) -> DataFrame:
    """Per (utility, circuit id): the first load month any of its rows arrived in."""
    u1 = feeds.u1_circuits.groupBy(F.col("Circuits_Phase3_CIRCUIT").alias("circuit_id")).agg(
        F.min(load_month()).alias("_first_month")).withColumn("source_utility", F.lit("U1"))
    u2 = feeds.u2_circuits.groupBy(F.col("Master_CDF").alias("circuit_id")).agg(
        F.min(load_month()).alias("_first_month")).withColumn("source_utility", F.lit("U2"))
    return u1.unionByName(u2)


def der_versions(feeds: Feeds, calendar: DataFrame, spec: EntitySpec) -> DataFrame:
    """Versions of one kind of DER over all loads, flagged against the circuits known when they began.

    No version depends on its flag, so only the versions are sent to the circuits, not every load's rows.
    """
    by_load = Window.partitionBy("der_id").orderBy(LOAD_MONTH)

    def versions(feed: str) -> DataFrame:
        rows = _attach_load(cf.conform_columns(_monthly_winners(feeds, feed), feed), calendar)
        return opened_by_loads(cf.crosswalk_lookup(rows, feeds.der_type_map), spec, by_load)

    u1, u2 = (versions(n) for n in DER_FEEDS if FEEDS[n].entity == spec.name)
    # As bytes, the hashes take half the room on their way.
    sent = u1.unionByName(u2).withColumn("row_hash", F.unhex("row_hash"))
    flagged = left_join_spreading_nulls(sent, circuit_first_loads(feeds), ["source_utility", "circuit_id"])
    return flagged.withColumns({
        "has_valid_circuit_link": F.coalesce(F.col("_first_month") <= F.col(LOAD_MONTH), F.lit(False)),
        "row_hash": F.lower(F.hex("row_hash")),
        "der_bk": cf.business_key("source_utility", "der_id")}).select(*spec.history_columns)


# ---------------------------------------------------------------- monthly replay

def replay_circuit_history(feeds: Feeds, calendar: DataFrame | None = None) -> DataFrame:
    """Circuit history after every monthly load, built in one plan."""
    calendar = load_calendar(feeds) if calendar is None else calendar
    spec = ENTITIES["circuit"]
    by_load = Window.partitionBy("circuit_id", "source_utility").orderBy(LOAD_NO)
    return opened_by_loads(circuits_by_load(feeds, calendar), spec, by_load).select(*spec.history_columns)


def replay_installed_history(feeds: Feeds, calendar: DataFrame | None = None) -> DataFrame:
    """Installed DER history after every monthly load, built in one plan."""
    calendar = load_calendar(feeds) if calendar is None else calendar
    return der_versions(feeds, calendar, ENTITIES["installed_der"])


def replay_planned_history(feeds: Feeds, calendar: DataFrame | None = None) -> DataFrame:
    """Planned DER history after every monthly load, built in one plan."""
    calendar = load_calendar(feeds) if calendar is None else calendar
    return der_versions(feeds, calendar, ENTITIES["planned_der"])


def replay_history(feeds: Feeds, entity: str, calendar: DataFrame | None = None) -> DataFrame:
    return {"circuit": replay_circuit_history, "installed_der": replay_installed_history,
            "planned_der": replay_planned_history}[entity](feeds, calendar)


# ---------------------------------------------------------------- one incremental load

def compare_load(history: DataFrame, incoming: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per key that is current or incoming: ``held``, its current version, ``brought``, the
    incoming row, and ``change``: new, changed, unchanged, or absent from the load."""
    rows = incoming.withColumn("row_hash", fingerprint_of(incoming, spec.tracked))
    held = history.where("is_current").select(spec.key, F.struct(*spec.history_columns).alias("held"))
    both = held.join(rows.select(spec.key, F.struct(*spec.columns, "row_hash").alias("brought")), spec.key, "full_outer")
    return both.withColumn("change", F.when(F.col("held").isNull(), "new").when(F.col("brought").isNull(), "absent")
                           .when(F.col("held.row_hash") == F.col("brought.row_hash"), "unchanged").otherwise("changed"))


def _version(source: str, spec: EntitySpec, **history_values: Column) -> Column:
    """A version with the values of ``source`` but for those given."""
    return F.struct(*(history_values.get(c, F.col(f"{source}.{c}")).alias(c) for c in spec.history_columns))


def _closed(spec: EntitySpec, load_time) -> Column:
    return _version("held", spec, effective_to=F.lit(load_time).cast("timestamp"), is_current=F.lit(False))


def _opened(spec: EntitySpec, load_time) -> Column:
    return _version("brought", spec, effective_from=F.lit(load_time).cast("timestamp"),
                    effective_to=F.lit(None).cast("timestamp"), is_current=F.lit(True))


def closed_versions(load: DataFrame, spec: EntitySpec, load_time) -> DataFrame:
    """The current versions that a compared load ends, as they are afterwards."""
    return load.where("change = 'changed'").select(_closed(spec, load_time).alias("v")).select("v.*")


def opened_versions(load: DataFrame, spec: EntitySpec, load_time) -> DataFrame:
    """The versions that a compared load begins."""
    return load.where("change in ('new', 'changed')").select(_opened(spec, load_time).alias("v")).select("v.*")


def versions_after(load: DataFrame, spec: EntitySpec, load_time) -> DataFrame:
    """What a compared load makes of the current versions: those it closes and those current afterwards.

    Each key's one or two versions come from its one compared row, so the load is worked out once.
    """
    change = F.col("change")
    held = F.when(change == "changed", _closed(spec, load_time)).otherwise(F.col("held"))
    both = F.array(held, F.when(change.isin("new", "changed"), _opened(spec, load_time)))
    return load.select(F.explode(F.filter(both, lambda v: v.isNotNull())).alias("v")).select("v.*")


def scd2_apply(history: DataFrame, incoming: DataFrame, spec: EntitySpec, load_time) -> tuple[DataFrame, DataFrame]:
    """The next history after one load, and the compared load."""
    load = compare_load(history, incoming, spec)
    past = history.where("not is_current").select(*spec.history_columns)
    return past.unionByName(versions_after(load, spec, load_time)), load


# ---------------------------------------------------------------- reading a history

def current_state(history: DataFrame) -> DataFrame:
    """Current versions without the four history columns."""
    return history.where("is_current").drop("effective_from", "effective_to", "is_current", "row_hash")


def state_as_of(history: DataFrame, instant) -> DataFrame:
    """Versions valid at an instant, without the history columns."""
    t = F.lit(instant).cast("timestamp")
    valid = (F.col("effective_from") <= t) & (F.col("effective_to").isNull() | (F.col("effective_to") > t))
    return history.where(valid).drop("effective_from", "effective_to", "is_current", "row_hash")


def empty_history(spark, spec: EntitySpec, like: DataFrame) -> DataFrame:
    """An empty history with the entity's columns, typed like a conformed frame."""
    base = like.limit(0).withColumn("effective_from", F.lit(None).cast("timestamp"))
    base = (base.withColumn("effective_to", F.lit(None).cast("timestamp"))
            .withColumn("is_current", F.lit(None).cast("boolean"))
            .withColumn("row_hash", F.lit(None).cast("string")))
    return base.select(*spec.history_columns)
