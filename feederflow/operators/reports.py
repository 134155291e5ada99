"""Operational reports over raw feeds, histories and serving rows.

Each report is one aggregation plan; reports over several feeds stack one plan per feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederflow.functions import normalize_date, normalize_number, rounded_sum
from feederflow.model import DER_FEEDS, FEED_NAMES, FEEDS
from feederflow.operators import conform as cf
from feederflow.operators.joins import left_join_spreading_nulls
from feederflow.sources.feeds import Feeds


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cells_map(columns) -> Column:
    """Map of column name to cell text over the given columns, NULL cells left out."""
    pairs: list[Column] = []
    for c in columns:
        pairs += [F.lit(c), F.col(c)]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


# ---------------------------------------------------------------- raw feed reports

def latest_per_key_report(feeds: Feeds) -> DataFrame:
    """Per feed and natural key, the kept row's lineage and non-NULL source cells."""
    parts = []
    for name in FEED_NAMES:
        spec = FEEDS[name]
        kept = cf.dedup_feed(feeds.feed(name), name)
        key2 = F.col(spec.keys[1]) if len(spec.keys) > 1 else F.lit(None).cast("string")
        parts.append(kept.select(
            F.lit(name).alias("feed"), F.col(spec.keys[0]).alias("key1"), key2.alias("key2"),
            "_source_file", "_ingested_at", cells_map(spec.columns).alias("cells")))
    return _stack(parts)


def _cells_of(feeds: Feeds, kind: str) -> DataFrame:
    parts = []
    for name in FEED_NAMES:
        cols = getattr(FEEDS[name], kind)
        if cols:
            parts.append(feeds.feed(name).select(F.explode(F.array(*cols)).alias("raw"))
                         .where(F.col("raw").isNotNull()).distinct())
    return _stack(parts).distinct()


def normalize_numbers_report(feeds: Feeds) -> DataFrame:
    """Every distinct number text of the numeric feed columns and the double it reads as."""
    return _cells_of(feeds, "numeric").select("raw", normalize_number("raw").alias("value"))


def normalize_dates_report(feeds: Feeds) -> DataFrame:
    """Every distinct date text of the date feed columns and the date it reads as."""
    return _cells_of(feeds, "dates").select("raw", normalize_date("raw").alias("value"))


def crosswalk_report(feeds: Feeds) -> DataFrame:
    """Distinct (utility, raw DER type) over the four DER feeds with canonical type and line count."""
    parts = []
    for name in DER_FEEDS:
        spec = FEEDS[name]
        raw_type = "ProjectType" if spec.utility == "U1" else "DER_TYPE"
        parts.append(feeds.feed(name).groupBy(F.col(raw_type).alias("der_type_source"))
                     .agg(F.count(F.lit(1)).alias("rows")).withColumn("source_utility", F.lit(spec.utility)))
    pairs = _stack(parts).groupBy("source_utility", "der_type_source").agg(F.sum("rows").cast("bigint").alias("rows"))
    return cf.crosswalk_lookup(pairs, feeds.der_type_map).select(
        "source_utility", "der_type_source", "der_type", "rows")


def feed_validation_report(feeds: Feeds) -> DataFrame:
    """Per feed column: rows, NULL cells, blank cells and cells unreadable as number or date."""
    parts = []
    for name in FEED_NAMES:
        spec = FEEDS[name]
        aggs = [F.count(F.lit(1)).alias("_total")]
        for i, c in enumerate(spec.columns):
            cell = F.col(c)
            aggs += [F.count_if(cell.isNull()).alias(f"_n{i}"),
                     F.count_if(cell.rlike(r"^\s*$")).alias(f"_b{i}")]
            if c in spec.numeric:
                aggs.append(F.count_if(cell.isNotNull() & normalize_number(cell).isNull()).alias(f"_x{i}"))
            elif c in spec.dates:
                aggs.append(F.count_if(cell.isNotNull() & normalize_date(cell).isNull()).alias(f"_x{i}"))
        one = feeds.feed(name).agg(*aggs)
        rows = F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_cells"),
            F.col(f"_b{i}").alias("blank_cells"),
            (F.col(f"_x{i}") if (c in spec.numeric or c in spec.dates) else F.lit(None).cast("bigint"))
            .alias("bad_cells")) for i, c in enumerate(spec.columns)])
        parts.append(one.select(F.lit(name).alias("feed"), F.col("_total").alias("total_rows"),
                                F.explode(rows).alias("r"))
                     .select("feed", "r.column_name", "total_rows", "r.null_cells", "r.blank_cells", "r.bad_cells"))
    return _stack(parts)


def _any_null(cols) -> Column:
    out = F.col(cols[0]).isNull()
    for c in cols[1:]:
        out = out | F.col(c).isNull()
    return out


def duplicate_rows_report(feeds: Feeds) -> DataFrame:
    """Per feed: copies, distinct and repeated keys, keys repeated in one file, tied latest keys.

    Exact copies collapse first (partial aggregation absorbs a row copied many times); per key,
    one pass over (key, file) and one over (key, load time) meet in a null-safe join on the key.
    """
    metrics = ["total_rows", "extra_copies", "distinct_keys", "repeated_keys", "keys_twice_in_a_file",
               "tied_latest_keys", "null_keys"]
    parts = []
    for name in FEED_NAMES:
        df = feeds.feed(name)
        keys = list(FEEDS[name].keys)
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        by_file = (distinct_rows.groupBy(*keys, "_source_file").agg(F.count(F.lit(1)).alias("_n"))
                   .groupBy(*keys).agg(F.sum("_n").alias("_rows"), F.max("_n").alias("_max_in_file")))
        by_time = (distinct_rows.groupBy(*keys, "_ingested_at").agg(F.count(F.lit(1)).alias("_n"))
                   .groupBy(*[F.col(k).alias(f"_t{i}") for i, k in enumerate(keys)])
                   .agg(F.max(F.struct("_ingested_at", "_n")).alias("_latest")))
        on = [F.col(k).eqNullSafe(F.col(f"_t{i}")) for i, k in enumerate(keys)]
        per_key = by_file.join(by_time, on, "inner").agg(
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("_rows") >= 2).alias("repeated_keys"),
            F.count_if(F.col("_max_in_file") >= 2).alias("keys_twice_in_a_file"),
            F.count_if(F.col("_latest._n") >= 2).alias("tied_latest_keys"))
        per_row = distinct_rows.agg(
            F.sum("_copies").alias("total_rows"),
            (F.sum("_copies") - F.count(F.lit(1))).alias("extra_copies"),
            F.coalesce(F.sum(F.when(_any_null(keys), F.col("_copies"))), F.lit(0)).alias("null_keys"))
        for one in (per_key, per_row):
            cols = [c for c in one.columns]
            parts.append(one.select(F.lit(name).alias("feed"), F.explode(F.array(*[
                F.struct(F.lit(c).alias("m"), F.col(c).cast("bigint").alias("v")) for c in cols])).alias("x"))
                .select("feed", "x.m", "x.v"))
    stacked = _stack(parts)
    return stacked.groupBy("feed").agg(
        *[F.max(F.when(F.col("m") == m, F.col("v"))).cast("bigint").alias(m) for m in metrics])


def late_file_report(feeds: Feeds) -> DataFrame:
    """Per delivered file: folder month, first load time, rows, and whether it loaded late."""
    parts = [feeds.feed(n).groupBy("_source_file").agg(
        F.min("_ingested_at").alias("ingested_at"), F.count(F.lit(1)).alias("rows")).withColumn("feed", F.lit(n))
        for n in FEED_NAMES]
    files = _stack(parts)
    month = F.regexp_extract("_source_file", r"/([0-9]{4}-[0-9]{2})/", 1)
    return files.select(
        "feed", F.col("_source_file").alias("source_file"),
        F.when(month != "", month).alias("folder_month"), "ingested_at", "rows",
        (F.date_format("ingested_at", "yyyy-MM") > F.when(month != "", month)).alias("late"))


def distinct_der_approx(feeds: Feeds, rsd: float = 0.005) -> DataFrame:
    """Per DER feed, an estimate (HyperLogLog++) of its distinct non-NULL natural ids.

    One grouped sketch over the stacked ids: constant memory per feed, and one aggregate to
    plan and compile however many feeds there are. At this precision the estimate stays well
    inside 1% even for a few thousand ids, where coarser sketches drift past 1.5%.
    """
    ids = _stack([feeds.feed(n).select(F.lit(n).alias("feed"), F.col(FEEDS[n].id_column).alias("id"))
                  for n in DER_FEEDS])
    return ids.groupBy("feed").agg(F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids_est"))


# ---------------------------------------------------------------- history reports

def capacity_quantiles_approx(circuits: DataFrame, quantiles=(0.5, 0.9, 0.99),
                              accuracy: int = 100000) -> DataFrame:
    """Approximate quantiles of known max hosting capacity per utility over current feeders."""
    qs = [float(q) for q in quantiles]
    cur = circuits.where(F.col("max_hosting_capacity_mw").isNotNull())
    est = cur.groupBy("source_utility").agg(
        F.percentile_approx("max_hosting_capacity_mw", qs, accuracy).alias("_values"))
    return est.select("source_utility", F.explode(F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("value"))).alias("z")).select(
        "source_utility", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def feeder_capacity_changes(circuit_history: DataFrame) -> DataFrame:
    """Each change of a feeder's max hosting capacity between consecutive versions."""
    w = Window.partitionBy("circuit_bk").orderBy("effective_from")
    v = circuit_history.select("circuit_bk", "effective_from", "max_hosting_capacity_mw").withColumns({
        "old_max_mw": F.lag("max_hosting_capacity_mw").over(w),
        "_has_prev": F.lag("effective_from").over(w).isNotNull()})
    changed = v.where(F.col("_has_prev") & ~F.col("old_max_mw").eqNullSafe(F.col("max_hosting_capacity_mw")))
    return changed.select(
        "circuit_bk", F.col("effective_from").alias("changed_at"), "old_max_mw",
        F.col("max_hosting_capacity_mw").alias("new_max_mw"),
        (F.col("max_hosting_capacity_mw") - F.col("old_max_mw")).alias("delta_mw"))


def queue_status_transitions(planned_history: DataFrame) -> DataFrame:
    """Counts of status moves between consecutive versions of queued projects."""
    w = Window.partitionBy("der_bk").orderBy("effective_from")
    v = planned_history.select("der_bk", "source_utility", "effective_from", "project_status").withColumns({
        "from_status": F.lag("project_status").over(w),
        "_has_prev": F.lag("effective_from").over(w).isNotNull()})
    moved = v.where(F.col("_has_prev") & ~F.col("from_status").eqNullSafe(F.col("project_status")))
    return moved.groupBy("source_utility", "from_status", F.col("project_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"))


def planned_queue_by_month(planned_history: DataFrame) -> DataFrame:
    """Current queued projects and MW per utility and planned in-service month."""
    cur = planned_history.where("is_current")
    return cur.groupBy("source_utility", F.date_format("planned_in_service_date", "yyyy-MM").alias(
        "in_service_month")).agg(F.count(F.lit(1)).alias("projects"),
                                 rounded_sum("nameplate_rating_mw", 3).alias("capacity_mw"))


def technology_mix_by_feeder(installed_history: DataFrame) -> DataFrame:
    """Installed MW per technology on each U1 feeder, from current technology mixes."""
    cur = installed_history.where("is_current").where(F.col("source_utility") == "U1")
    entries = cur.select("circuit_id", F.explode("technology_mix").alias("technology", "mw"))
    return entries.groupBy("circuit_id", "technology").agg(
        F.count(F.lit(1)).alias("der_count"), F.sum("mw").alias("mw"))


# ---------------------------------------------------------------- serving-row reports

def orphan_der_report(der_rows: DataFrame, circuit_history: DataFrame) -> DataFrame:
    """Unlinked current DER per status, utility and reason: no link, unknown or stale flag."""
    known = (circuit_history.where("is_current").select("source_utility", "circuit_id").distinct()
             .withColumn("_known", F.lit(True)))
    orphans = left_join_spreading_nulls(der_rows.where(~F.col("has_valid_circuit_link")), known,
                                        ["source_utility", "circuit_id"])
    reason = (F.when(F.col("circuit_id").isNull(), F.lit("no_link"))
              .when(F.col("_known"), F.lit("stale_flag")).otherwise(F.lit("unknown_circuit")))
    return orphans.groupBy("der_status", "source_utility", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("der_count"), rounded_sum("nameplate_rating_mw", 3).alias("capacity_mw"))


def cross_feed_duplicate_projects(der_rows: DataFrame) -> DataFrame:
    """Projects a utility lists both as installed and as planned (exact id match)."""
    ids = der_rows.where(F.col("der_id").isNotNull())
    inst = ids.where(F.col("der_status") == "installed").select(
        "source_utility", "der_id", F.col("circuit_id").alias("installed_circuit_id"),
        F.col("nameplate_rating_mw").alias("installed_mw"))
    plan = ids.where(F.col("der_status") == "planned").select(
        "source_utility", "der_id", F.col("circuit_id").alias("planned_circuit_id"),
        F.col("nameplate_rating_mw").alias("planned_mw"), "project_status")
    return inst.join(plan, ["source_utility", "der_id"], "inner").select(
        "source_utility", "der_id", "installed_circuit_id", "planned_circuit_id", "installed_mw",
        "planned_mw", "project_status")


def capacity_by_type(der_rows: DataFrame) -> DataFrame:
    """DER count and MW per status, utility and canonical type, also for linked DER only."""
    linked_mw = F.when(F.col("has_valid_circuit_link"), F.col("nameplate_rating_mw"))
    return der_rows.groupBy("der_status", "source_utility", "der_type").agg(
        F.count(F.lit(1)).alias("der_count"), rounded_sum("nameplate_rating_mw", 3).alias("capacity_mw"),
        rounded_sum(linked_mw, 3).alias("linked_capacity_mw"))
