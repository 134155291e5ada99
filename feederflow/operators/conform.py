"""Conform the raw feeds of both utilities into the common typed model.

Circuits: U1 delivers feeder segments, rolled up here to one row per feeder; U2 delivers
feeders. DER: each feed maps to the common columns, gets a canonical type through the
crosswalk and a flag saying whether its circuit is known. All steps are DataFrame plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederflow.functions import (
    business_key,
    normalize_date,
    normalize_number,
    null_as_zero_sum,
    partial_sum,
    rounded_sum,
    rounded_sum_of_parts,
    technology_mix,
)
from feederflow.model import (
    CIRCUIT_COLUMNS,
    COMMON_COLUMNS,
    DEFAULT_DER_TYPE,
    DER_FEEDS,
    FEEDS,
    INSTALLED_COLUMNS,
    LINEAGE,
    PLANNED_COLUMNS,
)
from feederflow.operators.dedup import latest_per_key
from feederflow.operators.joins import left_join_spreading_nulls
from feederflow.sources.feeds import Feeds



#: How text is read as each type of a common column; any other is kept as it is.
READERS = {"double": normalize_number, "date": normalize_date, "map<string,double>": technology_mix}


def conform_columns(rows: DataFrame, feed: str) -> DataFrame:
    """A feed's rows in the common columns of its entity, as the feed's mapping says.

    A column that the feed doesn't deliver is NULL; one read from several feed columns is their
    sum. Lineage follows, and any load columns that ``rows`` carries.
    """
    spec = FEEDS[feed]

    def value(name: str, kind: str) -> F.Column:
        source = spec.mapping.get(name)
        if source is None:
            return F.lit(None).cast(kind)
        if kind == "double" and isinstance(source, tuple):
            return null_as_zero_sum(*source)
        return READERS.get(kind, F.col)(source)

    first, *others = (value(n, k).alias(n) for n, k in COMMON_COLUMNS[spec.entity].items())
    lineage = [F.col(old).alias(new) for old, new in zip(("_source_file", "_batch_id", "_ingested_at"), LINEAGE)]
    return rows.select(first, F.lit(spec.utility).alias("source_utility"), *others, *lineage,
                       *(c for c in rows.columns if c.startswith("_load")))


def dedup_feed(df: DataFrame, feed: str, extra_group: Sequence[str] = ()) -> DataFrame:
    """The feed reduced to its latest row per natural key (and per extra group, if given)."""
    spec = FEEDS[feed]
    return latest_per_key(df, spec.keys, spec.columns, extra_group)


# ---------------------------------------------------------------- circuits

def segment_rollup(segments: DataFrame, extra_group: Sequence[str] = (), partial: bool = False) -> DataFrame:
    """One row per feeder (NULL ids form one) from deduplicated segments in common columns.

    Lengths add up, the least capacity is the smallest, and of anything else, lineage included,
    the feeder has the largest value, each on its own. Partial aggregation keeps a feeder holding
    a large share of all segments cheap: each task ships one row per feeder.

    With ``partial`` the lengths stay unrounded sums, and the rows can be rolled up further.
    """
    rolled = "segment_count" in segments.columns

    def combined(name: str, kind: str | None) -> F.Column:
        if name == "shape_length":
            return partial_sum(name) if partial else rounded_sum_of_parts(name, 3) if rolled else rounded_sum(name, 3)
        extreme = F.min(name) if name == "min_hosting_capacity_mw" else F.max(name)
        # -0.0 and 0.0 compare equal, so an extreme over both could be either; adding 0.0 makes
        # it 0.0 whatever the row order.
        return extreme + F.lit(0.0) if kind == "double" else extreme

    keys = ["circuit_id", "source_utility"]
    columns = COMMON_COLUMNS["circuit"] | dict.fromkeys(LINEAGE)
    return segments.groupBy(*keys, *extra_group).agg(
        (F.sum("segment_count") if rolled else F.count(F.lit(1))).cast("int").alias("segment_count"),
        *(combined(n, k).alias(n) for n, k in columns.items() if n not in keys))


def whole_feeders(rows: DataFrame, feed: str) -> DataFrame:
    """Rows of a feed that delivers feeders, not segments, in the columns of rolled-up ones."""
    return conform_columns(rows, feed).withColumn("segment_count", F.lit(1))


def with_circuit_key(df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return (df.withColumn("circuit_bk", business_key("source_utility", "circuit_id"))
            .select(*CIRCUIT_COLUMNS, *extra))


def conform_circuit(feeds: Feeds) -> DataFrame:
    """One typed row per utility and feeder from both circuit feeds."""
    u1 = segment_rollup(conform_columns(dedup_feed(feeds.u1_circuits, "u1_circuits"), "u1_circuits"))
    u2 = whole_feeders(dedup_feed(feeds.u2_circuits, "u2_circuits"), "u2_circuits")
    return with_circuit_key(u1.unionByName(u2))


def distinct_keys(circuits: DataFrame) -> DataFrame:
    """Distinct (source_utility, circuit_id) pairs that DER links are checked against."""
    return circuits.select("source_utility", "circuit_id").distinct()


# ---------------------------------------------------------------- DER

def crosswalk_lookup(df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Adds der_type: the crosswalk's canonical type for (utility, exact raw type), else OTHER.

    The crosswalk is a fixed, tiny table; the planner broadcasts it by its file size.
    """
    xw = crosswalk.select("source_utility", "der_type_source",
                          F.col("der_type_canonical").alias("_canonical")).dropDuplicates(
        ["source_utility", "der_type_source"])
    return (df.join(xw, ["source_utility", "der_type_source"], "left")
            .withColumn("der_type", F.coalesce("_canonical", F.lit(DEFAULT_DER_TYPE)))
            .drop("_canonical"))


def link_flag(df: DataFrame, circuit_keys: DataFrame) -> DataFrame:
    """Adds has_valid_circuit_link: (utility, circuit_id) exactly names a known circuit.

    ``circuit_keys`` must be distinct on (source_utility, circuit_id), so no row is added or
    lost; a NULL circuit id never matches.
    """
    keys = circuit_keys.select("source_utility", "circuit_id", F.lit(True).alias("_linked"))
    return (left_join_spreading_nulls(df, keys, ["source_utility", "circuit_id"])
            .withColumn("has_valid_circuit_link", F.coalesce("_linked", F.lit(False)))
            .drop("_linked"))


def enrich_der(mapped: DataFrame, crosswalk: DataFrame, circuit_keys: DataFrame,
               columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Canonical type, link flag and business key on mapped DER rows, in table column order."""
    out = link_flag(crosswalk_lookup(mapped, crosswalk), circuit_keys)
    return out.withColumn("der_bk", business_key("source_utility", "der_id")).select(*columns, *extra)


def union_der(feeds: Feeds, entity: str, dedup: bool) -> DataFrame:
    """Both utilities' rows of one kind of DER in common columns, the latest per key if ``dedup``."""
    rows = {n: feeds.feed(n) for n in DER_FEEDS if FEEDS[n].entity == entity}
    u1, u2 = (conform_columns(dedup_feed(df, n) if dedup else df, n) for n, df in rows.items())
    return u1.unionByName(u2)


def conform_installed_der(feeds: Feeds, circuits: DataFrame | None = None) -> DataFrame:
    """One typed row per (utility, DER id) of the installed feeds, typed and flagged."""
    circuits = conform_circuit(feeds) if circuits is None else circuits
    return enrich_der(union_der(feeds, "installed_der", dedup=True), feeds.der_type_map,
                      distinct_keys(circuits), INSTALLED_COLUMNS)


def conform_planned_der(feeds: Feeds, circuits: DataFrame | None = None) -> DataFrame:
    """One typed row per (utility, queue id) of the planned feeds, typed and flagged."""
    circuits = conform_circuit(feeds) if circuits is None else circuits
    return enrich_der(union_der(feeds, "planned_der", dedup=True), feeds.der_type_map,
                      distinct_keys(circuits), PLANNED_COLUMNS)
