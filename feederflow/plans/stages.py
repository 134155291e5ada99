"""Pipeline stages: raw feeds → histories (silver) → current tables (gold) → serving (platinum),
with the quality snapshot (monitoring) built from the histories.

Every stage reads and writes tables of one ``Lakehouse`` environment and takes its load time
as an argument, so one refresh uses one load time everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederflow.model import ENTITIES
from feederflow.operators import conform as cf
from feederflow.operators import history as hist
from feederflow.operators import quality, serving
from feederflow.sinks.tables import Lakehouse
from feederflow.sources.feeds import Feeds

ENTITY_ORDER = ("circuit", "installed_der", "planned_der")
#: What each history's files are laid out by. The DER key comes second so that DER without a feeder, or
#: on one very large feeder, still spread over many files.
LAYOUT = {"circuit": ["circuit_bk"], "installed_der": ["circuit_id", "der_bk"], "planned_der": ["circuit_id", "der_bk"]}


def latest_ingest_time(feeds: Feeds):
    """The latest ``_ingested_at`` across the six feeds (one scalar)."""
    times = [feeds.feed(n).agg(F.max("_ingested_at").alias("t")) for n, _ in feeds.items()]
    out = times[0]
    for t in times[1:]:
        out = out.unionByName(t)
    return out.agg(F.max("t")).first()[0]


def write_histories(lake: Lakehouse, histories: dict[str, DataFrame]) -> None:
    """Store backfilled histories, circuits first."""
    lake.bootstrap()
    for entity in ENTITY_ORDER:
        lake.start_history(entity, histories[entity], LAYOUT[entity])


def read_histories(lake: Lakehouse) -> dict[str, DataFrame]:
    return {e: lake.read("silver", e) for e in ENTITY_ORDER}


def silver_build(lake: Lakehouse, feeds: Feeds, load_time) -> list[tuple[str, int, int]]:
    """One history load of all three entities at one load time, circuits first.

    The DER link flags are checked against the circuits as conformed in this same load.
    Returns (entity, versions added, current rows) per entity.
    """
    lake.bootstrap()
    circuits = cf.conform_circuit(feeds)
    incoming = {
        "circuit": circuits,
        "installed_der": cf.conform_installed_der(feeds, circuits),
        "planned_der": cf.conform_planned_der(feeds, circuits),
    }
    report = []
    for entity in ENTITY_ORDER:
        versions = hist.versions_after(hist.compare_load(lake.read("silver", entity), incoming[entity], ENTITIES[entity]),
                                       ENTITIES[entity], load_time)
        lake.add_load(entity, versions, LAYOUT[entity])
        now = lake.read("silver", entity).where("is_current")
        # What a load adds begins at its load time and is current.
        report.append((entity, *now.agg(F.count_if(F.col("effective_from") == F.lit(load_time)), F.count(F.lit(1))).first()))
    return report


def gold_build(lake: Lakehouse) -> list[tuple[str, int]]:
    """Replace each current-state table (rows and schema) from its history."""
    out = []
    for entity in ENTITY_ORDER:
        lake.replace("gold", entity, hist.current_state(lake.read("silver", entity)))
        out.append((entity, lake.read("gold", entity).count()))
    return out


def platinum_build(lake: Lakehouse, pipeline_version: str | None = None) -> list[tuple[str, int]]:
    """Refresh the two serving tables by column name, laid out by their filter columns."""
    lake.bootstrap()
    h = read_histories(lake)
    feeder = serving.feeder_summary(h["circuit"], h["installed_der"], h["planned_der"], pipeline_version)
    der = serving.der_by_feeder(h["installed_der"], h["planned_der"])
    lake.rewrite("platinum", "feeder", feeder, sort_within=["max_hosting_capacity_mw"])
    lake.rewrite("platinum", "der_by_feeder", der, sort_within=["circuit_id", "der_id"])
    return [("feeder", lake.read("platinum", "feeder").count()),
            ("der_by_feeder", lake.read("platinum", "der_by_feeder").count())]


def monitoring_build(lake: Lakehouse) -> int:
    """Replace the quality snapshot from current history rows."""
    lake.replace("monitoring", "data_quality", quality.data_quality(read_histories(lake)))
    return lake.read("monitoring", "data_quality").count()


def serve_feeders_over_threshold(lake: Lakehouse, threshold_mw: float = 8.0) -> DataFrame:
    """Serving query 1 over the stored feeder table: the threshold reaches the Parquet scan,
    and the table's capacity-ordered files let it skip files by their statistics."""
    return serving.feeders_over_threshold(lake.read("platinum", "feeder"), threshold_mw)


def serve_der_for_feeder(lake: Lakehouse, circuit_id: str) -> DataFrame:
    """Serving query 2 over the stored der_by_feeder table, laid out by circuit id."""
    return serving.der_for_feeder(lake.read("platinum", "der_by_feeder"), circuit_id)
