"""Serving rows and the queries they answer.

``feeder_summary`` and ``der_by_feeder`` are the two serving tables; DER are rolled up per
(utility, circuit) before they are joined to circuits, so installed and planned rows never
multiply each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feederflow.functions import rounded_sum
from feederflow.model import DER_BY_FEEDER_COLUMNS, FEEDER_COLUMNS

CIRCUIT_KEY = ["source_utility", "circuit_id"]


def capacity_flag(circuits: DataFrame) -> DataFrame:
    """Adds has_capacity: the maximum hosting capacity is known (0 counts as known)."""
    return circuits.withColumn("has_capacity", F.col("max_hosting_capacity_mw").isNotNull())


def attach_rollups(circuits: DataFrame, installed: DataFrame, planned: DataFrame) -> DataFrame:
    """Every circuit with the number and MW (half-up, 3 places) of its installed and planned DER.

    Both kinds are stacked and summed up in one aggregate. A circuit without DER of a kind has count 0
    and capacity NULL; so has one without an id.
    """
    sides = {"installed": installed, "planned": planned}
    stacked = reduce(DataFrame.unionByName, (
        df.select(*CIRCUIT_KEY, F.lit(s).alias("side"), "nameplate_rating_mw") for s, df in sides.items()))
    of = {s: F.col("side") == s for s in sides}
    sums = stacked.groupBy(*CIRCUIT_KEY).agg(
        F.count(F.lit(1)).alias("total_der_count"), *(F.count_if(of[s]).alias(f"{s}_der_count") for s in sides),
        *(rounded_sum(F.when(of[s], F.col("nameplate_rating_mw")), 3).alias(f"{s}_capacity_mw") for s in sides))
    return circuits.join(sums, CIRCUIT_KEY, "left").fillna(0, ["total_der_count", *(f"{s}_der_count" for s in sides)])


def feeder_summary(circuit_history: DataFrame, installed_history: DataFrame,
                   planned_history: DataFrame, pipeline_version: str | None = None) -> DataFrame:
    """One serving row per current circuit: capacity flag, DER rollups and freshness.

    Freshness is the current version's effective_from: the load that last changed it.
    """
    return feeder_summary_of_current(circuit_history, installed_history.where("is_current"),
                                     planned_history.where("is_current"), pipeline_version)


def feeder_summary_of_current(circuit_history: DataFrame, installed: DataFrame, planned: DataFrame,
                              pipeline_version: str | None = None) -> DataFrame:
    """``feeder_summary`` from the circuit history and the current DER rows.

    The rollups read only tracked DER columns (utility, circuit id, nameplate), and a current
    version carries the latest conformed values of its tracked columns, so the conformed DER
    themselves may stand in for the current DER history rows.
    """
    circuits = (circuit_history.where("is_current")
                .withColumn("data_loaded_at", F.col("effective_from")))
    out = capacity_flag(attach_rollups(circuits, installed, planned))
    return out.withColumn("pipeline_version", F.lit(pipeline_version).cast("string")).select(*FEEDER_COLUMNS)


def der_by_feeder(installed_history: DataFrame, planned_history: DataFrame) -> DataFrame:
    """Every current installed and planned DER, orphans included, tagged by status."""
    installed, planned = (history.where("is_current").withColumn("der_status", F.lit(status))
                          for history, status in ((installed_history, "installed"), (planned_history, "planned")))
    return installed.unionByName(planned, allowMissingColumns=True).select(*DER_BY_FEEDER_COLUMNS)


def der_rollup(der_rows: DataFrame) -> DataFrame:
    """DER count and nameplate sum per status, utility and circuit (NULL circuit one group)."""
    return der_rows.groupBy("der_status", *CIRCUIT_KEY).agg(
        F.count(F.lit(1)).alias("der_count"), rounded_sum("nameplate_rating_mw", 3).alias("capacity_mw"))


def feeders_over_threshold(feeder: DataFrame, threshold_mw: float = 8.0) -> DataFrame:
    """Serving query: feeders with maximum hosting capacity strictly above the threshold."""
    return feeder.where(F.col("max_hosting_capacity_mw") > F.lit(float(threshold_mw))).select(
        "circuit_id", "source_utility", "max_hosting_capacity_mw", "has_capacity",
        "installed_der_count", "planned_der_count", "total_der_count")


def der_for_feeder(der_rows: DataFrame, circuit_id) -> DataFrame:
    """Serving query: every DER row recorded against one feeder id, from either utility."""
    return der_rows.where(F.col("circuit_id") == F.lit(circuit_id))


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    # A total order, so the top k are the same on every run; Spark plans it as a top-k
    # without a full sort.
    return df.orderBy(*order).limit(k).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_feeders_by_capacity(feeder: DataFrame, threshold_mw: float = 8.0, k: int = 5) -> DataFrame:
    """The k highest-capacity feeders above the threshold, ties by utility then id."""
    order = [F.col("max_hosting_capacity_mw").desc(), F.col("source_utility").asc(), F.col("circuit_id").asc()]
    over = feeder.where(F.col("max_hosting_capacity_mw") > F.lit(float(threshold_mw)))
    return _ranked(over, order, k).select(
        "rank", "circuit_id", "source_utility", "max_hosting_capacity_mw", "installed_der_count",
        "planned_der_count")


def freshest_feeders(feeder: DataFrame, k: int = 5) -> DataFrame:
    """The k most recently loaded feeders, NULL load times last, ties by utility then id."""
    order = [F.col("data_loaded_at").desc_nulls_last(), F.col("source_utility").asc_nulls_last(),
             F.col("circuit_id").asc_nulls_last()]
    return _ranked(feeder, order, k).select(
        "rank", "circuit_id", "source_utility", "max_hosting_capacity_mw", "has_capacity",
        "hca_refresh_date", "data_loaded_at")


def busiest_feeder(der_rows: DataFrame) -> DataFrame:
    """The circuit id with the most validly linked DER, utilities pooled, ties to the smaller id.

    No linked DER gives an empty result.
    """
    counts = (der_rows.where("has_valid_circuit_link").groupBy("circuit_id")
              .agg(F.count(F.lit(1)).alias("linked_der_count")))
    return counts.orderBy(F.col("linked_der_count").desc(), F.col("circuit_id").asc_nulls_last()).limit(1)


def feeder_der_sample(der_rows: DataFrame, k: int = 10) -> DataFrame:
    """Up to k DER of the busiest feeder, ordered by status, utility and id."""
    busiest = busiest_feeder(der_rows).select("circuit_id")
    rows = der_rows.join(busiest, "circuit_id", "left_semi")
    return rows.orderBy("der_status", "source_utility", F.col("der_id").asc_nulls_first()).limit(k).select(
        "der_id", "source_utility", "der_status", "der_type", "nameplate_rating_mw")


def feeder_headroom(feeder: DataFrame) -> DataFrame:
    """Known capacity minus planned capacity per feeder; below zero is overcommitted."""
    headroom = F.col("max_hosting_capacity_mw") - F.coalesce(F.col("planned_capacity_mw"), F.lit(0.0))
    return feeder.where("has_capacity").select(
        "circuit_id", "source_utility", "max_hosting_capacity_mw", "planned_capacity_mw",
        headroom.alias("headroom_mw"), (headroom < 0).alias("overcommitted"))
