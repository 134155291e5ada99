"""Stored tables: one database per environment and layer, Parquet files under a shared root.

A history is rewritten per load, and the new rows may be computed from the current ones, so
every rewrite goes to a fresh folder and the table is pointed at it only after the write
succeeded. Readers see either the old or the new version, never a half-written one.

A history that loads are applied to is kept by load: each writes the versions it closed, for good, and
all current ones. The history is a view of the closed versions of all loads and the current ones of the
last, so what a load writes does not grow with the past.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("bronze", "silver", "gold", "platinum", "monitoring")

# Declared schemas of the tables the pipeline keeps across runs.
DECLARED = {
    ("silver", "circuit"): (
        "circuit_bk STRING, source_utility STRING, circuit_id STRING, voltage_kv DOUBLE, "
        "max_hosting_capacity_mw DOUBLE, min_hosting_capacity_mw DOUBLE, hca_refresh_date DATE, "
        "map_color STRING, dg_connected_since_refresh DOUBLE, shape_length DOUBLE, segment_count INT, "
        "notes STRING, source_file STRING, load_batch_id STRING, _ingested_at TIMESTAMP, "
        "effective_from TIMESTAMP, effective_to TIMESTAMP, is_current BOOLEAN, row_hash STRING"),
    ("silver", "installed_der"): (
        "der_bk STRING, source_utility STRING, der_id STRING, circuit_id STRING, "
        "has_valid_circuit_link BOOLEAN, der_type STRING, der_type_source STRING, "
        "nameplate_rating_mw DOUBLE, technology_mix MAP<STRING, DOUBLE>, service_address STRING, "
        "interconnection_cost DOUBLE, source_file STRING, load_batch_id STRING, _ingested_at TIMESTAMP, "
        "effective_from TIMESTAMP, effective_to TIMESTAMP, is_current BOOLEAN, row_hash STRING"),
    ("silver", "planned_der"): (
        "der_bk STRING, source_utility STRING, der_id STRING, circuit_id STRING, "
        "has_valid_circuit_link BOOLEAN, der_type STRING, der_type_source STRING, "
        "nameplate_rating_mw DOUBLE, inverter_nameplate_mw DOUBLE, planned_in_service_date DATE, "
        "completion_date DATE, project_status STRING, status_rationale STRING, queue_position STRING, "
        "total_mw_for_substation DOUBLE, source_file STRING, load_batch_id STRING, _ingested_at TIMESTAMP, "
        "effective_from TIMESTAMP, effective_to TIMESTAMP, is_current BOOLEAN, row_hash STRING"),
    ("platinum", "feeder"): (
        "circuit_id STRING, source_utility STRING, voltage_kv DOUBLE, max_hosting_capacity_mw DOUBLE, "
        "min_hosting_capacity_mw DOUBLE, has_capacity BOOLEAN, hca_refresh_date DATE, map_color STRING, "
        "shape_length DOUBLE, segment_count INT, installed_der_count BIGINT, installed_capacity_mw DOUBLE, "
        "planned_der_count BIGINT, planned_capacity_mw DOUBLE, total_der_count BIGINT, "
        "data_loaded_at TIMESTAMP, pipeline_version STRING"),
    ("platinum", "der_by_feeder"): (
        "circuit_id STRING, source_utility STRING, der_id STRING, der_status STRING, der_type STRING, "
        "nameplate_rating_mw DOUBLE, has_valid_circuit_link BOOLEAN, service_address STRING, "
        "planned_in_service_date DATE, project_status STRING"),
}


class Lakehouse:
    """Tables of one environment, e.g. ``dev``: database ``dev_silver`` holds its silver tables."""

    def __init__(self, spark: SparkSession, root: str, env: str = "dev"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.env = env

    # -------------------------------------------------------------- names and locations
    def database(self, layer: str) -> str:
        return f"{self.env}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def _new_location(self, layer: str, table: str) -> str:
        return f"{self.root}/{self.env}/{layer}/{table}/v-{uuid.uuid4().hex[:12]}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")

    def create_layers(self) -> None:
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}`")

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def location(self, layer: str, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").where(
            F.col("col_name") == "Location").select("data_type").take(1)
        return rows[0][0]

    # -------------------------------------------------------------- definitions
    def register(self, layer: str, table: str, path: str) -> None:
        """Expose existing Parquet files as an external table; the files are not copied."""
        self.create_layers()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")
        self.spark.sql(f"CREATE TABLE {self.name(layer, table)} USING parquet LOCATION '{path}'")

    def bootstrap(self) -> None:
        """Create the history and serving tables with their declared schemas; a repeat changes nothing."""
        self.create_layers()
        for (layer, table), ddl in DECLARED.items():
            if not self.exists(layer, table):
                self.spark.sql(f"CREATE TABLE {self.name(layer, table)} ({ddl}) USING parquet "
                               f"LOCATION '{self._new_location(layer, table)}'")

    def add_columns(self, layer: str, table: str, columns: str) -> None:
        """Add columns (DDL text, e.g. ``feeder_name STRING``) in place; old rows read NULL."""
        self.spark.sql(f"ALTER TABLE {self.name(layer, table)} ADD COLUMNS ({columns})")

    # -------------------------------------------------------------- histories kept by load
    def start_history(self, table: str, history: DataFrame, layout: Sequence[str]) -> None:
        """Store a whole history anew."""
        self._write_load(table, self._new_location("silver", table), 0, history, layout)

    def add_load(self, table: str, versions: DataFrame, layout: Sequence[str]) -> None:
        """Store what a load made of the current versions: those it closed and those current now.

        The view moves on to the load only when all is written, so one that was stopped leaves the
        history as it was, and is written over by the next.
        """
        found = re.search(r"parquet\.`([^`]+)` WHERE load <= (\d+)", self._view_text(table))
        if found:
            self._write_load(table, found[1], int(found[2]) + 1, versions, layout)
        else:
            self.start_history(table, self.read("silver", table).where("not is_current").unionByName(versions), layout)

    def _view_text(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name('silver', table)}").where("col_name = 'View Text'").collect()
        return rows[0]["data_type"] if rows else ""

    def _write_load(self, table: str, folder: str, load: int, versions: DataFrame, layout: Sequence[str]) -> None:
        schema = StructType.fromDDL(DECLARED["silver", table])
        state = F.when(F.col("is_current"), "current").otherwise("closed")
        # As bytes, the hashes take half the room on their way.
        sent = align_by_name(versions, schema).withColumns({"state": state, "row_hash": F.unhex("row_hash")}).repartitionByRange(*layout)
        (sent.withColumn("row_hash", F.lower(F.hex("row_hash"))).sortWithinPartitions("state", *layout)
         .write.mode("overwrite").partitionBy("state").parquet(f"{folder}/load={load}"))
        self.create_layers()
        try:
            self.spark.read.parquet(f"{folder}/load={load}")
        except AnalysisException as e:
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            if load == 0 and self.exists("silver", table) and self._view_text(table):
                self.spark.sql(f"DROP VIEW {self.name('silver', table)}")
                self.bootstrap()
            return  # no version at all: the declared table is empty
        if self.exists("silver", table) and not self._view_text(table):
            self.spark.sql(f"DROP TABLE {self.name('silver', table)}")
        columns = ", ".join(f"`{c}`" for c in schema.fieldNames())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name('silver', table)} AS SELECT {columns} FROM parquet.`{folder}` "
                       f"WHERE load <= {load} AND (state = 'closed' OR load = {load})")

    # -------------------------------------------------------------- writes
    def replace(self, layer: str, table: str, df: DataFrame) -> None:
        """Replace a table's rows and schema with ``df`` (which may read the table itself)."""
        self.create_layers()
        path = self._new_location(layer, table)
        df.write.mode("errorifexists").parquet(path)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")
        self.spark.sql(f"CREATE TABLE {self.name(layer, table)} USING parquet LOCATION '{path}'")

    def rewrite(self, layer: str, table: str, df: DataFrame, sort_within: Sequence[str] = ()) -> None:
        """Replace the rows of a declared table, keeping its schema; columns match by name."""
        target = self.read(layer, table).schema
        aligned = align_by_name(df, target)
        if sort_within:
            aligned = aligned.repartitionByRange(*sort_within).sortWithinPartitions(*sort_within)
        path = self._new_location(layer, table)
        aligned.write.mode("errorifexists").parquet(path)
        self.spark.sql(f"ALTER TABLE {self.name(layer, table)} SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.name(layer, table))

    def insert_overwrite_by_name(self, layer: str, table: str, df: DataFrame) -> None:
        """INSERT OVERWRITE with columns matched by name; absent declared columns get NULL."""
        target = self.read(layer, table).schema
        align_by_name(df, target).write.insertInto(self.name(layer, table), overwrite=True)
        self.spark.catalog.refreshTable(self.name(layer, table))


def align_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with exactly the schema's columns in its order; missing columns typed NULL."""
    present = set(df.columns)
    unknown = present - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"columns not in the declared table: {sorted(unknown)}")
    return df.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def write_clustered(df: DataFrame, path: str, column: str, partitions: int | None = None) -> None:
    """Write files laid out by ``column``: disjoint value ranges, sorted inside each file.

    NULL values go to files of their own, so a range filter skips them by statistics.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = df.where(F.col(column).isNotNull()).repartitionByRange(n, column).sortWithinPartitions(column)
    unknown = df.where(F.col(column).isNull()).repartition(max(1, n // 8))
    known.unionByName(unknown).write.mode("errorifexists").parquet(path)


def file_ranges(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Per data file: its row count and the smallest and largest non-NULL value of ``column``."""
    return (spark.read.parquet(path).select(F.col("_metadata.file_name").alias("file_name"), column)
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), F.min(column).alias("min_mw"),
                                      F.max(column).alias("max_mw")))


def change_feed(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys inserted, deleted or updated between two states of a keyed table (NULL equals NULL)."""
    cols = [c for c in after.columns if c != key]
    b = before.select(key, F.struct(*cols).alias("_b"))
    a = after.select(key, F.struct(*cols).alias("_a"))
    j = b.join(a, key, "full_outer")
    change = (F.when(F.col("_b").isNull(), F.lit("insert")).when(F.col("_a").isNull(), F.lit("delete"))
              .when(~F.col("_a").eqNullSafe(F.col("_b")), F.lit("update")))
    return j.select(key, change.alias("change_type")).where(F.col("change_type").isNotNull())
