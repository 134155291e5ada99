"""Session settings the jobs rely on, and where jobs keep the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Rows that a task can sort in memory, also where it copies them for each load.
ROWS_PER_PARTITION = 200_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "feederflow",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session configured as the jobs expect: UTC, adaptive execution, no UI."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All load months and batch ids are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shuffle_width(spark: SparkSession) -> int:
    """How many partitions a shuffle is dealt over before adaptive execution merges small ones."""
    return int(spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def widen_shuffles(spark: SparkSession, rows: int) -> None:
    """Deal shuffles over enough partitions for tables of up to ``rows`` rows, so that none outgrows a task's memory."""
    needed = -(-rows // ROWS_PER_PARTITION)
    if needed > shuffle_width(spark):
        spark.conf.set(INITIAL_PARTITIONS, str(needed))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where jobs write their tables.

    It is read from ``spark.checkpoint.dir``. Only a local session without one gets a fresh
    scratch folder of its own; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="feederflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one run of a job, under the shared root; never reused."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
