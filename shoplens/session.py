"""Spark session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC calendar days, adaptive execution that
# coalesces small shuffle partitions, splits skewed join and rebalance
# partitions, and aims at 128 MB per task; and no web UI. On a large cluster
# also set spark.sql.shuffle.partitions high (shuffle bytes / 128 MB) and let
# adaptive execution coalesce it down.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shoplens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Calendar days and months are UTC in every table this library writes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only a
    local session without the setting gets a fresh folder of its own, which is
    then registered as the context's checkpoint folder (the setting itself
    cannot change once the session runs).
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            # Named in the session's settings only: DataFrame.checkpoint() needs it on the context too.
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    folder = tempfile.mkdtemp(prefix="shoplens-")
    sc.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


# Bytes each range partition (one clustered output file, one slice) aims at.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scanned_bytes(df: DataFrame) -> int:
    """Bytes of the stored files that ``df`` reads; no job runs.

    The optimizer's estimate for a whole plan multiplies the sides of every join, so only the
    scans' own sizes are added up. Rows that don't come from files count as nothing.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = [leaf for leaf in (leaves.apply(i) for i in range(leaves.size())) if leaf.getClass().getSimpleName() == "LogicalRelation"]
    return sum(int(str(scan.stats().sizeInBytes())) for scan in scans)


def partitions_for(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int | None:
    """Range partitions for ``df`` when the files it reads call for more than
    the session's shuffle partition count: their bytes over ``target_bytes``.

    Returns None otherwise, leaving the count to the session (and adaptive
    execution, which coalesces small range partitions). Range repartitioning
    keeps a count it is given, so at scale the count must grow with the data
    rather than stay at a fixed setting.
    """
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    wanted = -(-scanned_bytes(df) // target_bytes)
    return wanted if wanted > floor else None


def range_partitioned(df: DataFrame, columns: list, partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``columns`` into ``partitions`` pieces, or as many as its size calls for."""
    count = partitions or partitions_for(df)
    return df.repartitionByRange(count, *columns) if count else df.repartitionByRange(*columns)
