"""Session helpers: reading the input tables and the shared folder for durable intermediate data."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "railyard", master: str | None = None, partitions: int = 8, driver_memory: str | None = None
) -> SparkSession:
    """A session with the settings every job here assumes (UTC clock, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared durable folder: `spark.checkpoint.dir`.

    The session setting is used when present. Only a local session without one (tests,
    a laptop) gets a fresh private folder, because a machine-local folder is not
    visible to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="railyard-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def durable(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared folder and cut its lineage (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like `durable`, for wide rows: compressed Parquet takes a fraction of a checkpoint's space, and readers skip columns."""
    folder = scratch_path(df.sparkSession, "rows")
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path inside the shared folder for a job's own output."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
