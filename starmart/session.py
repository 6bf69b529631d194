"""Session settings and the shared folders a job writes to.

A job never invents a machine-local folder: stored tables go under the
session's ``spark.sql.warehouse.dir`` and lineage cuts go to the cluster's
``spark.checkpoint.dir``.  Only when the session leaves the checkpoint folder
unset (a laptop or a test) does :func:`checkpoint_dir` fall back to a folder
inside the warehouse.
"""

from __future__ import annotations

import gc
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins and
# partition counts from measured sizes and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Folders that materialize() has written in this process.
_intermediates: list[str] = []


def build_session(
    master: str = "local[*]",
    app_name: str = "starmart",
    shuffle_partitions: int = 8,
    warehouse_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect.

    On a cluster the caller usually already has a session; use
    :func:`apply_recommended_conf` on it instead.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings of :data:`RECOMMENDED_CONF` on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where stored tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder.  In local mode, one inside the warehouse
    serves if none is set; executors elsewhere need a shared one."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    target = configured or os.path.join(warehouse_root(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the checkpoint folder and read
    it back.

    Used where several outputs consume the same expensive intermediate result:
    the work runs once, the files on shared storage survive lost executors
    (unlike cached or locally checkpointed blocks), and the lineage is cut.
    Parquet keeps it columnar and compressed, and the planner sees its real
    size.  Each call writes a new folder of its own, which lasts until
    :func:`remove_intermediates` is called or the user clears the checkpoint
    folder.
    """
    spark = df.sparkSession
    target = os.path.join(checkpoint_dir(spark), "tables", uuid.uuid4().hex)
    _intermediates.append(target)
    df.write.parquet(target)
    return spark.read.parquet(target)


def remove_intermediates(spark: SparkSession) -> None:
    """Delete the intermediate tables that this process has written.  Call it
    once the results built on them are stored or shown."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    while _intermediates:
        path = hadoop.Path(_intermediates.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, which it does once
    the driver has collected its garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
