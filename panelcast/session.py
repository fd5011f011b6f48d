"""Session construction and the shared storage folder for materialized tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job in the library. AQE re-plans joins and coalesces
# shuffle partitions at run time; the session time zone is pinned so that DATE and
# TIMESTAMP_NTZ values never shift.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "panelcast",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  driver_memory: str = "16g") -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset so that the launcher decides; ``shuffle_partitions``
    should be sized so that one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    if master and master.startswith("local"):
        # In local mode the driver lists files faster than a distributed listing job, and the
        # driver JVM is the only executor, so it gets the memory.
        conf.setdefault("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    for k, v in conf.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            pass  # static settings of an already running session stay as they are
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or from the context's checkpoint directory. When the
    session names neither, the folder falls back to ``panelcast-checkpoints`` under the
    session's warehouse directory (the shared location the cluster names for tables), which
    then also becomes the context's checkpoint directory.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    fallback = f"{warehouse}/panelcast-checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


_RUN_IDS: dict[int, str] = {}


def run_root(spark: SparkSession) -> str:
    """A folder unique to this application run, under the checkpoint root.

    Tables that a run materializes for reuse by later steps of the same run live here, so a
    run never reads or replaces another run's files.
    """
    key = id(spark.sparkContext)
    if key not in _RUN_IDS:
        _RUN_IDS[key] = f"panelcast-run-{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:8]}"
    return f"{checkpoint_root(spark)}/{_RUN_IDS[key]}"


def table_path(root: str, name: str) -> str:
    """Path of an input table under ``root``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root}/{name}.parquet"
