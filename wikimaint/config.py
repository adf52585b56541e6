"""Session settings and the shared folder for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime join
# choice, skew splitting, partition coalescing), runtime Bloom filters (a
# selective page side prunes the revision table before its text is
# shuffled), RocksDB state for streams (deduplication state lives off the
# JVM heap), dynamic partition overwrite and UTC time. The shuffle partition
# count is left to the cluster; adaptive execution coalesces it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "wikimaint", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with :data:`RECOMMENDED_CONF` plus ``conf``.

    The web UI stays off unless ``conf`` turns it on (``spark.ui.enabled``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {"spark.ui.enabled": "false", **RECOMMENDED_CONF, **(conf or {})}
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master without one, a fresh folder is made for this run; on
    a cluster the setting is required, since a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="wikimaint-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, see :func:`shared_dir`."""
    shared_dir(spark)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/wikimaint/{name}-{uuid.uuid4().hex[:12]}"
