"""Session helpers.

Jobs never create or stop the session; the caller owns it. ``workspace``
resolves the shared folder that jobs use for written layers, stream
checkpoints and lineage cuts: the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC for timestamps and windows, ANSI casts, and
# adaptive execution for runtime broadcast, partition coalescing and
# skew-join splitting. Streams that count every row once keep a growing state, which
# RocksDB holds on disk rather than in an executor's memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: a machine-local folder is not
    visible to other executors. Only a session without executors of its own
    without the setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    root = tempfile.mkdtemp(prefix="triageflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/triageflow/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/lineage")
