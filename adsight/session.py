"""Session helpers.

Library code never changes session settings that a cluster operator owns.  The
only thing it asks of the session is a reliable checkpoint folder, which is
taken from ``spark.checkpoint.dir`` (or from the SparkContext) and used to cut
lineage before multi-pass steps such as K-means and global rankings.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "adsight", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # JSON objects that repeat a key are read, the last value winning.
        "spark.sql.variant.allowDuplicateKeys": "true",
        # Streaming state grows with the feeds: keep it on disk, not in executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that reliable checkpoints go to.

    Uses the SparkContext's checkpoint directory, else ``spark.checkpoint.dir``.
    Raises when neither is configured: a machine-local fallback would not
    survive the loss of an executor on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared location")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh folder for one run's outputs.

    ``base`` wins; otherwise the session setting ``adsight.output.dir`` is used,
    and failing that a sub-folder of the shared checkpoint folder.  The name gets
    a random suffix so that concurrent runs never share a folder.
    """
    root = base or spark.conf.get("adsight.output.dir", None)
    if not root:
        root = os.path.join(checkpoint_root(spark), "adsight-output")
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
