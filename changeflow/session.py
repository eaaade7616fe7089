"""Spark session settings and scratch folders.

Jobs that write intermediate or output tables need a shared folder that every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; the
library reads that setting and only falls back to a private temporary folder
when Spark runs in local mode with no checkpoint folder configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (users seen per window, kept without a watermark) lives in
    # RocksDB on local disk with checkpointed changelogs, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "changeflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on (UTC time zone, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` when the session names one.  In local mode with
    no such setting, a fresh private folder is created and registered as the
    checkpoint folder, so later calls in the same session agree.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="changeflow-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root; Spark creates it on first write."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, name: str, source: str) -> str:
    """A folder under the checkpoint root that is the same for every run over ``source``."""
    import hashlib

    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    root = checkpoint_root(spark)
    base = root.rsplit("/", 1)[0] if spark.sparkContext.getCheckpointDir() else root
    return f"{base}/state/{name}-{digest}"
