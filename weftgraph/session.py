"""Spark session settings and the shared working folder.

Jobs in this library run on a session the caller owns. ``build_session`` is a
convenience for scripts and tests; on a cluster the platform builds the
session and ``work_dir`` finds the shared folder through
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

STORE_CONF = "weftgraph.store.dir"

# Settings every job here assumes: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast decisions from measured sizes) and UTC.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",  # once nothing refers to them
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "weftgraph", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from the session. Only a local session without one gets a fresh
    folder of its own; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="weftgraph-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """Root folder for stored graphs, models, sinks and stream checkpoints.

    ``weftgraph.store.dir`` when set, else a folder beside the checkpoints.
    """
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    return base + "/weftgraph-store"


def new_run_id() -> str:
    """Sortable, unique id for a snapshot or run folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d-%H%M%S-%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_dir(spark)}/{kind}/{new_run_id()}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system holds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, none if it does not exist."""
    if not path_exists(spark, path):
        return []
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [f.getPath().getName() for f in target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)]


def local_path(path: str) -> str:
    """Strip a file: scheme so Python can open a local path."""
    return path[5:] if path.startswith("file:") else path


def ensure_local_dir(path: str) -> None:
    os.makedirs(local_path(path), exist_ok=True)
