"""Session defaults and shared work folders.

Jobs that must persist intermediate state (resumable batches, checkpoints,
CSV round trips, atomically replaced tables) write under the cluster's
shared checkpoint folder, ``spark.checkpoint.dir``.  Only when the session
has none (a local test session) do we create one.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "jamtrail",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs assume.

    ``master=None`` leaves the master to the launcher (``spark-submit``)."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, set up if missing.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder); only a
    local session without one gets a fresh local folder, as in tests.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect: no context; the setting itself names the folder.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must be set for jobs that write state")
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a per-application subfolder to the configured
        # shared folder; work folders go inside it.
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
        configured = tempfile.mkdtemp(prefix="jamtrail-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root}/jamtrail-{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def run_stamp() -> str:
    """A name part that orders by creation time and is unique per run, so
    state written by a new run never replaces (deletes) an older folder."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs them nothing that was
    computed before.
    """
    path = f"{new_work_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
