"""Session settings and the shared working folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "sheaf",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings these jobs assume.

    Adaptive execution re-plans joins and shuffles at run time (broadcast conversion,
    partition coalescing, skew splitting); the session time zone is UTC so timestamps
    print and bucket the same everywhere; streaming state lives in RocksDB off the JVM
    heap, so large word or window state does not pressure executors; the web UI stays
    off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    On a cluster this is the folder the cluster names in ``spark.checkpoint.dir``. Only
    where that is unset (a laptop or a test) a fresh local folder is made and set, so
    later calls and ``DataFrame.checkpoint`` use the same place.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a remote (Connect) session has no local context
    if context is not None and context.getCheckpointDir():
        return context.getCheckpointDir().rstrip("/")
    master = context.master if context is not None else "local"
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="sheaf-")
    if context is None:
        spark.conf.set(CHECKPOINT_CONF, local)
        return local
    context.setCheckpointDir(local)
    return context.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it as Parquet in the shared checkpoint folder and
    return the stored table.

    Used for small derived results (group maxima, fitted models, file-split sizes) that
    a job both inspects and joins, so the pass over the large input behind them runs
    once. One write job, no recomputation, and the stored copy survives executor loss.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "stored")
    df.write.parquet(path)
    return spark.read.parquet(path)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the working folder, unique to this call."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str | None:
    """The local file-system path behind ``uri``, or None for a remote file system."""
    if uri.startswith("file:"):
        rest = uri[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return rest
    if "://" in uri:
        return None
    return os.path.abspath(uri)
