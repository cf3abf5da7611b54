"""Session defaults and the shared scratch folder.

Library jobs never invent storage locations of their own on a cluster: the
folder for checkpoints and intermediate tables is the one the session names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a fresh temporary folder, which is then recorded in the same setting.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "loomgraph",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in
    local mode, a new temporary folder is taken and recorded in the setting;
    a cluster session without the setting is an error, because a node-local
    folder would not survive the loss of an executor.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints")
    folder = tempfile.mkdtemp(prefix="loomgraph-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def compact_writer(df: DataFrame, fmt: str = "parquet") -> DataFrameWriter:
    """A writer of tables that hold many random ids, which zstd stores in about half the space."""
    writer = df.write.format(fmt)
    return writer.option("compression", "zstd") if fmt in ("parquet", "orc") else writer


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written once as Parquet under the shared checkpoint
    folder and read from there: later steps neither recompute them nor depend
    on the executors that made them."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    compact_writer(df).save(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """``rows`` marked for a broadcast join if they are at most ``most``, else as they
    are, for a join by shuffle.  They are counted here, so store them first; meant for
    rows of a few numbers each."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows
