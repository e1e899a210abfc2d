"""Spark session settings and the shared working folder.

Jobs that persist something (stored tables, fold models, stream checkpoints,
lineage cuts) write below the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder is shared storage that
outlives any executor; the library only sets its own where the session has
none, which is the case in local test sessions; there it uses one stable
folder under the system temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_CHECKPOINT_FOLDER = "offerlens-checkpoints"

# Settings every job relies on: adaptive execution to re-plan joins from
# measured sizes, coalesce small shuffle partitions toward the advisory size and
# split skewed ones, UTC dates, Arrow for the few pandas steps.  Input splits of
# 256 MB keep the task count of a very large scan manageable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "offerlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only if unset."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name shared storage on a cluster")
        # One stable folder per machine, so stored fold models (keyed by their
        # inputs and parameters) are reused by later local sessions; every other
        # job writes below a fresh run id inside it.
        path = os.path.join(tempfile.gettempdir(), LOCAL_CHECKPOINT_FOLDER)
        os.makedirs(path, exist_ok=True)
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared folder; ``unique`` appends a fresh run id."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = "/".join([root, "offerlens", *parts])
    if unique:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df, *parts: str):
    """Write ``df`` as a parquet table below the shared folder and return it read back.

    This cuts the lineage like a checkpoint, and the table reads back with
    column pruning, filter pushdown and real size statistics, so the planner
    can still decide broadcasts from measured sizes.
    """
    spark = df.sparkSession
    path = work_path(spark, "tables", *parts, unique=True)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
