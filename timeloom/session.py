"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; applied only where a setting is still unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "timeloom",
                  driver_memory: str = "8g", checkpoint_dir: str | None = None) -> SparkSession:
    """A session for local runs and tests (UI off, few shuffle partitions).

    checkpoint_dir sets `spark.checkpoint.dir` (a startup setting) when given.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply RECOMMENDED_CONF to an existing session without overriding explicit settings."""
    explicit = spark.conf.getAll
    for key, value in RECOMMENDED_CONF.items():
        if key not in explicit:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the `spark.checkpoint.dir` setting (or the context's checkpoint dir). Only a
    local session without one gets a fresh temporary folder; a cluster session without one is
    an error, because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running timeloom jobs")
        root = tempfile.mkdtemp(prefix="timeloom-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unique folder below the checkpoint root for one run of a job.

    Spark creates the folder when it first writes there, on whatever file system it lies.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """df written once to the shared work folder and read back.

    The readers of a staged table do not compute it again, and it survives lost executors.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
