"""Session helpers: building a session and locating the shared work folder.

Sinks write under the folder the cluster names in ``spark.checkpoint.dir`` (a shared file
system on a cluster), or under the warehouse folder when the session has none.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.quoteflow.workDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quoteflow") -> SparkSession:
    """A session with adaptive execution, a UTC session time zone and the Spark UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.compression.codec", "zstd")
        # Call-site capture for every Column function is a debugging aid; it doubles the
        # cost of building plans on the driver.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def literal_table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A DataFrame of rows listed on the driver (constants, settings, a few counts), in one
    partition.

    ``createDataFrame`` spreads even a handful of rows over the default parallelism, which
    turns every job that touches them into that many tasks and output files.
    """
    return spark.createDataFrame(rows, schema).coalesce(1)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; if unset, one in the warehouse, which executors share."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "quoteflow-checkpoints")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession) -> str:
    """Root for the outputs of sink jobs: ``spark.quoteflow.workDir`` or under checkpoints."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "quoteflow-work")


def kept(df: DataFrame, name: str) -> DataFrame:
    """The table written once and read from storage by every later step."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of a sink job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
