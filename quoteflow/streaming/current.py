"""Current row per quote, and live counts per stage, maintained as the quote log streams in.

The state store keeps one row per quote id: the greatest (rv, load_id, ...) seen so far, so a
version that arrives after a newer one never replaces it. Each micro-batch emits the ids
whose current row changed (update mode) to a ``foreachBatch`` sink that appends them to a
result log partitioned by batch id. The log is written with dynamic partition overwrite, so
a batch replayed after a restart replaces its own partition; the checkpoint records source
offsets and state, so input is neither lost nor counted twice. Readers take the latest
batch per id (merge on read).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import core
from quoteflow.sources.tables import column_names, schema_of
from quoteflow.streaming.staging import table_stream

QUOTE_COLUMNS = column_names("quotes")


def quote_log_stream(spark: SparkSession, folder: str, file_glob: str | None = "quotes*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of quote extract files in ``folder`` under the declared schema.

    Without a ``file_glob`` it reads the quote extract itself, be it one file or a folder of files.
    """
    if file_glob is None:
        return table_stream(spark, folder, "quotes", max_files_per_trigger)
    reader = spark.readStream.schema(schema_of("quotes")).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def current_rows_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: the current version of every quote id."""
    others = [c for c in QUOTE_COLUMNS if c not in ("id", "rv", "load_id")]
    return stream.groupBy("id").agg(F.max(F.struct("rv", "load_id", *others)).alias("_r"))


def _flatten(batch: DataFrame) -> DataFrame:
    return batch.select("id", "_r.*").select(*QUOTE_COLUMNS)


def read_current(log_path: str, spark: SparkSession) -> DataFrame:
    """The current row per id from the result log (latest batch per id)."""
    log = spark.read.parquet(log_path)
    latest = core.latest_per_key(log, ["id"], [F.col("batch_id").desc()])
    return latest.select(*QUOTE_COLUMNS)


def run_current_quotes(spark: SparkSession, source_folder: str, out_root: str,
                       file_glob: str | None = "quotes*.parquet", available_now: bool = True):
    """Starts (or resumes) the current-quotes stream; returns the query handle.

    With ``available_now`` the query processes everything present and stops.
    """
    log_path = os.path.join(out_root, "current_log")
    checkpoint = os.path.join(out_root, "_checkpoint_current")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (
            _flatten(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(log_path)
        )

    stream = quote_log_stream(spark, source_folder, file_glob)
    writer = (
        current_rows_state(stream).writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()  # raises what made the stream fail
    return q, log_path


def run_stage_counts(spark: SparkSession, source_folder: str, out_root: str,
                     file_glob: str | None = "quotes*.parquet", available_now: bool = True):
    """Live count of current quotes per stage, maintained incrementally per micro-batch.

    For the ids whose current row changed in a batch, the previous stage loses one and the
    new stage gains one; the counts of the batch are the previous counts plus those deltas.
    """
    log_path = os.path.join(out_root, "current_log")
    counts_path = os.path.join(out_root, "stage_counts")
    checkpoint = os.path.join(out_root, "_checkpoint_stage_counts")

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        changed = _flatten(batch).select("id", "stage_id").cache()
        try:
            has_log = _exists(s, log_path)
            deltas = changed.select("stage_id", F.lit(1).alias("d"))
            if has_log:
                prev_log = s.read.parquet(log_path).where(F.col("batch_id") < batch_id)
                prev = core.latest_per_key(prev_log, ["id"], [F.col("batch_id").desc()]).select("id", "stage_id")
                lost = prev.join(changed.select("id"), "id").select("stage_id", F.lit(-1).alias("d"))
                deltas = deltas.unionByName(lost)
            step = deltas.groupBy("stage_id").agg(F.sum("d").alias("d"))
            if _exists(s, counts_path):
                counts = s.read.parquet(counts_path).where(F.col("batch_id") < batch_id)
                last = counts.agg(F.max("batch_id")).scalar()
                base = counts.where(F.col("batch_id") == last).select("stage_id", "quotes")
            else:
                base = s.createDataFrame([], "stage_id smallint, quotes bigint")
            new = (
                base.join(step, "stage_id", "full")
                .select(
                    "stage_id",
                    (F.coalesce("quotes", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("bigint").alias("quotes"),
                )
                .where(F.col("quotes") > 0)
                .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )
            new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "batch_id"
            ).parquet(counts_path)
            (
                _flatten(batch)
                .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(log_path)
            )
        finally:
            changed.unpersist()

    stream = quote_log_stream(spark, source_folder, file_glob)
    writer = (
        current_rows_state(stream).writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()  # raises what made the stream fail
    return q, counts_path


def read_stage_counts(counts_path: str, spark: SparkSession) -> DataFrame:
    """Counts after the latest processed batch: ``stage_id, quotes``."""
    counts = spark.read.parquet(counts_path)
    last = counts.agg(F.max("batch_id")).scalar()
    return counts.where(F.col("batch_id") == last).select(
        F.col("stage_id").cast("smallint"), F.col("quotes").cast("bigint")
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
