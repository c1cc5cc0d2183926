"""Staging mirrors of versioned tables, fed from streams.

Every micro-batch is merged into the buckets of the mirror that it touches and logged under its
batch number. A batch that Spark repeats after a restart finds its number in the log and is
passed over; one that stopped before its log entry has left the mirror as it was.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.operators import core
from quoteflow.session import literal_table
from quoteflow.sources.ingest import StagingLoader, lineage_stamp
from quoteflow.sources.tables import schema_of, table_path


class StreamedMirror(StagingLoader):
    """A mirror whose rows may arrive in any order: the newest version of a key stays."""

    def apply(self, batch: DataFrame, number: int) -> None:
        """Merges one micro-batch, once."""
        last, run = self.last(), f"{number:012d}"
        if last and last["run_id"] >= run:
            return
        order = [c for c in (self.version, "load_id") if c in batch.columns]
        latest = core.latest_per_key(batch, [self.key], [F.col(c).desc() for c in order])
        stamped = lineage_stamp(latest, self.table, F.localtimestamp(), self.version)
        if last:
            known = self.store.read(last["layout"], self._touched(last, batch)).select(
                self.key, F.struct(*order).alias("_known"))
            newer = F.col("_known").isNull() | (F.struct(*order) > F.col("_known"))
            stamped = stamped.join(known, self.key, "left").where(newer).drop("_known")
        rows, top = batch.agg(F.count(F.lit(1)), F.max(self.version)).first()
        mark = last["new_mark"] if last else 0
        self._merge(last, stamped, batch.columns, run, rows_read=rows, old_mark=mark, new_mark=max(top or 0, mark))

    def summary(self) -> tuple:
        """Rows read in all batches, rows in the mirror, mark and sum of the versions held."""
        log = self.log()
        if log is None:
            return self.table, 0, 0, 0, 0
        read, mark = log.agg(F.sum("rows_read"), F.max("new_mark")).first()
        rows, total = self.current().agg(F.count(F.lit(1)), F.sum(F.col(self.version).cast("decimal(38,0)"))).first()
        return self.table, read or 0, rows, mark or 0, int(total or 0)


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """An extract as a stream, whether it is one file or a folder of files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema_of(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_tables(spark: SparkSession, folder: str, root: str, names: Sequence[str],
                  files_per_batch: int | None = None) -> DataFrame:
    """Feeds each table's mirror with all rows that are there, then stops; the mirrors' state.

    Called again with the same ``root`` it continues where the last run ended, however that was.
    """
    def start(name: str):
        def merge(batch: DataFrame, number: int) -> None:
            StreamedMirror(batch.sparkSession, root, name).apply(batch, number)

        return (table_stream(spark, folder, name, files_per_batch).writeStream.foreachBatch(merge)
                .option("checkpointLocation", os.path.join(root, "_streams", name)).trigger(availableNow=True).start())

    for query in [start(name) for name in names]:
        query.awaitTermination()  # raises what made the stream fail
    rows = [StreamedMirror(spark, root, name).summary() for name in names]
    schema = "table_name string, rows_read bigint, mirror_rows bigint, mark bigint, rv_total string"
    return literal_table(spark, [(*r[:-1], str(r[-1])) for r in rows], schema).withColumn(
        "rv_total", F.col("rv_total").cast("decimal(38,0)"))
