"""The streamed current rows and stage counts equal the batch computation."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quoteflow.operators import core
from quoteflow.plans import jobs
from quoteflow.sources.tables import read_table, schema_of, table_path
from quoteflow.streaming import current as streaming


def _split_into_files(spark, path, folder, parts=4):
    """Writes the quote log as several files in load order, newest versions last or first."""
    quotes = read_table(spark, path, "quotes")
    loads = quotes.withColumn("_part", F.abs(F.hash("load_id")) % parts)
    for p in range(parts):
        loads.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"part{p}")
        )
    return quotes


def _move_parts(folder, target, names):
    os.makedirs(target, exist_ok=True)
    for n in names:
        src = os.path.join(folder, n)
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.rename(os.path.join(src, f), os.path.join(target, f"quotes-{n}-{f}"))


def test_stream_matches_batch_across_restart(spark, odd, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    source = os.path.join(scratch_dir, "source")
    out = os.path.join(scratch_dir, "out")
    quotes = _split_into_files(spark, odd, staged)
    # First run sees half of the files, the restart sees the rest; arrival order is not
    # version order, so late versions must not replace newer ones.
    _move_parts(staged, source, ["part2", "part0"])
    q, log_path = streaming.run_current_quotes(spark, source, out, file_glob="quotes-*.parquet")
    _move_parts(staged, source, ["part3", "part1"])
    q, log_path = streaming.run_current_quotes(spark, source, out, file_glob="quotes-*.parquet")
    streamed = streaming.read_current(log_path, spark)
    batch = core.current_quotes(quotes)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_stage_counts_match_batch(spark, odd, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    source = os.path.join(scratch_dir, "source")
    out = os.path.join(scratch_dir, "out")
    quotes = _split_into_files(spark, odd, staged, parts=3)
    _move_parts(staged, source, ["part1"])
    streaming.run_stage_counts(spark, source, out, file_glob="quotes-*.parquet")
    _move_parts(staged, source, ["part0", "part2"])
    q, counts_path = streaming.run_stage_counts(spark, source, out, file_glob="quotes-*.parquet")
    got = {r["stage_id"]: r["quotes"] for r in streaming.read_stage_counts(counts_path, spark).collect()}
    want = {
        r["stage_id"]: r["count"]
        for r in core.current_quotes(quotes).groupBy("stage_id").count().collect()
    }
    assert got == want


def _versions_in_files(spark, folder):
    """An extract in three files: every quote twice, in the next stage the second time."""
    made = {"id": "id % 30", "rv": "id + 1", "load_id": "concat('2024010', id div 30 + 1, 'T000000')",
            "stage_id": "id % 3 + id div 30"}
    rows = spark.range(60).select(*(F.expr(made.get(f.name, "null")).cast(f.dataType).alias(f.name)
                                    for f in schema_of("quotes")))
    rows.repartition(3).write.parquet(table_path(folder, "quotes"))


def test_current_quotes_of_an_extract_in_several_files(spark, scratch_dir):
    _versions_in_files(spark, scratch_dir)
    rows = jobs.stream_current_quotes(spark, scratch_dir).select("id", "rv", "stage_id").collect()
    assert sorted(rows) == [(i, i + 31, i % 3 + 1) for i in range(30)]


def test_stage_counts_of_an_extract_in_several_files(spark, scratch_dir):
    _versions_in_files(spark, scratch_dir)
    assert sorted(jobs.stream_stage_counts(spark, scratch_dir).collect()) == [(1, 10), (2, 10), (3, 10)]
