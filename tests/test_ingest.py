"""Incremental loading laws: deltas, upserts, load replay, bronze loads, completeness."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quoteflow.operators import core
from quoteflow.sources import ingest
from quoteflow.sources.tables import read_table

SCHEMA = "id bigint, rv bigint, load_id string, stage smallint, note string"


def _loads(spark):
    # A small versioned extract made up for the test: four daily loads, a late version,
    # an exact copy inside one load, a replayed version and a null-only change.
    rows = [
        (1, 10, "20240101T020000", 1, None),
        (2, 11, "20240101T020000", 1, "a"),
        (2, 11, "20240101T020000", 1, "a"),
        (1, 12, "20240102T020000", 2, None),
        (3, 13, "20240102T020000", 1, "x"),
        (2, 11, "20240103T020000", 1, "a"),
        (1, 9, "20240103T020000", 5, "late"),
        (3, 14, "20240104T020000", 1, None),
        (4, 15, "20240104T020000", 6, "won"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_watermark_ranges_compose(spark, sf001):
    inst = read_table(spark, sf001, "installments")
    top = ingest.highest_version(inst)
    mid = top // 2
    a = ingest.watermark_delta(inst, 0, mid)
    b = ingest.watermark_delta(inst, mid, top)
    whole = ingest.watermark_delta(inst, 0, top)
    assert a.unionByName(b).exceptAll(whole).count() == 0
    assert whole.exceptAll(a.unionByName(b)).count() == 0
    assert ingest.watermark_delta(inst, ingest.next_mark(whole, 0), top).count() == 0
    assert ingest.next_mark(ingest.watermark_delta(inst, top, top), top) == top


def test_merge_upsert_actions_and_null_safety(spark):
    target = spark.createDataFrame(
        [(1, 1, "a"), (2, 1, None), (3, 1, "c")], "id bigint, rv bigint, v string"
    )
    incoming = spark.createDataFrame(
        [(2, 1, None), (3, 2, "c2"), (4, 1, "d"), (4, 1, "d")], "id bigint, rv bigint, v string"
    )
    merged = ingest.merge_upsert(target, incoming, "id")
    got = {r["id"]: (r["action"], r["v"]) for r in merged.collect()}
    assert got == {1: ("none", "a"), 2: ("none", None), 3: ("update", "c2"), 4: ("insert", "d")}
    again = ingest.merge_upsert(merged.drop("action"), incoming, "id")
    counts = ingest.merge_counts(again, incoming.select("id").distinct()).first()
    assert (counts["inserted"], counts["updated"]) == (0, 0)


def test_merge_upsert_rejects_two_rows_for_one_key(spark):
    target = spark.createDataFrame([(1, 1, "a")], "id bigint, rv bigint, v string")
    incoming = spark.createDataFrame([(5, 1, "x"), (5, 1, "y")], "id bigint, rv bigint, v string")
    with pytest.raises(PySparkException):
        ingest.merge_upsert(target, incoming, "id").collect()


def test_replay_counts_repeated_copies_once_and_rejects_conflicts(spark):
    # Made-up extract: key 7 is copied 500 times into one load, next to one other key.
    copies = [(7, 20, "20240101T020000", 1, "same")] * 500 + [(8, 21, "20240101T020000", 1, None)]
    mirror, log = ingest.replay_loads(spark.createDataFrame(copies, SCHEMA))
    assert sorted(r["id"] for r in mirror.collect()) == [7, 8]
    assert log.first()["inserted"] == 2
    conflict = copies + [(7, 20, "20240101T020000", 2, "different")]
    with pytest.raises(PySparkException):
        ingest.replay_loads(spark.createDataFrame(conflict, SCHEMA))[0].collect()


def _sequential(spark, extract, root):
    """Reference behaviour: apply the loads one by one with the staging loader."""
    loader = ingest.StagingLoader(spark, root, "quotes")
    loads = sorted(r[0] for r in extract.select("load_id").distinct().collect())
    log = []
    for lid in loads:
        t = dt.datetime.strptime(lid, "%Y%m%dT%H%M%S")
        log.append(loader.load(extract.where(F.col("load_id") == lid), lid, t))
    return loader, log


def test_replay_equals_load_by_load(spark, scratch_dir):
    extract = _loads(spark)
    mirror, log = ingest.replay_loads(extract)
    loader, seq = _sequential(spark, extract, os.path.join(scratch_dir, "seq"))
    by_load = {r["load_id"]: r for r in log.collect()}
    for e in seq:
        r = by_load[e["run_id"]]
        assert (r["rows_read"], r["inserted"], r["updated"], r["old_mark"], r["new_mark"]) == (
            e["rows_read"], e["inserted"], e["updated"], e["old_mark"], e["new_mark"]
        )
    cols = ["id", "rv", "stage", "note", "loaded_at", "source_rv"]
    seq_rows = sorted(tuple(r) for r in loader.current().select(*cols).collect())
    rep_rows = sorted(tuple(r) for r in mirror.select(*cols).collect())
    assert seq_rows == rep_rows
    # A late version below the mark is never applied.
    assert {r["id"]: r["rv"] for r in mirror.collect()}[1] == 12


def test_rerunning_a_load_changes_nothing(spark, scratch_dir):
    extract = _loads(spark)
    loader, _ = _sequential(spark, extract, os.path.join(scratch_dir, "rerun"))
    before = sorted(tuple(r) for r in loader.current().collect())
    last = extract.where(F.col("load_id") == "20240104T020000")
    e = loader.load(last, "20240105T020000", dt.datetime(2024, 1, 5, 2))
    assert (e["rows_read"], e["inserted"], e["updated"]) == (0, 0, 0)
    assert sorted(tuple(r) for r in loader.current().collect()) == before


def test_replay_on_real_extract_ends_with_current_rows(spark, sf001):
    quotes = read_table(spark, sf001, "quotes")
    mirror, log = ingest.replay_loads(quotes)
    cur = core.current_quotes(quotes).drop("load_id")
    cols = [c for c in cur.columns]
    # Ids whose newest version arrived late are kept at the version applied before.
    assert mirror.select("id").distinct().count() == mirror.count()
    assert log.agg(F.sum("inserted")).first()[0] == mirror.count()
    assert mirror.select(*cols).exceptAll(cur.select(*cols)).count() <= log.count()


def test_bronze_append_is_idempotent_per_load(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "quote_lines")
    res1 = ingest.bronze_extract({"quote_lines": lines}, scratch_dir, "20260101T000000")
    res2 = ingest.bronze_extract({"quote_lines": lines}, scratch_dir, "20260101T000000")
    n = lines.count()
    assert res1.first()["rows_written"] == n and res2.first()["rows_written"] == n
    stored = ingest.multi_load_scan(spark, scratch_dir, "quote_lines")
    assert stored.count() == n
    empty = ingest.bronze_extract(
        {"quote_lines": lines}, scratch_dir, "20260102T000000",
        marks={"quote_lines": ingest.highest_version(lines)},
    ).first()
    assert (empty["rows_read"], empty["rows_written"]) == (0, 0)
    assert stored.count() == n


def test_bronze_completeness_shows_missing_keys(spark):
    log = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "id bigint, rv bigint")
    staging = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    r = ingest.bronze_completeness(log, staging).first()
    assert r["ok"] and r["bronze_ids"] < r["staging_rows"]


def test_load_after_reload_keeps_all_other_rows(spark, scratch_dir):
    loader = ingest.StagingLoader(spark, scratch_dir, "quotes")
    rows = spark.createDataFrame([(i, i, "20240101T020000", 1, "n") for i in range(1, 121)], SCHEMA)
    first = loader.reload(rows, "reload-1", dt.datetime(2024, 1, 2))
    assert (first["inserted"], first["new_mark"]) == (120, 120)
    changed = spark.createDataFrame([(5, 200, "20240103T020000", 2, "new")], SCHEMA)
    second = loader.load(changed, "20240103T020000", dt.datetime(2024, 1, 3))
    assert (second["rows_read"], second["updated"], second["old_mark"]) == (1, 1, 120)
    assert loader.current().count() == 120
    again = loader.reload(rows, "reload-2", dt.datetime(2024, 1, 4))
    assert again["new_mark"] == 120 and loader.last()["snapshot"] == "reload-2"


def test_stopped_replay_resumes_from_its_mark(spark, scratch_dir):
    extract = _loads(spark)
    loader = ingest.StagingLoader(spark, scratch_dir, "quotes")
    loads = sorted(r[0] for r in extract.select("load_id").distinct().collect())
    loader.replay(extract.where(F.col("load_id") <= loads[1]))
    log = loader.replay(extract)
    expected = ingest.replay_loads(extract)
    assert sorted(map(tuple, log.collect())) == sorted(map(tuple, expected[1].collect()))
    cols = ["id", "rv", "stage", "note", "source_rv"]
    assert sorted(map(tuple, loader.current().select(cols).collect())) == sorted(
        map(tuple, expected[0].select(cols).collect()))


def test_a_load_of_several_versions_keeps_the_newest(spark, scratch_dir):
    loader = ingest.StagingLoader(spark, scratch_dir, "t")
    rows = [(1, 5, "a", "x"), (1, 6, "a", "y"), (1, 6, "b", "z"), (2, 4, "a", "x")]
    first, second = (spark.createDataFrame(r, "id bigint, rv bigint, load_id string, v string")
                     for r in (rows, [*rows, (2, 7, "c", "y"), (2, 8, "c", "z"), (3, 9, "c", "x")]))
    for extract, run, expected, state in (
            (first, "day1", (2, 2, 0, 6), {(1, "z"), (2, "x")}),
            (second, "day2", (2, 1, 1, 9), {(1, "z"), (2, "z"), (3, "x")})):
        entry = loader.load(extract, run, dt.datetime(2024, 1, 1), newest=True)
        assert tuple(entry[k] for k in ("rows_read", "inserted", "updated", "new_mark")) == expected
        assert {tuple(r) for r in loader.current().select("id", "v").collect()} == state
