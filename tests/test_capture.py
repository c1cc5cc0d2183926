"""Snapshot comparison and bucketed mirrors, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from quoteflow.sources import ingest

NOW = dt.datetime(2024, 1, 1)
SCHEMA = "id bigint, kind string, a int, b int"


def _counts(entry):
    return tuple(entry[n] for n in ("rows_read", "inserted", "updated", "deleted"))


def _rows(df):
    return sorted(map(str, df.select("id", "kind", "a", "b").collect()))


def test_a_reload_clears_mark_and_log(spark, scratch_dir):
    loader = ingest.StagingLoader(spark, scratch_dir, "t")
    rows = spark.createDataFrame([(1, 5, "a"), (2, 6, "a")], "id bigint, rv bigint, load_id string")
    loader.load(rows, "day1", NOW)
    for run in ("again1", "again2"):
        entry = loader.reload(rows.where("id = 1"), run, NOW)
        assert (entry["inserted"], entry["old_mark"], entry["new_mark"]) == (1, 0, 5)
        assert [r["run_id"] for r in loader.log().collect()] == [run] and loader.current().count() == 1
