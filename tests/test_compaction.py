"""A compacted quote log answers as the whole log does."""

from __future__ import annotations

import os

import pytest
from quoteflow.plans import jobs
from tests.compare import duck, same_rows
from tests.conftest import data_root

PARTS = """
WITH rows AS (SELECT *, CASE WHEN strptime(load_id, '%Y%m%dT%H%M%S') <
    (SELECT max(strptime(load_id, '%Y%m%dT%H%M%S')) FROM quotes) - INTERVAL 30 DAY
  THEN 'base' ELSE load_id END AS part FROM quotes),
latest AS (SELECT part, count(*) AS n FROM (SELECT * FROM rows QUALIFY
  row_number() OVER (PARTITION BY id ORDER BY rv DESC, load_id DESC) = 1) GROUP BY part)
SELECT part, count(*), count(DISTINCT (id, rv)), coalesce(any_value(n), 0) FROM rows LEFT JOIN latest USING (part)
GROUP BY part
"""


def test_parts_equal_the_log(spark):
    path = os.path.join(data_root(), "sf0.001")
    ok, message = same_rows(jobs.bronze_compaction(spark, path).collect(), duck(path).execute(PARTS).fetchall())
    assert ok, message


def _land(rows, root):
    rows.write.mode("append").partitionBy("load_id").parquet(os.path.join(root, "quotes"))


def _same(a, b):
    a, b = a.select(sorted(a.columns)), b.select(sorted(b.columns))
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0
