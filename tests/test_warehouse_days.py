"""Two days of one warehouse and its SQL views, against the same answers from the extracts."""

from __future__ import annotations

import os

from quoteflow.plans import jobs
from tests.compare import duck, same_rows
from tests.conftest import data_root

CHANGED_QUOTES = """
WITH days AS (SELECT CAST(floor((min(rv) + max(rv)) / 2) AS bigint) AS middle FROM quotes),
seen AS (SELECT 1 AS day, q.* FROM quotes q, days WHERE rv <= middle UNION ALL SELECT 2, * FROM quotes),
latest AS (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY rv DESC, load_id DESC) = 1),
fact AS (SELECT * FROM latest WHERE type_id = 1 AND cancelled_at IS NULL)
SELECT coalesce(a.id, b.id),
       CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END,
       a.stage_id, b.stage_id, a.gross_total, b.gross_total, a.net_total, b.net_total
FROM (SELECT * FROM fact WHERE day = 1) a FULL JOIN (SELECT * FROM fact WHERE day = 2) b ON a.id = b.id
WHERE (a.stage_id, a.gross_total, a.net_total) IS DISTINCT FROM (b.stage_id, b.gross_total, b.net_total)
"""

LATE_STEPS = """
WITH latest AS (
  SELECT * FROM quotes QUALIFY row_number() OVER (PARTITION BY id ORDER BY rv DESC, load_id DESC) = 1),
won AS (
  SELECT q.id, branch_id, net_total,
         (SELECT year(min(entered_at)) FROM stage_trail t WHERE t.quote_id = q.id AND t.stage_id IN (6, 7)) AS year
  FROM latest q WHERE type_id = 1 AND cancelled_at IS NULL AND stage_id = 6),
steps AS (
  SELECT quote_id, count(*) AS n, count(*) FILTER (
    CASE WHEN finished_at IS NOT NULL THEN CAST(finished_at AS date) > due_on
         ELSE due_on < (SELECT CAST(max(created_at) AS date) FROM latest) END) AS late
  FROM quote_steps WHERE cancelled_at IS NULL
    AND step_type_id IN (SELECT id FROM registry WHERE kind = 'step_type') GROUP BY quote_id)
SELECT branch_id, year, (SELECT any_value(code) FROM registry r WHERE kind = 'branch' AND r.id = branch_id),
       count(*), sum(net_total), coalesce(sum(n), 0), coalesce(sum(late), 0), sum(late) / nullif(sum(n), 0)
FROM won LEFT JOIN steps ON quote_id = won.id GROUP BY branch_id, year
"""


def assert_same_answer(spark, job, sql: str) -> None:
    path = os.path.join(data_root(), "sf0.001")
    expected = duck(path).execute(sql).fetchall()
    ok, message = same_rows(job(spark, path).collect(), expected)
    assert expected and ok, message


def test_changes_between_days_equal_those_of_the_extract(spark):
    assert_same_answer(spark, jobs.gold_changes, CHANGED_QUOTES)


def test_late_steps_asked_over_views_of_every_layer(spark):
    assert_same_answer(spark, jobs.layer_views, LATE_STEPS)
    counts = "SELECT (SELECT count(*) FROM b_quotes), (SELECT count(DISTINCT id) FROM b_quotes), count(*)"
    in_bronze, distinct, in_silver = spark.sql(f"{counts} FROM s_quotes").first()
    assert in_bronze == distinct == in_silver > 0
