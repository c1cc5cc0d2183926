"""Published copies hold exactly what was asked for, also after a second run."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from quoteflow.functions.columns import time_literal
from quoteflow.operators import core, facts, kpis
from quoteflow.sources import publish


def _counts(df):
    return {r["year"]: r[1] for r in df.collect()}


def test_publishing_years_replaces_and_empties_only_those(spark, scratch_dir):
    path = os.path.join(scratch_dir, "fact")
    fact = spark.createDataFrame([(1, 2021), (2, 2021), (3, 2022), (4, 2023)], "k long, year int")
    assert _counts(publish.publish_partitions(fact, path)) == {2021: 2, 2022: 1, 2023: 1}
    less = fact.where("k in (1, 3)")
    assert _counts(publish.publish_partitions(less, path, [2021, 2023])) == {2021: 1, 2023: 0}
    assert _counts(publish.publish_partitions(less, path, [2021, 2023])) == {2021: 1, 2023: 0}
    assert sorted(r["k"] for r in spark.read.parquet(path).collect()) == [1, 3]


def test_snapshot_and_fact_writes_replace(spark, scratch_dir):
    df = spark.createDataFrame([(1, 2021), (2, 2022)], "k long, year int")
    for _ in range(2):
        assert publish.snapshot_write(df, os.path.join(scratch_dir, "s"), "t").first()["rows_written"] == 2
        assert _counts(publish.fact_partition_write(df, os.path.join(scratch_dir, "f"))) == {2021: 1, 2022: 1}


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Asia/Tokyo", "UTC"])
def test_time_literals_ignore_the_process_zone(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        got = spark.range(1).select(time_literal(dt.datetime(1900, 1, 1)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert got == "1900-01-01 00:00:00"


def test_version_history_orders_by_version_not_by_load(spark):
    t = "timestamp_ntz'2024-01-0{} 00:00:00'"
    rows = spark.createDataFrame(
        [(1, 10, "a", 1, 5), (1, 30, "b", 3, 7), (1, 20, "c", 2, 6), (1, 10, "c", 1, 5), (2, 5, "a", 1, 1)],
        "id long, rv long, load_id string, stage_id short, net_total int")
    rows = rows.withColumn("updated_at", F.expr(t.format(1)) + F.make_dt_interval(F.col("stage_id").cast("int")))
    got = [tuple(r) for r in core.version_history(rows).where("id = 1").orderBy("rv").select(
        "rv", "version_no", "first_load_id", "is_current", "stage_before", "net_before").collect()]
    assert got == [(10, 1, "a", False, None, None), (20, 2, "c", False, 1, 5), (30, 3, "b", True, 2, 6)]


def test_referrals_credit_the_canonical_customer_once(spark):
    customers = spark.createDataFrame(
        [(1, "Ana Lima", None), (2, " ana  LIMA", None), (3, "Rui", 2), (4, "Eva", 1), (5, "Leo", 99)],
        "id long, name string, referrer_customer_id long")
    scoped = spark.createDataFrame([(3, 6, 10), (3, 1, 20), (5, 6, 40)], "customer_id long, stage_id int, net_total int")
    got = [tuple(map(str, r)) for r in kpis.customer_referrals(customers, scoped).collect()]
    assert got == [("1", "Ana Lima", "2", "2", "1", "10.00")]


def test_site_facts_key_missing_dates_as_minus_one(spark):
    quote = spark.sql("""select 1L id, 2 branch_id, 3L seller_id, 1 type_id, timestamp_ntz'2024-01-01 22:00:00' created_at,
                         cast(null as timestamp_ntz) cancelled_at""")
    survey = spark.sql("""select 7L id, 1L quote_id, 4L surveyor_id, timestamp_ntz'2024-01-03 08:00:00' scheduled_at,
                          cast(null as timestamp_ntz) done_at, true is_repeat""")
    r = facts.fact_site_survey(quote, survey).first()
    assert (r["sk_scheduled_date"], r["sk_done_date"], r["days_to_survey"], r["is_done"], r["is_repeat"]) == (
        20240103, -1, None, 0, 1)
    job = spark.sql("""select 8L id, 1L quote_id, 4L installer_id, date'2024-02-10' planned_on, date'2024-02-08' started_on,
                       cast(null as date) finished_on, true has_problem, cast(null as boolean) approved,
                       cast(null as date) approved_on""")
    r = facts.fact_site_installation(quote, job).first()
    assert (r["start_delay"], r["is_finished"], r["has_problem"], r["is_approved"]) == (-2, 0, 1, 0)


def test_digests_of_years_ignore_order_and_need_no_decimals(spark):
    rows = [(2023, i, f"v{i}") for i in range(50)] + [(None, 1, None)]
    a, b, c = (publish.year_digests(spark.createDataFrame(r, "year int, id int, v string").repartition(3))
               for r in (rows, rows[::-1], [(2023, 0, "other"), *rows[1:]]))
    assert "decimal" not in a._jdf.queryExecution().executedPlan().toString()
    first, second, third = ({r["year"]: tuple(r) for r in df.collect()} for df in (a, b, c))
    assert first == second and first[None] == third[None] and first[2023] != third[2023]
