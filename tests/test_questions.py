"""Hand-worked cases for matching, settlement, rewinding, streams, SQL functions and checks.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quoteflow import config
from quoteflow.functions import columns
from quoteflow.operators import dimensions, finance, funnel, layer_checks, model, quantiles, rewind, rules
from quoteflow.plans import jobs, layers
from quoteflow.sources.tables import Tables, read_table, schema_of
from quoteflow.streaming.staging import StreamedMirror, stream_tables
from tests.conftest import data_root

ACCOUNTS = "id long, name string, tax_id string, email string, phone string, addresses array<struct<address_id: long, is_primary: boolean, district: string, city: string, state: string>>"


def _accounts(spark):
    rows = [
        (1, "Ana Lima", "111.222", None, None), (2, "ANA  LIMA", "333", None, None),  # namesakes
        (3, " ana lima", None, None, None),  # no tax id: joins the lowest namesake
        (4, "Rui", "111-222", "R@x.org ", None), (5, "Eva", None, "r@X.org", "(11) 5"), (6, "Leo", "9", None, "115"),
        (7, "-", None, "", "--"), (8, "-", None, None, None), (9, None, None, None, None)]
    return spark.createDataFrame([(*r, []) for r in rows], ACCOUNTS)


def test_settlement_names_every_difference(spark):
    accrued = spark.createDataFrame(
        [(1, "SELLER", 10.0, "2024-01-01"), (2, "SELLER", 5.0, "2024-01-01"), (3, "SELLER", 5.0, "2024-03-01"),
         (4, "PARTNER", 7.0, "2024-01-01")], "quote_id long, kind string, amount double, d string").select(
        "quote_id", "kind", F.col("amount").cast("decimal(14,2)"), F.to_date("d").alias("calculated_on"))
    booked = spark.createDataFrame(
        [(1, "SELLER", 4.0, True), (1, "SELLER", 6.0, False), (4, "PARTNER", 7.01, None), (9, "SELLER", 1.0, True)],
        "quote_id long, kind string, amount double, is_paid boolean").withColumn("amount", F.col("amount").cast("decimal(14,2)"))
    rows = finance.commission_settlement(accrued, booked, F.lit("2024-02-01").cast("date")).collect()
    assert {(r.quote_id, r.status, float(r.expected), float(r.recorded), float(r.paid)) for r in rows} == {
        (1, "ok", 10, 10, 4), (2, "missing", 5, 0, 0), (3, "pending", 5, 0, 0), (4, "different", 7, 7.01, 0),
        (9, "unfounded", 0, 1, 1)}


@pytest.mark.parametrize("size", [1, 2, 7, 30_000])
def test_exact_medians_of_large_and_small_groups(spark, size):
    values = spark.range(size).select(F.lit("a").alias("k"), (F.col("id") * 17 % size).alias("v")).union(
        spark.createDataFrame([("b", 3), ("b", 4), ("c", None)], "k string, v long"))
    got = {r.k: r.median for r in quantiles.exact_medians(values, ["k"], "v").collect()}
    everything = sorted(i * 17 % size for i in range(size))
    assert got == {"a": (everything[(size - 1) // 2] + everything[size // 2]) / 2, "b": 3.5}


def test_a_quote_closed_before_its_month_counts_from_age_zero(spark):
    scoped = spark.sql("""select 1L id, 6 stage_id, timestamp_ntz'2024-01-31 10:00:00' created_at union all
                          select 2L, 7, timestamp_ntz'2024-01-01 10:00:00' union all
                          select 3L, 6, timestamp_ntz'2024-01-01 10:00:00'""")
    trail = spark.sql("""select 1L quote_id, 6 stage_id, timestamp_ntz'2024-02-01 00:00:00' entered_at union all
                         select 2L, 7, timestamp_ntz'2023-12-31 00:00:00'""")
    rows = funnel.conversion_cohorts(scoped, trail, F.lit("2024-03-01").cast("date")).orderBy("age").collect()
    assert [(r.cohort, r.age, r.quotes, r.won, r.lost) for r in rows] == [
        ("2024-01", 0, 3, 0, 1), ("2024-01", 1, 3, 1, 1), ("2024-01", 2, 3, 1, 1)]


def test_rewound_tables_keep_their_columns_and_know_nothing_later(spark):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    sources = {name: t.get(name) for name in rewind.TABLES}
    at = dt.datetime(2024, 6, 30, 12)
    out = rewind.rewind_tables(sources, columns.time_literal(at))
    for name, table in out.items():
        assert table.columns == sources[name].columns
        times = [f.name for f in table.schema if f.dataType.typeName() in ("timestamp_ntz", "date")
                 and f.name not in ("due_on", "next_contact_on", "delivery_due")]
        latest = table.agg(*(F.max(F.to_date(c)) for c in times)).first()
        assert all(d is None or d <= at.date() for d in latest), name
    # Two part payments of one installment, the second one later: not yet paid in full.
    payments = spark.sql("select 1L id, 5L installment_id, date'2024-06-01' paid_on, 4 amount union all select 2L, 5L, date'2024-07-01', 6")
    some = sources | {"payments": payments, "installments": spark.sql(
        "select 5L id, 1L receivable_id, date'2024-05-01' due_on, true is_paid, cast(null as date) cancelled_on"),
        "receivables": spark.sql("select 1L id, 1L quote_id, date'2024-01-01' issued_on, cast(null as date) cancelled_on, '' cancel_reason")}
    past = rewind.rewind_tables(some, columns.time_literal(at))
    row = rewind.quote_states(past, F.lit(at.date())).where("quote_id = 1").first()
    assert (row.installments, row.paid, row.overdue, float(row.received)) == (1, 0, 1, 4)


def test_streamed_mirrors_survive_restarts_and_late_versions(spark, scratch_dir, monkeypatch):
    source, root = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    schema = schema_of("receivables")

    def deliver(*versions):
        rows = spark.createDataFrame(versions, "id long, rv long")
        rows.select(*(F.col(f.name) if f.name in ("id", "rv") else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in schema)).coalesce(1).write.mode("append").parquet(os.path.join(source, "receivables.parquet"))

    def run():
        r = stream_tables(spark, source, root, ["receivables"], files_per_batch=1).first()
        return r.rows_read, r.mirror_rows, r.mark, int(r.rv_total)

    deliver((1, 10), (2, 11), (2, 11))
    assert run() == run() == (3, 2, 11, 21)
    deliver((1, 9), (3, 12))
    commit = StreamedMirror._commit
    with monkeypatch.context() as patch:  # stops after the log entry, before Spark notes the batch
        patch.setattr(StreamedMirror, "_commit", lambda *a, **k: commit(*a, **k) and 1 / 0)
        with pytest.raises(Exception):
            run()
    assert run() == (5, 3, 12, 33)
    assert {r.id: r.rv for r in StreamedMirror(spark, root, "receivables").current().collect()} == {1: 10, 2: 11, 3: 12}


def test_sql_functions_equal_the_column_helpers(spark):
    columns.open_functions(spark)
    tops = [0.0, -5.0, None, *(float(top) + d for top in config.VALUE_BAND_TOPS for d in (-0.01, 0, 0.01))]
    rows = spark.createDataFrame([(v,) for v in tops], "v double").select(F.col("v").cast("decimal(14,2)"))
    assert rows.where(~F.expr("value_band(v)").eqNullSafe(columns.value_band("v"))).count() == 0
    assert spark.sql("""select date_key(date'2024-02-03'), date_key(null), partner_key(7, 'x'), partner_key(null, ''),
                        partner_key(null, null)""").first()[:] == (20240203, -1, 7, -2, -1)


def test_missing_calendar_days_are_counted_once_per_lag(spark):
    calendar = dimensions.dim_calendar(F.lit("2024-01-01").cast("timestamp_ntz"), session_df=spark.range(1))
    assert tuple(layer_checks.lag_resolution(calendar).first()) == (1826, 0, 0)
    gap = calendar.where("sk_date <> 20230228")
    assert tuple(layer_checks.lag_resolution(gap).first()) == (1825, 2, 1)


def test_foreign_keys_lead_to_the_dimension_they_name(spark):
    fact = spark.sql("select 1 sk_quote, 1 sk_room, 1 sk_due_date, 1 sk_designer, 1 amount")
    dims = {"dim_room": spark.sql("select 1 sk"), "dim_calendar": spark.sql("select 1 sk_date"),
            "dim_seller": spark.sql("select 1 sk_seller")}
    assert {p[1:] for p in layer_checks.foreign_keys({"f": fact}, dims)} == {
        ("sk_room", "dim_room", "sk"), ("sk_due_date", "dim_calendar", "sk_date"), ("sk_designer", "dim_seller", "sk_seller")}


def test_reconciled_commissions_are_those_recorded(spark):
    path = os.path.join(data_root(), "sf0.001")
    rows = {r.check: r for r in jobs.gold_reconcile(spark, path).collect()}
    scoped = jobs.latest_version(spark, path).where("type_id = 1 and cancelled_at is null").select(F.col("id").alias("quote_id"))
    total = read_table(spark, path, "commissions").join(scoped, "quote_id").agg(F.sum("amount")).first()[0]
    assert all(r.ok for r in rows.values()) and rows["commission_sum"].gold_value == float(total) > 0


def test_sales_without_a_win_year_and_plans_without_parts_are_left_out(spark):
    sale = spark.sql("select cast(null as int) year, 5 net, 1L sk_seller union all select 2024, 7, 1L")
    other = spark.sql("""select 2024 year, 1 gross, 1L sk_stage, 1L sk_channel, 1 amount, 0 is_overdue""")
    channel = spark.sql("select 1L sk_channel, 'x' channel_group")
    registry = spark.sql("select 'stage' kind, 1L id, 'OPEN' group_name")
    kpis = {(r.kpi, r.key): r.value for r in model.gold_kpis(other, sale, other, other, channel, registry).collect()}
    assert ("sales_by_year", "null") not in kpis and kpis["sales_by_year", "2024"] == 1 and kpis["net_by_seller", "1"] == 12
    won = spark.sql("""select 1L id, 6 stage_id, date'2024-01-01' win_date, cast(100.01 as decimal(14,2)) net_total,
                       explode(array(3, 4)) plan_id""")
    plans = spark.sql("select 'plan' kind, 3L id, 3 sort_order union all select 'plan', 4L, 0")
    parts = rules.installment_schedule(won, plans).orderBy("number").collect()
    assert [(r.number, float(r.amount)) for r in parts] == [(1, 30.0), (2, 35.01), (3, 35.0)]


def test_one_inventory_row_per_extract(spark):
    rows = jobs.model_inventory(spark, os.path.join(data_root(), "sf0.001")).collect()
    assert sorted(r.table_name for r in rows) == sorted(layers.EXTRACTS) and all(r.bytes > 0 for r in rows)
