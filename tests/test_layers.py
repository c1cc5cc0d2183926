"""The layers build on each other: bronze feeds silver, silver's columns feed gold, gold is published."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quoteflow.operators import core
from quoteflow.plans import jobs, layers
from quoteflow.sources.tables import Tables, table_path
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def lake(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    layers.silver_build(Tables(spark, small), os.path.join(root, "silver"))
    layers.gold_build(spark, os.path.join(root, "silver"), os.path.join(root, "gold"), "r1",
                      dt.datetime(2024, 1, 1))
    return root


@pytest.mark.parametrize("name", ["fact_quote", "fact_sale", "fact_commission", "fact_quote_item",
                                  "fact_installment"])
def test_gold_from_silver_columns_equals_the_fact_from_extracts(spark, small, lake, name):
    built = spark.read.parquet(os.path.join(lake, "gold", name))
    direct = getattr(jobs, name)(spark, small)
    built = built.select(*[F.col(f.name).cast(f.dataType) for f in direct.schema])
    assert built.count() > 0
    assert built.exceptAll(direct).count() == 0 and direct.exceptAll(built).count() == 0


def test_publishing_twice_leaves_one_copy_and_a_lost_year_fails(spark, lake, tmp_path):
    gold, out, names = os.path.join(lake, "gold"), str(tmp_path / "served"), ["dim_item", "fact_quote"]
    first = layers.publish_star_schema(spark, gold, out, names, "r1")
    again = layers.publish_star_schema(spark, gold, out, names, "r2")
    assert sorted(first.collect(), key=str) == sorted(again.collect(), key=str)
    assert all(r["ok"] for r in first.collect())
    old = spark.read.parquet(os.path.join(gold, "fact_quote")).limit(3).withColumn("year", F.lit(1990))
    old.write.mode("append").partitionBy("year").parquet(os.path.join(out, "fact_quote"))
    with pytest.raises(RuntimeError, match="1990"):
        layers.publish_star_schema(spark, gold, out, names, "r3")


def test_a_changed_source_row_reaches_gold_on_the_next_day(spark, small, tmp_path):
    source, out = tmp_path / "source", str(tmp_path / "run")
    source.mkdir()
    for entry in os.listdir(small):
        if entry != "quotes.parquet":
            os.symlink(os.path.join(small, entry), source / entry)
    quotes = Tables(spark, small).quotes
    quotes.write.parquet(table_path(str(source), "quotes"))
    layers.daily_run(spark, str(source), out, "20240101T000000", dt.datetime(2024, 1, 1))
    one = core.in_scope(core.current_quotes(quotes)).orderBy("id").limit(1)
    changed = one.withColumns({"rv": F.lit(10**12).cast("bigint"),
                               "discount_total": F.lit(77).cast(quotes.schema["discount_total"].dataType)})
    changed.select(quotes.columns).write.mode("append").parquet(table_path(str(source), "quotes"))
    steps = layers.daily_run(spark, str(source), out, "20240102T000000", dt.datetime(2024, 1, 2)).collect()
    assert [r["status"] for r in steps[:4]] == ["ok"] * 4, steps
    assert steps[0]["detail"] == "read 1, inserted 0, updated 1"
    fact = spark.read.parquet(os.path.join(out, "gold", "fact_quote"))
    assert fact.join(one.select(F.col("id").alias("sk_quote")), "sk_quote").first()["discount"] == 77


def test_two_staging_runs_leave_nothing_to_read(spark, small):
    rows = jobs.staging_load_all(spark, small).collect()
    assert [(r["run"], r["table_name"]) for r in rows] == [(k, n) for k in (1, 2) for n in layers.VERSIONED]
    for first, second in zip(rows[:8], rows[8:]):
        source = Tables(spark, small).get(first["table_name"])
        assert first["inserted"] + second["inserted"] == source.select("id").distinct().count()
        assert second["old_mark"] == first["new_mark"]
        assert second["new_mark"] == source.agg(F.max("rv")).first()[0]
