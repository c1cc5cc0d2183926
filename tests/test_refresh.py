"""Refreshed facts equal facts built from nothing, whatever changed in between."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from quoteflow.operators import core, facts
from quoteflow.plans.refresh import FACT_KEYS, SOURCES, GoldRefresh, fact_rows
from quoteflow.sources.tables import read_table
from tests.conftest import data_root


def _built(sources):
    t = dict(sources) | {"quotes": core.current_quotes(sources["quotes"]).drop("load_id")}
    rows = fact_rows(t, core.as_of_date(t["quotes"]))
    del rows["funnel_changes"]
    return rows | {"fact_funnel_position": facts.fact_funnel_position(t["quotes"], t["stage_trail"], t["registry"])}


def _states(spark):
    """All rows, then some that are gone, moved, renamed or changed, made up for the test."""
    path = os.path.join(data_root(), "sf0.001")
    now = {name: read_table(spark, path, name) for name in SOURCES}
    last = now["quotes"].agg(F.max("created_at")).first()[0]
    third = F.col("id") % 3 == 0
    other = now | {
        "quotes": now["quotes"].where(F.col("created_at") < last - dt.timedelta(days=40)).withColumn(
            "net_total", F.when(F.col("id") % 10 == 0, F.col("net_total") + 1).otherwise(F.col("net_total"))),
        "stage_trail": now["stage_trail"].where(F.col("id") % 20 != 0),
        "customer_accounts": now["customer_accounts"].withColumn(
            "name", F.when(F.col("id") % 15 == 0, "Same Name").otherwise(F.col("name"))),
        "commissions": now["commissions"].withColumn(
            "quote_id", F.when(third, F.col("quote_id") + 1).otherwise(F.col("quote_id"))),
        "payments": now["payments"].where(~third),
        "quote_lines": now["quote_lines"].where(F.col("id") % 25 != 0),
    }
    return [other, now, other, other]


def test_refreshes_equal_full_builds(spark, scratch_dir):
    gold, before = GoldRefresh(spark, scratch_dir), None
    for run, sources in enumerate(_states(spark), 1):
        report = {(r.table_name, r.year): tuple(r)[2:] for r in gold.run(
            sources, f"run{run}", dt.datetime(2024, 1, run)).collect()}
        built = {n: f.cache() for n, f in _built(sources).items()}
        after = {n: _by_key(f, FACT_KEYS[n]) for n, f in built.items()}
        for name in FACT_KEYS:
            rows = gold.fact(name)
            served = spark.read.parquet(os.path.join(scratch_dir, "served", name)).select(rows.columns)
            for a, b in ((rows, built[name].select(rows.columns)), (served, rows)):
                assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0, (run, name)
            old, new = before[name] if before else {}, after[name]
            for year in {k[0] for k in old.keys() | new.keys()}:
                a, b = ({k: v for k, v in side.items() if k[0] == year} for side in (old, new))
                added, removed = len(b.keys() - a.keys()), len(a.keys() - b.keys())
                changed = sum(a[k] != b[k] for k in a.keys() & b.keys())
                assert report[name, year] == (len(a), len(b), added, removed, changed, added + removed + changed > 0)
        before = after
    assert not any(r[-1] for r in report.values())


def _by_key(fact, keys):
    return {(r["year"], *(r[k] for k in keys)): str(r) for r in fact.collect()}
