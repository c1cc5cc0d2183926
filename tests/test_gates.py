"""Gates judge correctly and can fail when their input is corrupted."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteflow.operators import conform, core, gates, layer_checks, quantiles
from quoteflow.sources.tables import Tables


def test_band_gate_missing_and_null_fail(spark):
    metrics = spark.createDataFrame(
        [("a", 0.5), ("b", None), ("c", 2.0), ("unranged", 1.0)], "check string, value double"
    )
    ranges = gates.range_table(metrics, {"a": (0.0, 0.5), "b": (0, 1), "c": (0, 1), "d": (0, 1)})
    got = {r["check"]: r["ok"] for r in gates.band_gate(metrics, ranges).collect()}
    assert got == {"a": True, "b": False, "c": False, "d": False}
    with pytest.raises(gates.GateFailed):
        gates.assert_gate(gates.band_gate(metrics, ranges))


def test_silver_conservation_catches_a_duplicated_quote(spark, sf001):
    t = Tables(spark, sf001)
    current = core.current_quotes(t.quotes)
    silver = layer_checks.silver_quotes(current, t.registry, t.stage_trail, t.quote_lines)
    lines = conform.silver_quote_lines(t.quote_lines, t.registry)
    ok = {r["check"]: r["ok"] for r in layer_checks.silver_conservation(t.quotes, silver, t.quote_lines, lines).collect()}
    assert all(ok.values())
    corrupted = silver.unionByName(silver.limit(1))
    bad = {r["check"]: r["ok"] for r in layer_checks.silver_conservation(t.quotes, corrupted, t.quote_lines, lines).collect()}
    assert not bad["unique_quote_id"] and not bad["quote_rows"]


def test_silver_invariants_catch_orphan_commission(spark, sf001):
    t = Tables(spark, sf001)
    current = core.current_quotes(t.quotes)
    orphan = t.commissions.limit(1).withColumn("quote_id", F.lit(-99).cast("bigint"))
    res = layer_checks.silver_invariants(
        current, t.stage_trail, t.commissions.unionByName(orphan), t.customer_accounts
    )
    got = {r["check"]: r["violations"] for r in res.collect()}
    assert got["orphan_commission"] == 1


def test_gold_grain_catches_duplicate_keys(spark):
    fq = spark.createDataFrame([(1,), (1,), (2,)], "sk_quote bigint")
    dc = spark.createDataFrame([(1,)], "sk_customer bigint")
    cal = spark.createDataFrame([(1,)], "sk_date int")
    got = {r["table_name"]: r["extra_rows"] for r in layer_checks.gold_grain(fq, fq, dc, cal).collect()}
    assert got["fact_quote"] == 1 and got["dim_customer"] == 0


def test_orphans_count_null_and_missing_keys(spark):
    fact = spark.createDataFrame([(1,), (None,), (3,), (3,)], "k bigint")
    dim = spark.createDataFrame([(1,), (2,)], "sk bigint")
    r = layer_checks.orphans_by_fact({"f": fact}, {"d": dim}, [("f", "k", "d", "sk")]).first()
    assert r["orphans"] == 3 and not r["ok"]


@pytest.mark.parametrize("kind", ["double", "int", "decimal(12,2)"])
def test_exact_percentile_matches_interpolation(spark, kind):
    rng = random.Random(5)
    values = [rng.choice([7, rng.randrange(100_000)]) for _ in range(30_000)]
    df = spark.createDataFrame([(v,) for v in values], "x long").select(F.col("x").cast(kind))
    few = df.sparkSession.createDataFrame([(1.0,), (2.0,), (None,), (3.0,), (4.0,), (4.0,)], "x double")
    odd = df.sparkSession.range(1093).select((F.col("id") * 3).cast(kind).alias("x"))
    for data, own in ((df, values), (few, [1, 2, 3, 4, 4]), (odd, range(0, 3279, 3))):
        for p in (0.0, 0.5, 0.9, 1.0):
            got = spark.range(1).select(quantiles.exact_percentile(data, "x", p)).first()[0]
            assert got == pytest.approx(np.percentile(own, 100 * p))
    assert spark.range(1).select(quantiles.exact_percentile(few.limit(0), "x", 0.5)).first()[0] is None
