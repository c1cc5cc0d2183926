"""Column helpers: keys, bands, name normalisation, exact rounding, amount parsing."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from quoteflow import config
from quoteflow.functions import (
    date_key,
    iso_week_label,
    normalize_name,
    parse_br_amount,
    partner_key,
    rounded_ratio,
    sla_band,
    value_band,
)


def _one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_date_key_and_iso_week(spark):
    rows = [(dt.date(2021, 1, 1),), (dt.date(2024, 12, 30),), (None,)]
    assert _one(spark, date_key("d"), rows, "d date") == [20210101, 20241230, -1]
    assert _one(spark, iso_week_label("d"), rows[:2], "d date") == ["2020-W53", "2025-W01"]


def test_normalize_name_merges_spellings(spark):
    rows = [
        ("  José  da Silva ",),
        ("JOSE DA SILVA",),
        ("jose\tda silva",),
        ("Jose da\n\nSilva",),
        ("Søren Straße",),
        ("",),
        ("é composed",),
    ]
    got = _one(spark, normalize_name("n"), rows, "n string")
    assert got[0] == got[1] == got[3] == "jose da silva"
    assert got[2] == "jose da silva"
    assert got[4] == "søren straße"
    assert got[5] == ""
    assert got[6] == "e composed"


def test_value_band_boundaries(spark):
    vals = [None, "-1.00", "0.00", "0.01", "20000.00", "20000.01", "70000.00", "200000.00",
            "400000.00", "400000.01"]
    rows = [(decimal.Decimal(v) if v else None,) for v in vals]
    got = _one(spark, value_band("g"), rows, "g decimal(14,2)")
    assert got == [-1, -1, -1, 1, 1, 2, 2, 3, 4, 5]


def test_sla_band_edges(spark):
    rows = [(None,), (0.0,), (10.0,), (10.04,), (15.0,), (25.0,), (40.0,), (40.01,), (100.0,)]
    conv = _one(spark, sla_band("r", config.CONVERSION_BAND_LABELS), rows, "r double")
    assert conv == [None, "Critical", "Critical", "Poor", "Poor", "Fair", "Good", "Excellent",
                    "Excellent"]
    loss = _one(spark, sla_band("r", config.LOSS_BAND_LABELS), rows, "r double")
    assert loss[1] == "Excellent" and loss[-1] == "Critical"


def test_rounded_ratio_is_half_up_on_exact_values(spark):
    rows = [(247, 2000), (1, 8), (1, 16), (2, 3), (5, 0)]
    got = _one(spark, rounded_ratio(F.col("n"), F.col("d"), 1, scale=100), rows, "n bigint, d bigint")
    assert got == [12.4, 12.5, 6.3, 66.7, None]


def test_parse_br_amount(spark):
    rows = [("1.234,56",), ("-10,00",), ("abc",), ("",), ("R$ 1.200,00",), ("n/d",), (None,),
            ("(criação)",), ("12",)]
    got = _one(spark, parse_br_amount("t"), rows, "t string")
    assert got == [decimal.Decimal("1234.56"), decimal.Decimal("-10.00"), None, None, None,
                   None, None, None, decimal.Decimal("12.00")]


def test_partner_key(spark):
    rows = [(7, None), (None, "Indicação: Ana."), (None, "indicação: lower case"), (None, None)]
    got = _one(spark, partner_key("p", "n"), rows, "p bigint, n string")
    assert got == [7, -2, -1, -1]
