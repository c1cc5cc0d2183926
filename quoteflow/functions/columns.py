"""Column expressions shared by the operators.

All helpers return ``Column`` objects built from Spark's built-in functions, so they stay
inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

import functools
import unicodedata

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quoteflow import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """Integer ``yyyymmdd`` key of a date or timestamp; -1 when null."""
    d = F.to_date(_col(c))
    return F.coalesce(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int"), F.lit(-1)
    )


def iso_week_label(c: Column | str) -> Column:
    """ISO week label ``YYYY-Www`` using the ISO week-year (2021-01-01 is ``2020-W53``)."""
    d = F.to_date(_col(c))
    return F.concat(
        F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
        F.lit("-W"),
        F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
    )


@functools.lru_cache(maxsize=1)
def _accent_map() -> tuple[str, str]:
    """Pairs (accented letter, base letters) for Latin, Greek and Cyrillic letters.

    A letter is mapped when its canonical decomposition is a base followed only by
    combining marks; letters without a decomposition (such as ø, ß or ł) are left alone.
    The table is built from the Unicode database at import time.
    """
    src, dst = [], []
    ranges = [(0x00C0, 0x0250), (0x0370, 0x0530), (0x1E00, 0x2000)]
    for lo, hi in ranges:
        for cp in range(lo, hi):
            ch = chr(cp)
            decomposed = unicodedata.normalize("NFD", ch)
            if len(decomposed) < 2:
                continue
            base = "".join(x for x in decomposed if not unicodedata.combining(x))
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(c: Column | str) -> Column:
    """Removes accents: precomposed letters map to their base, loose combining marks drop."""
    src, dst = _accent_map()
    return F.regexp_replace(F.translate(_col(c), src, dst), r"\p{M}", "")


def normalize_name(c: Column | str) -> Column:
    """Name key for merging customers.

    Trim spaces, lower-case, remove accents, then turn every run of space, tab, newline,
    carriage return or form feed into one space.
    """
    return F.regexp_replace(strip_accents(F.lower(F.trim(_col(c)))), r"[ \t\n\r\f]+", " ")


def value_band(gross: Column | str) -> Column:
    """Ticket band key from gross value: -1 for null or <= 0, then 1-5 by inclusive tops."""
    g = _col(gross)
    expr = F.when(g.isNull() | (g <= 0), F.lit(-1))
    for i, top in enumerate(config.VALUE_BAND_TOPS, start=1):
        expr = expr.when(g <= F.lit(top).cast("decimal(14,2)"), F.lit(i))
    return expr.otherwise(F.lit(len(config.VALUE_BAND_TOPS) + 1)).cast("int")


def sla_band(rate: Column | str, labels: tuple[str, ...]) -> Column:
    """Band label of a percentage: lower bound exclusive, upper inclusive, 0 in the first.

    A null rate gives a null band; a rate above the last cut has no band.
    """
    r = _col(rate)
    cuts = config.SLA_CUTS
    expr = F.when(r.isNull(), F.lit(None).cast("string"))
    expr = expr.when((r >= cuts[0]) & (r <= cuts[1]), F.lit(labels[0]))
    for i in range(1, len(labels)):
        expr = expr.when((r > cuts[i]) & (r <= cuts[i + 1]), F.lit(labels[i]))
    return expr


def partner_key(partner_id: Column | str = "partner_id", notes: Column | str = "notes") -> Column:
    """Partner key: the registered partner, else -2 for a free-text referral, else -1."""
    return (
        F.when(_col(partner_id).isNotNull(), _col(partner_id))
        .when(_col(notes).startswith(config.REFERRAL_PREFIX), F.lit(-2))
        .otherwise(F.lit(-1))
        .cast("bigint")
    )


def open_functions(spark: SparkSession) -> None:
    """Makes the model's keys and bands callable in SQL, for as long as the session lasts.

    ``date_key(date)``, ``value_band(amount)`` and ``partner_key(partner id, free text)`` give what
    their column helpers give; a partner that is only named as free text has the key -2. Spark
    expands these functions into the query, so filters and code generation work as usual.
    """
    bands = " ".join(f"WHEN amount <= {top} THEN {band}" for band, top in enumerate(config.VALUE_BAND_TOPS, 1))
    for signature, kind, body in (
        ("date_key(day DATE)", "INT", "coalesce(year(day) * 10000 + month(day) * 100 + day(day), -1)"),
        ("value_band(amount DECIMAL(38, 2))", "INT",
         f"CASE WHEN amount IS NULL OR amount <= 0 THEN -1 {bands} ELSE {len(config.VALUE_BAND_TOPS) + 1} END"),
        ("partner_key(partner_id BIGINT, free_text STRING)", "BIGINT",
         "coalesce(partner_id, CASE WHEN free_text IS NOT NULL THEN -2 ELSE -1 END)"),
    ):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {kind} RETURN {body}")


def ratio(num: Column, den: Column) -> Column:
    """Unrounded fraction as double; null when the denominator is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def rounded_ratio(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """``scale x num / den`` rounded half up to ``places`` decimals, as double.

    The quotient is taken in decimal arithmetic so that the half-up rounding sees the exact
    value, not its binary approximation. Null when the denominator is 0 or null.
    """
    n = num.cast("decimal(20,2)") * F.lit(scale).cast("decimal(5,0)")
    q = F.try_divide(n, den.cast("decimal(20,2)"))
    return F.when(den != 0, F.round(q, places).cast("double"))


def parse_br_amount(text: Column | str) -> Column:
    """Parses Brazilian-formatted amount text (``1.234,56``) into decimal(14,2).

    Every ``.`` is removed and ``,`` becomes the decimal point; anything that is then not a
    plain signed number gives null.
    """
    t = F.replace(F.replace(_col(text), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    plain = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(plain, t.try_cast("decimal(14,2)"))


def time_literal(value: dt.datetime) -> Column:
    """A zoneless timestamp exactly as written, whatever time zone the Python process is in."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
