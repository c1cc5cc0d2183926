"""Exact percentiles by bracketing: one lazy, distributed plan for every size and type.

A quantile sketch, merged from all partitions, gives two values that are sure to enclose the
wanted ranks. Rows outside them are only counted; the few distinct values between them are
ranked by their counts. Neither the population nor its distinct values are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def exact_percentile(values: DataFrame, col: str, p: float) -> Column:
    """Continuous (linearly interpolated) percentile of a numeric column, null if it is empty."""
    slack = 2 / ACCURACY
    v = values.select(F.col(col).alias("v")).where("v is not null")
    enclosing = F.percentile_approx("v", [max(0.0, p - slack), min(1.0, p + slack)], ACCURACY)
    bracket = v.agg(F.count("*").alias("total"), enclosing.alias("b"),
                    F.min("v").alias("least"), F.max("v").alias("most"))
    bracket = bracket.select(F.struct(
        "total", (F.col("least") if p <= slack else F.col("b")[0]).alias("low"),
        (F.col("most") if p >= 1 - slack else F.col("b")[1]).alias("high"))).scalar()
    # A value outside the bracket keeps only its side.
    inside = F.col("v").between(F.col("low"), F.col("high"))
    # Interpolation may need one value beyond the bracket: the nearest on that side.
    edge = F.when(F.first(F.col("v") < F.col("low")), F.max("v")).otherwise(F.min("v"))
    counted = (v.select("v", *(bracket[c].alias(c) for c in ("total", "low", "high")))
               .groupBy(F.when(inside, F.col("v")).alias("at"), (F.col("v") < F.col("low")).alias("below"))
               .agg(F.count("*").alias("n"), edge.alias("v"), F.first("total").alias("total")))
    upto = F.sum("n").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    place = (F.col("total") - 1) * F.lit(p)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("upto") > rank) & (F.col("upto") - F.col("n") <= rank),
                            F.col("v").cast("double")))

    ranked = counted.withColumn("upto", upto)
    return ranked.agg(at(F.floor(place)).alias("a"), at(F.ceil(place)).alias("b"),
                      F.max(place - F.floor(place)).alias("part")).select(
        (F.col("a") + F.col("part") * (F.col("b") - F.col("a"))).alias("value")).scalar()


def exact_medians(values: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Exact median of a numeric column per group, the mean of the middle two of an even number.

    A sketch per group encloses the middle ranks. Values below are only counted, and only the few
    distinct values in between are ranked, so no group is gathered however large it is. Groups
    without a value are absent. Returns the keys and ``median`` as a double.
    """
    slack = 2 / ACCURACY
    v = values.select(*keys, F.col(col).alias("v")).where("v is not null")
    bounds = v.groupBy(*keys).agg(
        F.count("*").alias("total"), F.percentile_approx("v", [0.5 - slack, 0.5 + slack], ACCURACY).alias("b"))
    met = v.join(bounds, keys)
    below = met.groupBy(*keys).agg(F.sum(F.when(F.col("v") < F.col("b")[0], 1).otherwise(0)).alias("below"))
    middle = met.where(F.col("v").between(F.col("b")[0], F.col("b")[1])).groupBy(*keys, "v").agg(
        F.count("*").alias("n"), F.first("total").alias("total"))
    upto = F.sum("n").over(Window.partitionBy(*keys).orderBy("v")) + F.col("below")
    ranked = middle.join(below, keys).withColumn("upto", upto)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("upto") > rank) & (F.col("upto") - F.col("n") <= rank), F.col("v").cast("double")))

    place = (F.col("total") - 1) / 2
    return ranked.groupBy(*keys).agg(((at(F.floor(place)) + at(F.ceil(place))) / 2).alias("median"))
