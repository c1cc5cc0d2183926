"""How quotes move through the funnel: outcomes by age, and the way between stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators import core, quantiles


def conversion_cohorts(scoped: DataFrame, trail: DataFrame, t_date: Column) -> DataFrame:
    """Quotes of every creation month won and lost by each age in months, up to ``t_date``."""
    def month(d: Column | str) -> Column:
        return F.year(d) * 12 + F.month(d) - 1

    closing = core.first_closing(trail).select(F.col("quote_id").alias("id"), "close_at")
    # One row per cohort, age and outcome; the window runs over these counts only.
    closed = scoped.where(core.is_closed()).join(closing, "id").groupBy(
        month("created_at").alias("m"), F.greatest(month("close_at") - month("created_at"), F.lit(0)).alias("age")).agg(
        core.count_if(core.is_won()).alias("w"), core.count_if(core.is_lost()).alias("l"))
    ages = scoped.groupBy(month("created_at").alias("m")).agg(F.count(F.lit(1)).alias("quotes")).select(
        "m", "quotes", F.explode(F.sequence(F.lit(0), month(t_date) - F.col("m"))).alias("age"))
    upto = Window.partitionBy("m").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    cohort = F.concat_ws("-", F.lpad(F.floor(F.col("m") / 12).cast("string"), 4, "0"),
                         F.lpad((F.col("m") % 12 + 1).cast("string"), 2, "0"))
    return ages.join(closed, ["m", "age"], "left").select(
        cohort.alias("cohort"), F.col("age").cast("int").alias("age"), "quotes",
        *(F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(n) for c, n in (("w", "won"), ("l", "lost"))),
    ).withColumn("won_share", F.col("won").cast("double") / F.col("quotes"))


def stage_flow(scoped: DataFrame, trail: DataFrame) -> DataFrame:
    """Where quotes go from each stage, how often, and the median days until they do."""
    entries = trail.join(scoped.select(F.col("id").alias("quote_id")), "quote_id", "left_semi")
    w = Window.partitionBy("quote_id").orderBy("entered_at", "id")  # one quote's trail
    moves = entries.select(
        "stage_id", F.lead("stage_id").over(w).alias("next_stage_id"),
        F.timestamp_diff("MICROSECOND", "entered_at", F.lead("entered_at").over(w)).alias("wait"))
    counts = moves.groupBy("stage_id", "next_stage_id").agg(F.count(F.lit(1)).alias("moves"))
    totals = counts.groupBy("stage_id").agg(F.sum("moves").alias("total"))
    medians = quantiles.exact_medians(moves.where("next_stage_id is not null"), ["stage_id", "next_stage_id"], "wait")
    return counts.join(totals, "stage_id").join(medians, ["stage_id", "next_stage_id"], "left").select(
        "stage_id", "next_stage_id", "moves", (F.col("moves") / F.col("total")).alias("share"),
        (F.col("median") / F.lit(86_400e6)).alias("median_days"))
