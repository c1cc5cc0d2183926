"""Quality gates: metrics judged against accepted ranges, and layer-to-layer checks.

A gate returns a DataFrame of checks with an ``ok`` column; ``assert_gate`` turns a failed
check into an exception so that a run can stop at the first failing layer. Metrics that
share a base table are computed in one aggregate over it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow import config
from quoteflow.functions import ratio
from quoteflow.operators import conform, core, quantiles
from quoteflow.session import literal_table

# ------------------------------------------------------------------ judging


def range_table(spark_df: DataFrame, ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Accepted inclusive ranges as a DataFrame ``check, min, max``."""
    rows = [(k, float(lo), float(hi)) for k, (lo, hi) in ranges.items()]
    return literal_table(spark_df.sparkSession, rows, "check string, min double, max double")


def band_gate(metrics: DataFrame, ranges: DataFrame) -> DataFrame:
    """Judges ``metrics (check, value)`` against ``ranges (check, min, max)``.

    One row per range; a metric that is missing or null fails, metrics without a range are
    ignored.
    """
    m = metrics.select("check", F.col("value").cast("double").alias("value"))
    j = ranges.join(m, "check", "left")
    ok = F.coalesce((F.col("value") >= F.col("min")) & (F.col("value") <= F.col("max")), F.lit(False))
    return j.select("check", "value", "min", "max", ok.alias("ok"))


class GateFailed(RuntimeError):
    """A gate has at least one failing check."""


def assert_gate(checks: DataFrame, name: str = "gate") -> DataFrame:
    """Raises ``GateFailed`` listing the failing checks; returns ``checks`` otherwise.

    Only the failing rows (bounded by the number of checks) reach the driver.
    """
    failed = checks.where(~F.col("ok")).collect()
    if failed:
        names = ", ".join(str(r["check"]) for r in failed)
        raise GateFailed(f"{name}: {len(failed)} failing check(s): {names}")
    return checks


def _metric_rows(df: DataFrame, names: list[str], key: str = "metric",
                 value: str = "value") -> DataFrame:
    return df.select(*[F.col(n).cast("double").alias(n) for n in names]).unpivot(
        [], names, key, value
    )


# ------------------------------------------------------------------ source metrics


def gate_volumes(scoped: DataFrame, lines: DataFrame, audit: DataFrame) -> DataFrame:
    per_year = scoped.groupBy(
        F.concat(F.lit("quotes_"), F.year("created_at").cast("string")).alias("metric")
    ).agg(F.count(F.lit(1)).alias("value"))
    line_rows = lines.agg(F.count(F.lit(1)).alias("value")).select(F.lit("line_rows").alias("metric"), "value")
    audit_rows = audit.agg(F.count(F.lit(1)).alias("value")).select(F.lit("audit_rows").alias("metric"), "value")
    return per_year.unionByName(line_rows).unionByName(audit_rows)


def gate_mature_conversion(scoped: DataFrame, t: Column, days: int = config.MATURE_DAYS) -> DataFrame:
    mature = (F.year("created_at") == F.year(t)) | (
        F.col("created_at") <= t - F.expr(f"INTERVAL {days} DAYS")
    )
    q = scoped.where(core.is_closed() & mature)
    return q.groupBy(F.year("created_at").cast("int").alias("year")).agg(
        F.avg(F.when(core.is_won(), 1.0).otherwise(0.0)).alias("conversion")
    )


def gate_open_share(scoped: DataFrame, t: Column) -> DataFrame:
    cur = scoped.where(F.year("created_at") == F.year(t))
    return cur.agg(ratio(core.count_if(core.is_open()), F.count(F.lit(1))).alias("open_share"))


def gate_active_sellers(scoped: DataFrame) -> DataFrame:
    return scoped.groupBy(F.year("created_at").cast("int").alias("year")).agg(
        F.count_distinct("seller_id").alias("sellers")
    )


def approx_active_sellers(scoped: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates: mergeable sketches, so the work is fully partial."""
    return scoped.groupBy(F.year("created_at").cast("int").alias("year")).agg(
        F.approx_count_distinct("seller_id", rsd).cast("double").alias("sellers"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"),
    )


def gate_channel_mix(scoped: DataFrame, registry: DataFrame, t: Column) -> DataFrame:
    channels = core.registry_kind(registry, "channel").select(
        F.col("id").cast("smallint").alias("channel_id"), F.col("group_name").alias("_group")
    )
    first_year = scoped.agg(F.min(F.year("created_at"))).scalar()
    q = scoped.join(channels, "channel_id", "left").withColumn("_y", F.year("created_at"))
    first, current = F.col("_y") == first_year, F.col("_y") == F.year(t)

    def share(pop: Column, cond: Column) -> Column:
        return ratio(core.count_if(pop & cond), core.count_if(pop))

    arch, own = F.col("_group") == "ARCHITECTS", F.col("_group") == "OWN"
    agg = q.agg(
        share(first, arch).alias("architects_first"),
        share(first, own).alias("own_first"),
        share(current, arch).alias("architects_current"),
        share(current, own).alias("own_current"),
        share(current, F.col("partner_id").isNotNull()).alias("partner_current"),
    )
    names = ["architects_first", "own_first", "architects_current", "own_current", "partner_current"]
    return _metric_rows(agg, names, "metric", "share")


def gate_seasonality(scoped: DataFrame, t: Column) -> DataFrame:
    complete = scoped.where(F.year("created_at") < F.year(t))
    m = F.month("created_at")
    return complete.agg(
        ratio(core.count_if(m.between(8, 11)), core.count_if(m.between(1, 2))).alias("ratio")
    )


def gate_ticket_percentiles(scoped: DataFrame) -> DataFrame:
    gross = scoped.where(F.col("gross_total") > 0).select("gross_total")
    net_won = scoped.where(core.is_won() & (F.col("net_total") > 0)).select("net_total")
    return scoped.sparkSession.range(1).select(
        quantiles.exact_percentile(gross, "gross_total", 0.5).alias("gross_median"),
        quantiles.exact_percentile(gross, "gross_total", 0.9).alias("gross_p90"),
        quantiles.exact_percentile(net_won, "net_total", 0.5).alias("net_median_won"),
    )


def approx_ticket_percentiles(scoped: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantile-sketch percentiles; each result is a value of the population."""
    gross = scoped.where(F.col("gross_total") > 0)
    net_won = scoped.where(core.is_won() & (F.col("net_total") > 0))
    g = gross.agg(F.percentile_approx(F.col("gross_total").cast("double"), [0.5, 0.9], accuracy).alias("q"))
    n = net_won.agg(F.percentile_approx(F.col("net_total").cast("double"), 0.5, accuracy).alias("q"))
    gq = g.scalar()
    return scoped.sparkSession.range(1).select(
        gq[0].alias("gross_median"), gq[1].alias("gross_p90"), n.scalar().alias("net_median_won")
    )


def gate_discount_commission(scoped: DataFrame) -> DataFrame:
    won = scoped.where(core.is_won())
    net = F.sum("net_total").cast("double")
    gross = F.sum("gross_total").cast("double")
    comm = F.sum(F.coalesce(F.col("seller_commission"), F.lit(0))).cast("double")
    return won.agg(
        F.when(gross != 0, F.lit(1.0) - net / gross).alias("discount_rate"),
        F.when(net != 0, comm / net).alias("commission_rate"),
    )


def gate_days_to_close(scoped: DataFrame, trail: DataFrame) -> DataFrame:
    first_entry = trail.groupBy(F.col("quote_id").alias("id"), F.col("stage_id").alias("_entered")).agg(
        F.min("entered_at").alias("_at")
    )
    j = scoped.where(core.is_closed()).join(
        first_entry, (scoped["id"] == first_entry["id"]) & (scoped["stage_id"] == first_entry["_entered"])
    ).select(
        "stage_id",
        F.datediff(F.to_date("_at"), F.to_date("created_at")).cast("int").alias("days"),
    )
    won = j.where(F.col("stage_id") == config.WON_STAGE)
    lost = j.where(F.col("stage_id") == config.LOST_STAGE)
    return scoped.sparkSession.range(1).select(
        quantiles.exact_percentile(won, "days", 0.5).alias("won_median_days"),
        quantiles.exact_percentile(lost, "days", 0.5).alias("lost_median_days"),
    )


def gate_repeat_customers(scoped: DataFrame) -> DataFrame:
    per = scoped.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per.agg(ratio(core.count_if(F.col("n") > 1), F.count(F.lit(1))).alias("repeat_share"))


def gate_defect_rates(scoped: DataFrame, follow_ups: DataFrame, steps: DataFrame,
                      t: Column, grace_days: int = config.STEP_GRACE_DAYS) -> DataFrame:
    q = core.exists_flag(scoped, "id", follow_ups, "quote_id", "_fu")
    q = core.exists_flag(q, "id", steps, "quote_id", "_st")
    closed = core.is_closed()
    old_win = core.is_won() & (F.col("created_at") <= t - F.expr(f"INTERVAL {grace_days} DAYS"))
    agg = q.agg(
        ratio(core.count_if(closed & conform.sentinel_close()), core.count_if(closed)).alias("sentinel_close"),
        ratio(core.count_if(closed & conform.closed_before_created()), core.count_if(closed)).alias("closed_before_created"),
        ratio(core.count_if(F.col("gross_total") == 0), F.count(F.lit(1))).alias("zero_value"),
        ratio(core.count_if(~F.col("_fu")), F.count(F.lit(1))).alias("no_follow_up"),
        ratio(core.count_if(old_win & ~F.col("_st")), core.count_if(old_win)).alias("won_without_step"),
    )
    names = ["sentinel_close", "closed_before_created", "zero_value", "no_follow_up", "won_without_step"]
    return _metric_rows(agg, names, "metric", "rate")


def gate_business_integrity(current: DataFrame, lines: DataFrame, trail: DataFrame,
                            receivables: DataFrame, commissions: DataFrame, t: Column,
                            grace_days: int = config.COMMISSION_GRACE_DAYS) -> DataFrame:
    q = conform.with_item_rollup(current, lines)
    q = core.exists_flag(q, "id", lines, "quote_id", "_any_line")
    q = core.exists_flag(q, "id", receivables, "quote_id", "_recv")
    q = core.exists_flag(q, "id", commissions, "quote_id", "_comm")
    last = core.last_trail_entry(trail).withColumnRenamed("quote_id", "id")
    q = q.join(last, "id", "left")
    live = F.col("cancelled_at").isNull()
    scoped_win = core.in_scope_condition() & core.is_won()
    old_win = scoped_win & (F.col("created_at") <= t - F.expr(f"INTERVAL {grace_days} DAYS"))
    coherent = F.col("closed_at").isNotNull() == core.is_closed()
    agg = q.agg(
        ratio(core.count_if(live & F.col("items_mismatch")), core.count_if(live)).alias("header_vs_items"),
        ratio(core.count_if(~F.col("_any_line")), F.count(F.lit(1))).alias("no_items"),
        ratio(core.count_if(scoped_win & ~F.col("_recv")), core.count_if(scoped_win)).alias("win_no_receivable"),
        ratio(core.count_if(old_win & ~F.col("_comm")), core.count_if(old_win)).alias("win_no_commission"),
        ratio(core.count_if(F.col("stage_id") == F.col("last_stage")), F.count(F.lit(1))).alias("stage_matches_trail"),
        ratio(core.count_if(live & coherent), core.count_if(live)).alias("close_date_coherent"),
    )
    names = ["header_vs_items", "no_items", "win_no_receivable", "win_no_commission",
             "stage_matches_trail", "close_date_coherent"]
    return _metric_rows(agg, names, "metric", "rate")


def source_metrics(current: DataFrame, t_all, lines, trail, steps, follow_ups, audit,
                   receivables, commissions, registry) -> DataFrame:
    """All 46 acceptance metrics as ``check, value`` rows."""
    scoped = core.in_scope(current)
    t = core.as_of(current)
    parts = [
        gate_volumes(scoped, lines, audit).select(F.col("metric").alias("check"), "value"),
        gate_mature_conversion(scoped, t).select(
            F.concat(F.lit("conversion_"), F.col("year").cast("string")).alias("check"),
            F.col("conversion").alias("value")),
        gate_open_share(scoped, t).select(F.lit("open_share").alias("check"), F.col("open_share").alias("value")),
        gate_active_sellers(scoped).select(
            F.concat(F.lit("sellers_"), F.col("year").cast("string")).alias("check"),
            F.col("sellers").alias("value")),
        gate_channel_mix(scoped, registry, t).select(F.col("metric").alias("check"), F.col("share").alias("value")),
        gate_seasonality(scoped, t).select(F.lit("seasonality").alias("check"), F.col("ratio").alias("value")),
        _metric_rows(gate_ticket_percentiles(scoped), ["gross_median", "gross_p90", "net_median_won"], "check"),
        _metric_rows(gate_discount_commission(scoped), ["discount_rate", "commission_rate"], "check"),
        _metric_rows(gate_days_to_close(scoped, trail), ["won_median_days", "lost_median_days"], "check"),
        gate_repeat_customers(scoped).select(F.lit("repeat_share").alias("check"), F.col("repeat_share").alias("value")),
        gate_defect_rates(scoped, follow_ups, steps, t).select(F.col("metric").alias("check"), F.col("rate").alias("value")),
        gate_business_integrity(current, lines, trail, receivables, commissions, t).select(
            F.col("metric").alias("check"), F.col("rate").alias("value")),
    ]
    return core.union_all([p.select("check", F.col("value").cast("double")) for p in parts])


def source_ranges() -> dict[str, tuple[float, float]]:
    """The configured accepted range of every acceptance metric."""
    r: dict[str, tuple[float, float]] = {}
    r |= {f"quotes_{y}": v for y, v in config.QUOTES_PER_YEAR_RANGES.items()}
    r |= {"line_rows": config.LINE_ROWS_RANGE, "audit_rows": config.AUDIT_ROWS_RANGE}
    r |= {f"conversion_{y}": v for y, v in config.MATURE_CONVERSION_RANGES.items()}
    r |= {"open_share": config.OPEN_SHARE_RANGE}
    r |= {f"sellers_{y}": v for y, v in config.ACTIVE_SELLERS_RANGES.items()}
    r |= dict(config.CHANNEL_MIX_RANGES)
    r |= {"seasonality": config.SEASONALITY_RANGE}
    r |= dict(config.TICKET_RANGES)
    r |= dict(config.DISCOUNT_COMMISSION_RANGES)
    r |= dict(config.DAYS_TO_CLOSE_RANGES)
    r |= {"repeat_share": config.REPEAT_CUSTOMERS_RANGE}
    r |= dict(config.DEFECT_RATE_RANGES)
    r |= dict(config.INTEGRITY_RANGES)
    return r
