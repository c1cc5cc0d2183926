"""One job per question: each takes ``(spark, path)`` and returns a DataFrame.

``path`` is a folder holding the extracts as ``<table>.parquet``. The jobs only wire typed
scans into operators; all logic lives in ``quoteflow.operators`` and ``quoteflow.sources``.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import config
from quoteflow.operators import (
    audit,
    conform,
    core,
    dimensions,
    facts,
    families,
    finance,
    funnel,
    gates,
    kpis,
    layer_checks,
    model,
    rewind,
    rules,
)
from quoteflow.functions.columns import open_functions, time_literal
from quoteflow.plans import layers
from quoteflow.plans.context import Context
from quoteflow.session import literal_table, new_run_dir
from quoteflow.sources import buckets, compaction, ingest, publish
from quoteflow.streaming import current as streaming
from quoteflow.streaming.staging import stream_tables

# ------------------------------------------------------------------ current rows (silver)


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """Current row per quote from the versioned log."""
    return Context(spark, path).current


def silver_customers(spark: SparkSession, path: str) -> DataFrame:
    return conform.silver_customers(Context(spark, path).t.customer_accounts)


def silver_addresses(spark: SparkSession, path: str) -> DataFrame:
    return conform.silver_addresses(Context(spark, path).t.customer_accounts)


def quote_scope_flags(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return conform.quote_scope_flags(c.current, c.t.registry)


def close_date_from_trail(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return conform.close_date_from_trail(c.current, c.t.stage_trail)


def item_rollup(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return conform.item_rollup(c.current, c.t.quote_lines)


def free_text_partner(spark: SparkSession, path: str) -> DataFrame:
    return conform.free_text_partner(Context(spark, path).current)


def follow_up_count(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return conform.follow_up_count(c.current, c.t.follow_ups)


def revision_count(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return conform.revision_count(c.current, c.t.quote_audit)


def current_step(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return conform.current_step(c.current, c.t.quote_steps, c.t.registry)


def won_without_receivable(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return conform.won_without_receivable(c.current, c.t.receivables)


def silver_quote_lines(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return conform.silver_quote_lines(c.t.quote_lines, c.t.registry)


def late_steps(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return conform.late_steps(c.t.quote_steps, c.t.registry, c.t_date)


def audit_amounts(spark: SparkSession, path: str) -> DataFrame:
    return conform.audit_amounts(Context(spark, path).t.quote_audit)


def installment_status(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return conform.installment_status(c.t.installments, c.t.payments, c.t_date)


def commission_variance(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return conform.commission_variance(c.t.commissions, c.current)


# ------------------------------------------------------------------ dimensions


def dim_calendar(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return dimensions.dim_calendar(c.t_instant, session_df=c.current)


def dim_customer(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return dimensions.dim_customer(c.t.customer_accounts, c.current, c.t.registry)


def dim_seller(spark: SparkSession, path: str) -> DataFrame:
    return dimensions.dim_seller(Context(spark, path).t.registry)


def dim_partner(spark: SparkSession, path: str) -> DataFrame:
    return dimensions.dim_partner(Context(spark, path).t.registry)


def dim_channel(spark: SparkSession, path: str) -> DataFrame:
    return dimensions.dim_channel(Context(spark, path).t.registry)


def dim_item(spark: SparkSession, path: str) -> DataFrame:
    return dimensions.dim_item(Context(spark, path).t.registry)


def lookup_dimensions(spark: SparkSession, path: str) -> DataFrame:
    return dimensions.lookup_dimensions(Context(spark, path).t.registry)


def dim_value_band(spark: SparkSession, path: str) -> DataFrame:
    return dimensions.dim_value_band(Context(spark, path).scoped)


# ------------------------------------------------------------------ facts


def build_fact_quote(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    t = c.t
    return facts.fact_quote(
        c.current, t.stage_trail, t.quote_lines, t.follow_ups, t.quote_audit, t.customer_accounts
    )


def build_fact_sale(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    t = c.t
    return facts.fact_sale(
        c.current, t.stage_trail, t.quote_lines, t.receivables, t.installments, t.payments,
        t.customer_accounts,
    )


def build_fact_commission(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return facts.fact_commission(c.current, c.t.commissions)


def build_fact_funnel_position(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return facts.fact_funnel_position(c.current, c.t.stage_trail, c.t.registry)


def build_fact_quote_item(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return facts.fact_quote_item(c.current, c.t.quote_lines, c.t.registry)


def build_fact_installment(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    t = c.t
    return facts.fact_installment(
        c.current, t.receivables, t.installments, t.payments, t.customer_accounts
    )


def build_fact_follow_up(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return facts.fact_follow_up(c.current, c.t.follow_ups)


def build_fact_site_survey(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return facts.fact_site_survey(c.current, c.t.site_surveys)


def build_fact_site_installation(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return facts.fact_site_installation(c.current, c.t.installations)


def _written(name: str, fact: DataFrame) -> DataFrame:
    """The fact as read back after writing it with one partition per year."""
    out = os.path.join(new_run_dir(fact.sparkSession, "gold"), name)
    fact.write.option("compression", "zstd").partitionBy("year").parquet(out)
    return fact.sparkSession.read.schema(fact.schema).parquet(out).select(fact.columns)


def fact_quote(spark: SparkSession, path: str) -> DataFrame:
    return _written("fact_quote", build_fact_quote(spark, path))


def fact_sale(spark: SparkSession, path: str) -> DataFrame:
    return _written("fact_sale", build_fact_sale(spark, path))


def fact_commission(spark: SparkSession, path: str) -> DataFrame:
    return _written("fact_commission", build_fact_commission(spark, path))


def fact_funnel_position(spark: SparkSession, path: str) -> DataFrame:
    return _written("fact_funnel_position", build_fact_funnel_position(spark, path))


def fact_quote_item(spark: SparkSession, path: str) -> DataFrame:
    return _written("fact_quote_item", build_fact_quote_item(spark, path))


def fact_installment(spark: SparkSession, path: str) -> DataFrame:
    return _written("fact_installment", build_fact_installment(spark, path))


def fact_follow_up(spark: SparkSession, path: str) -> DataFrame:
    return _written("fact_follow_up", build_fact_follow_up(spark, path))


def fact_site_survey(spark: SparkSession, path: str) -> DataFrame:
    return _written("fact_site_survey", build_fact_site_survey(spark, path))


def fact_site_installation(spark: SparkSession, path: str) -> DataFrame:
    return _written("fact_site_installation", build_fact_site_installation(spark, path))


# ------------------------------------------------------------------ KPIs and reports


def conversion_sla(spark: SparkSession, path: str) -> DataFrame:
    """Conversion and loss over closed quotes per creation year, with SLA bands."""
    return kpis.conversion_sla(Context(spark, path).scoped)


def quotes_by_year(spark: SparkSession, path: str) -> DataFrame:
    return kpis.quotes_by_year(Context(spark, path).scoped)


def sales_by_year(spark: SparkSession, path: str) -> DataFrame:
    return kpis.sales_by_year(Context(spark, path).scoped_won)


def commission_by_year(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return kpis.commission_by_year(c.scoped, c.t.commissions)


def commission_by_month_type(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return kpis.commission_by_month_type(c.scoped, c.t.commissions)


def funnel_status(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return kpis.funnel_status(c.scoped, c.t.registry)


def quotes_by_channel_group(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return kpis.quotes_by_channel_group(c.scoped, c.t.registry)


def sales_by_seller(spark: SparkSession, path: str) -> DataFrame:
    return kpis.sales_by_seller(Context(spark, path).scoped)


def overdue_by_year(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return kpis.overdue_by_year(c.scoped, c.t.receivables, c.t.installments, c.t_date)


def conversion_variants(spark: SparkSession, path: str) -> DataFrame:
    return kpis.conversion_variants(Context(spark, path).scoped)


def funnel_portrait(spark: SparkSession, path: str) -> DataFrame:
    return kpis.funnel_portrait(Context(spark, path).scoped)


def same_month_review(spark: SparkSession, path: str, month: int | None = None) -> DataFrame:
    c = Context(spark, path)
    return kpis.same_month_review(c.scoped_won, c.t_instant, month)


def partial_year_review(spark: SparkSession, path: str, first_month: int = 1,
                        last_month: int = 7) -> DataFrame:
    c = Context(spark, path)
    return kpis.partial_year_review(c.scoped, c.t_instant, first_month, last_month)


def annual_review(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return kpis.annual_review(c.scoped_won_margin, c.t_instant)


def seller_scorecard(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    c = Context(spark, path)
    return kpis.seller_scorecard(c.scoped, c.t.registry, c.t_instant, year)


def top_partners(spark: SparkSession, path: str, k: int = 12) -> DataFrame:
    c = Context(spark, path)
    return kpis.top_partners(c.scoped_won, c.t.registry, c.t_instant, k)


def volume_ranking(spark: SparkSession, path: str) -> DataFrame:
    return kpis.volume_ranking(Context(spark, path).scoped)


def ticket_and_cycle(spark: SparkSession, path: str) -> DataFrame:
    return kpis.ticket_and_cycle(Context(spark, path).scoped_won)


def loss_reasons(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return kpis.loss_reasons(c.scoped, c.t.registry)


def comparable_ytd(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return kpis.comparable_ytd(c.scoped, c.t_instant)


def day_aligned_yoy(spark: SparkSession, path: str) -> DataFrame:
    return kpis.day_aligned_yoy(Context(spark, path).scoped)


def open_funnel_trend(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    positions = facts.fact_funnel_position(c.current, c.t.stage_trail, c.t.registry)
    spine = core.month_spine(c.current, config.SNAPSHOT_START, c.t_date)
    return kpis.open_funnel_trend(positions, spine)


def kpi_slices(spark: SparkSession, path: str) -> DataFrame:
    """Every cut (seller, customer, channel, partner) by every period (week, month, year)."""
    c = Context(spark, path)
    base = facts.with_canonical_customer(c.scoped_won, c.t.customer_accounts)
    return kpis.kpi_slices(base)


def kpi_slice(spark: SparkSession, path: str, cut: str = "seller",
              period: str = "month") -> DataFrame:
    c = Context(spark, path)
    base = facts.with_canonical_customer(c.scoped_won, c.t.customer_accounts)
    return kpis.kpi_slice(base, cut, period)


# ------------------------------------------------------------------ data-quality findings


def dq_sentinel_date(spark: SparkSession, path: str) -> DataFrame:
    return audit.dq_sentinel_date(Context(spark, path).scoped)


def dq_closed_before_created(spark: SparkSession, path: str) -> DataFrame:
    return audit.dq_closed_before_created(Context(spark, path).scoped)


def dq_zero_value(spark: SparkSession, path: str) -> DataFrame:
    return audit.dq_zero_value(Context(spark, path).scoped)


def dq_header_vs_items(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return audit.dq_header_vs_items(c.current, c.t.quote_lines)


def dq_duplicate_names(spark: SparkSession, path: str) -> DataFrame:
    return audit.dq_duplicate_names(Context(spark, path).t.customer_accounts)


def dq_address_gaps(spark: SparkSession, path: str) -> DataFrame:
    return audit.dq_address_gaps(Context(spark, path).t.customer_accounts)


def dq_free_text_partner(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return audit.dq_free_text_partner(c.scoped, c.t.registry)


def dq_won_without_steps(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return audit.dq_won_without_steps(c.scoped, c.t.quote_steps)


def dq_follow_up_adherence(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return audit.dq_follow_up_adherence(c.scoped, c.t.follow_ups, c.t.registry)


def dq_out_of_scope(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return audit.dq_out_of_scope(c.current, c.t.registry)


def dq_header_vs_trail(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return audit.dq_header_vs_trail(c.current, c.t.stage_trail)


def dq_commission_rate(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return audit.dq_commission_rate(c.current, c.t.commissions)


def dq_overdue_installments(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return audit.dq_overdue_installments(c.t.installments, c.t.payments, c.t_date)


def dq_text_amounts(spark: SparkSession, path: str) -> DataFrame:
    return audit.dq_text_amounts(Context(spark, path).t.quote_audit)


def dq_won_without_finance(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return audit.dq_won_without_finance(c.scoped, c.t.receivables, c.t.commissions)


def dq_site_work(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return audit.dq_site_work(c.t.site_surveys, c.t.installations)


def dq_catalog(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    t = c.t
    return audit.dq_catalog(
        c.current, c.t_instant, t.quote_lines, t.stage_trail, t.quote_steps, t.follow_ups,
        t.quote_audit, t.installments, t.payments, t.receivables, t.commissions,
        t.customer_accounts, t.registry,
    )


# ------------------------------------------------------------------ acceptance gate


def gate_volumes(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return gates.gate_volumes(c.scoped, c.t.quote_lines, c.t.quote_audit)


def gate_mature_conversion(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return gates.gate_mature_conversion(c.scoped, c.t_instant)


def gate_open_share(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return gates.gate_open_share(c.scoped, c.t_instant)


def gate_active_sellers(spark: SparkSession, path: str) -> DataFrame:
    return gates.gate_active_sellers(Context(spark, path).scoped)


def approx_active_sellers(spark: SparkSession, path: str) -> DataFrame:
    return gates.approx_active_sellers(Context(spark, path).scoped)


def gate_channel_mix(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return gates.gate_channel_mix(c.scoped, c.t.registry, c.t_instant)


def gate_seasonality(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return gates.gate_seasonality(c.scoped, c.t_instant)


def gate_ticket_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return gates.gate_ticket_percentiles(Context(spark, path).scoped)


def approx_ticket_percentiles(spark: SparkSession, path: str) -> DataFrame:
    return gates.approx_ticket_percentiles(Context(spark, path).scoped)


def gate_discount_commission(spark: SparkSession, path: str) -> DataFrame:
    return gates.gate_discount_commission(Context(spark, path).scoped)


def gate_days_to_close(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return gates.gate_days_to_close(c.scoped, c.t.stage_trail)


def gate_repeat_customers(spark: SparkSession, path: str) -> DataFrame:
    return gates.gate_repeat_customers(Context(spark, path).scoped)


def gate_defect_rates(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return gates.gate_defect_rates(c.scoped, c.t.follow_ups, c.t.quote_steps, c.t_instant)


def gate_business_integrity(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    t = c.t
    return gates.gate_business_integrity(
        c.current, t.quote_lines, t.stage_trail, t.receivables, t.commissions, c.t_instant
    )


def source_acceptance_gate(spark: SparkSession, path: str) -> DataFrame:
    """All 46 acceptance metrics judged against their configured ranges."""
    c = Context(spark, path)
    t = c.t
    metrics = gates.source_metrics(
        c.current, None, t.quote_lines, t.stage_trail, t.quote_steps, t.follow_ups,
        t.quote_audit, t.receivables, t.commissions, t.registry,
    )
    return gates.band_gate(metrics, gates.range_table(c.current, gates.source_ranges()))


def band_gate(spark: SparkSession, path: str) -> DataFrame:
    """Mature conversion per creation year judged against its configured ranges."""
    c = Context(spark, path)
    conv = gates.gate_mature_conversion(c.scoped, c.t_instant).select(
        F.concat(F.lit("conversion_"), F.col("year").cast("string")).alias("check"),
        F.col("conversion").alias("value"),
    )
    ranges = {f"conversion_{y}": v for y, v in config.MATURE_CONVERSION_RANGES.items()}
    return gates.band_gate(conv, gates.range_table(c.current, ranges))


# ------------------------------------------------------------------ layer checks


def _silver_lines(c: Context) -> DataFrame:
    return conform.silver_quote_lines(c.t.quote_lines, c.t.registry)


def silver_conservation(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    silver = layer_checks.silver_quotes(c.current, c.t.registry, c.t.stage_trail, c.t.quote_lines)
    return layer_checks.silver_conservation(c.t.quotes, silver, c.t.quote_lines, _silver_lines(c))


def silver_invariants(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return layer_checks.silver_invariants(
        c.current, c.t.stage_trail, c.t.commissions, c.t.customer_accounts
    )


def silver_rule_impact(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    t = c.t
    return layer_checks.silver_rule_impact(
        c.current, t.registry, t.stage_trail, t.quote_lines, t.quote_steps, t.quote_audit,
        t.installments, t.payments, t.commissions, t.customer_accounts, t.receivables,
    )


class Gold:
    """The star schema built from one data folder.

    With ``reuse`` the tables are cached on first use, so checks that read a fact many
    times do not rebuild it from the extracts each time. The cache is only a speed-up: a
    lost block is recomputed from lineage. Production runs read the written gold layer
    instead (``layers.gold_gate_on``).
    """

    def __init__(self, c: Context, reuse: bool = False):
        self.c = c
        t = c.t
        tables = {
            "fact_quote": build_fact_quote(c.spark, c.path),
            "fact_sale": build_fact_sale(c.spark, c.path),
            "fact_installment": build_fact_installment(c.spark, c.path),
            "fact_quote_item": facts.fact_quote_item(c.current, t.quote_lines, t.registry),
            "fact_commission": facts.fact_commission(c.current, t.commissions),
            "fact_follow_up": facts.fact_follow_up(c.current, t.follow_ups),
            "fact_funnel_position": facts.fact_funnel_position(c.current, t.stage_trail, t.registry),
            "dim_calendar": dimensions.dim_calendar(c.t_instant, session_df=c.current),
            "dim_customer": dimensions.dim_customer(t.customer_accounts, c.current, t.registry),
            "dim_seller": dimensions.dim_seller(t.registry),
            "dim_partner": dimensions.dim_partner(t.registry),
            "dim_channel": dimensions.dim_channel(t.registry),
            "dim_item": dimensions.dim_item(t.registry),
            "dim_value_band": dimensions.value_band_table(c.current),
            "dim_sla_band": dimensions.sla_band_table(c.current),
        }
        lookups = {
            "dim_branch": "branch", "dim_stage": "stage", "dim_loss_reason": "loss_reason",
            "dim_step_status": "step_type", "dim_room": "room",
            "dim_payment_method": "payment_method", "dim_item_category": "category",
        }
        stacked = dimensions.lookup_dimensions(t.registry)
        for name, kind in lookups.items():
            tables[name] = stacked.where(F.col("dimension") == kind).drop("dimension")
        for name, df in tables.items():
            setattr(self, name, df.cache() if reuse else df)

    def dimensions(self) -> dict[str, DataFrame]:
        return {k: v for k, v in vars(self).items() if k.startswith("dim_")}

    def facts(self) -> dict[str, DataFrame]:
        return {k: v for k, v in vars(self).items() if k.startswith("fact_")}


def gold_reconcile(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    g = Gold(c)
    return layer_checks.gold_reconcile(
        c.scoped, c.t.receivables, c.t.installments, c.t.quote_lines, c.t.commissions, g.fact_quote,
        g.fact_sale, g.fact_installment, g.fact_quote_item, g.fact_commission,
    )


def gold_grain(spark: SparkSession, path: str) -> DataFrame:
    g = Gold(Context(spark, path))
    return layer_checks.gold_grain(g.fact_quote, g.fact_sale, g.dim_customer, g.dim_calendar)


def orphans_of(g: Gold) -> DataFrame:
    return layer_checks.orphans_by_fact(g.facts(), g.dimensions())


def gold_orphans(spark: SparkSession, path: str) -> DataFrame:
    return orphans_of(Gold(Context(spark, path)))


def gold_snapshot_coherence(spark: SparkSession, path: str) -> DataFrame:
    g = Gold(Context(spark, path))
    return layer_checks.gold_snapshot_coherence(g.fact_quote, g.fact_funnel_position)


def gold_gate_checks(g: Gold) -> DataFrame:
    """All gold checks as ``group, check, value, ok``."""
    c = g.c
    rec = layer_checks.gold_reconcile(
        c.scoped, c.t.receivables, c.t.installments, c.t.quote_lines, c.t.commissions, g.fact_quote,
        g.fact_sale, g.fact_installment, g.fact_quote_item, g.fact_commission,
    )
    grain = layer_checks.gold_grain(g.fact_quote, g.fact_sale, g.dim_customer, g.dim_calendar)
    orph = orphans_of(g)
    snap = layer_checks.gold_snapshot_coherence(g.fact_quote, g.fact_funnel_position)
    cal = layer_checks.calendar_coverage(g.dim_calendar)
    bands = layer_checks.band_contiguity(g.dim_sla_band)
    conv = layer_checks.gold_conversion_bands(g.fact_quote)
    return (
        layer_checks.ok_rows(rec, "reconcile", F.col("check"), F.col("gold_value"))
        .unionByName(layer_checks.ok_rows(grain, "grain", F.col("table_name"), F.col("extra_rows")))
        .unionByName(layer_checks.ok_rows(
            orph, "orphans", F.concat_ws(".", "fact", "column"), F.col("orphans")))
        .unionByName(layer_checks.ok_rows(snap, "snapshot", F.col("check"), F.col("observed")))
        .unionByName(layer_checks.ok_rows(cal, "calendar", F.col("check"), F.col("observed")))
        .unionByName(layer_checks.ok_rows(bands, "bands", F.col("check"), F.col("observed")))
        .unionByName(layer_checks.ok_rows(conv, "conversion", F.col("check"), F.col("value")))
    )


def gold_gate(spark: SparkSession, path: str) -> DataFrame:
    return gold_gate_checks(Gold(Context(spark, path)))


# ------------------------------------------------------------------ model evaluation


def model_inventory(spark: SparkSession, path: str) -> DataFrame:
    return model.model_inventory(spark, path, layers.EXTRACTS)


def dimension_profile(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    t = c.t
    return model.dimension_profile(
        dimensions.dim_customer(t.customer_accounts, c.current, t.registry),
        dimensions.dim_seller(t.registry),
        dimensions.dim_partner(t.registry),
        dimensions.dim_channel(t.registry),
        dimensions.dim_calendar(c.t_instant, session_df=c.current),
    )


def channel_partner_split(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return model.channel_partner_split(c.scoped, c.t.registry)


def fact_grain_by_year(spark: SparkSession, path: str) -> DataFrame:
    return model.fact_grain_by_year(Context(spark, path).scoped_won)


def position_vs_current(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return model.position_vs_current(c.scoped, c.t.stage_trail, c.t.registry, c.t_date)


def kpi_differential_test(spark: SparkSession, path: str) -> DataFrame:
    """Ten KPIs from the star schema against the same KPIs from the extracts."""
    c = Context(spark, path)
    g = Gold(c)
    t = c.t
    gold = model.gold_kpis(g.fact_quote, g.fact_sale, g.fact_commission, g.fact_installment,
                           g.dim_channel, t.registry)
    source = model.source_kpis(t.quotes, t.stage_trail, t.commissions, t.receivables,
                               t.installments, t.registry)
    return model.keyed_reconcile(gold, source)



# ------------------------------------------------------------------ business rules


def point_in_time_state(spark: SparkSession, path: str, instant=None) -> DataFrame:
    """Quotes rewound to ``instant`` (default: one year before the as-of instant)."""
    c = Context(spark, path)
    at = c.t_instant - F.expr("INTERVAL 1 YEAR") if instant is None else time_literal(instant)
    return rules.point_in_time_state(c.current, c.t.stage_trail, at)


def quote_pricing(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return rules.quote_pricing(c.current, c.t.quote_lines)


def installment_schedule(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return rules.installment_schedule(c.scoped_won, c.t.registry)


def commission_accrual(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    t = c.t
    return rules.commission_accrual(c.scoped_won, t.receivables, t.installments, t.payments)


# ------------------------------------------------------------------ ingestion and sinks
#
# Sink jobs write under a fresh folder below the session's work root (see
# ``quoteflow.session.work_dir``) and return what they read back from storage.


def _as_of_id(c: Context) -> str:
    """Load or run id ``yyyyMMddTHHmmss`` of the as-of instant (one scalar to the driver)."""
    t = c.current.agg(F.max("created_at")).first()[0]
    return t.strftime("%Y%m%dT%H%M%S")


def _as_of_time(c: Context) -> dt.datetime:
    return c.current.agg(F.max("created_at")).first()[0]


def watermark_delta(spark: SparkSession, path: str, mark: int = 0) -> DataFrame:
    """Installments changed since ``mark``, up to the highest version present now.

    They are stored, then the new mark is recorded.
    """
    c, root = Context(spark, path), new_run_dir(spark, "delta")
    upper = ingest.highest_version(c.t.installments)
    out = os.path.join(root, "installments")
    ingest.watermark_delta(c.t.installments, mark, upper).write.parquet(out)
    stored = spark.read.schema(c.t.installments.schema).parquet(out)
    control = ingest.ControlTables(spark, os.path.join(root, "_control"))
    control.save_marks({"installments": ingest.next_mark(stored, mark)}, os.path.basename(root))
    return ingest.watermark_delta(stored, mark, upper)


def _split(c: Context):
    load = ingest.median_load_id(c.t.quotes)
    return ingest.split_at_load(c.t.quotes, load)


def merge_upsert(spark: SparkSession, path: str) -> DataFrame:
    """Upsert of the later quote loads into the snapshot of the earlier ones."""
    c = Context(spark, path)
    target, incoming = _split(c)
    store = buckets.BucketStore(spark, new_run_dir(spark, "merge_upsert"))
    ids = c.t.quotes.agg(F.min("id"), F.max("id")).first()
    snapshot = store.write(target, "before", None, buckets.span_for(*ids))
    return ingest.merge_into(store, snapshot, incoming, "after")[1]


def merge_counts(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    target, incoming = _split(c)
    received = incoming.select("id").distinct()
    merged = ingest.merge_upsert(target, incoming, "id")
    return ingest.merge_counts(merged, received)


def staging_incremental_load(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Mirrors every quote load into staging; one log row per load. A given ``root`` resumes."""
    loader = ingest.StagingLoader(spark, root or new_run_dir(spark, "staging"), "quotes")
    return loader.replay(Context(spark, path).t.quotes)


def staging_full_reload(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Rebuilds the quote mirror from nothing; returns the log entry."""
    c = Context(spark, path)
    loader = ingest.StagingLoader(spark, root or new_run_dir(spark, "staging"), "quotes")
    entry = loader.reload(c.t.quotes, f"reload-{uuid.uuid4().hex[:12]}", _as_of_time(c))
    names = ("rows_read", "inserted", "updated", "old_mark", "new_mark")
    return literal_table(spark, [tuple(entry[n] for n in names)], ", ".join(f"{n} bigint" for n in names))


BRONZE_TABLES = ("quote_lines", "stage_trail", "receivables", "installments", "customer_accounts")


def bronze_extract(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    root = new_run_dir(spark, "bronze")
    tables = {n: c.t.get(n) for n in BRONZE_TABLES}
    return ingest.bronze_extract(tables, root, _as_of_id(c))


def bronze_completeness(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return ingest.bronze_completeness(c.t.quotes, c.current)


def snapshot_write(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    out = os.path.join(new_run_dir(spark, "silver"), "quotes")
    return publish.snapshot_write(c.current, out, "quotes")


def fact_partition_write(spark: SparkSession, path: str) -> DataFrame:
    out = os.path.join(new_run_dir(spark, "gold"), "fact_quote")
    return publish.fact_partition_write(build_fact_quote(spark, path), out)


def publish_dimension(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    out = os.path.join(new_run_dir(spark, "served"), "dim_seller")
    return publish.publish_dimension(dimensions.dim_seller(c.t.registry), out, "dim_seller")


def _written_fact_quote(spark: SparkSession, path: str, root: str) -> DataFrame:
    """The quote fact as gold holds it: built once and read from storage."""
    gold = os.path.join(root, "gold", "fact_quote")
    publish.fact_partition_write(build_fact_quote(spark, path), gold)
    return spark.read.parquet(gold)


def publish_partitions(spark: SparkSession, path: str) -> DataFrame:
    root = new_run_dir(spark, "served")
    return publish.publish_partitions(_written_fact_quote(spark, path, root), os.path.join(root, "fact_quote"))


def partition_reconcile(spark: SparkSession, path: str) -> DataFrame:
    root = new_run_dir(spark, "served")
    gold, out = _written_fact_quote(spark, path, root), os.path.join(root, "fact_quote")
    publish.publish_partitions(gold, out)
    return publish.partition_reconcile(gold, spark.read.parquet(out))


def run_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Manifest of a bronze extraction at mark 0 of five tables (run id from T)."""
    c = Context(spark, path)
    root = new_run_dir(spark, "bronze")
    run_id = _as_of_id(c)
    at = _as_of_time(c)
    res = ingest.bronze_extract({n: c.t.get(n) for n in BRONZE_TABLES}, root, run_id)
    counts = res.select("table_name", F.col("rows_written").alias("rows"), "new_mark")
    return publish.run_manifest(counts, "bronze", run_id, at, at, os.path.join(root, "_control"))


def column_type_profile(spark: SparkSession, path: str) -> DataFrame:
    return publish.column_type_profile(Context(spark, path).t.follow_ups)


# ------------------------------------------------------------------ streaming


def stream_current_quotes(spark: SparkSession, path: str) -> DataFrame:
    root = new_run_dir(spark, "stream_current")
    q, log_path = streaming.run_current_quotes(spark, path, root, file_glob=None)
    return streaming.read_current(log_path, spark)


def stream_stage_counts(spark: SparkSession, path: str) -> DataFrame:
    root = new_run_dir(spark, "stream_stages")
    q, counts_path = streaming.run_stage_counts(spark, path, root, file_glob=None)
    return streaming.read_stage_counts(counts_path, spark)


# ------------------------------------------------------------------ layers


def silver_build(spark: SparkSession, path: str) -> DataFrame:
    out = os.path.join(new_run_dir(spark, "lake"), "silver")
    return layers.silver_build(Context(spark, path).t, out)


def gold_build(spark: SparkSession, path: str) -> DataFrame:
    return _gold_in(spark, path, new_run_dir(spark, "lake"))


def _gold_in(spark: SparkSession, path: str, root: str) -> DataFrame:
    silver_root = os.path.join(root, "silver")
    c = Context(spark, path)
    layers.silver_build(c.t, silver_root)
    return layers.gold_build(spark, silver_root, os.path.join(root, "gold"), _as_of_id(c),
                             _as_of_time(c))


def publish_star_schema(spark: SparkSession, path: str) -> DataFrame:
    """Builds the star schema, publishes all of it and reconciles the copy with gold."""
    root = new_run_dir(spark, "lake")
    built = _gold_in(spark, path, root)
    names = [r[0] for r in built.select("table_name").collect()]  # one per gold table
    return layers.publish_star_schema(spark, os.path.join(root, "gold"), os.path.join(root, "served"),
                                      names, _as_of_id(Context(spark, path)))


def staging_load_all(spark: SparkSession, path: str) -> DataFrame:
    """Mirrors all versioned tables in two runs: the source half-way through its versions, then now."""
    c, root = Context(spark, path), new_run_dir(spark, "staging")
    middle = {n: c.t.get(n).agg(F.floor((F.min("rv") + F.max("rv")) / 2)).first()[0] or 0
              for n in layers.VERSIONED}
    columns = ("table_name", "rows_read", "inserted", "updated", "old_mark", "new_mark")
    rows = [(run, *(e[k] for k in columns)) for run, upto in ((1, middle), (2, None))
            for e in layers.ingest_tables(c.t, root, f"run{run}", _as_of_time(c), upto)]
    return literal_table(spark, rows, "run int, table_name string, rows_read bigint, inserted bigint, "
                                      "updated bigint, old_mark bigint, new_mark bigint")


def daily_run(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    root = new_run_dir(spark, "daily")
    return layers.daily_run(spark, path, root, _as_of_id(c), _as_of_time(c))


def gold_changes(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    """Quotes whose gold row changed between two days of one warehouse.

    Day one sees the quote versions up to ``upto`` (by default the middle of the version range),
    day two all of them.
    """
    c, root = Context(spark, path), new_run_dir(spark, "days")
    now = _as_of_time(c)
    if upto is None:
        upto = c.t.quotes.agg(F.floor((F.min("rv") + F.max("rv")) / 2)).first()[0]
    fact, first_day = os.path.join(root, "gold", "fact_quote"), os.path.join(root, "fact_quote_before")
    for time, limit in ((now - dt.timedelta(days=1), {"quotes": upto}), (now, None)):
        for _, step in layers.layer_steps(spark, path, root, time.strftime("%Y%m%dT%H%M%S"), time, limit):
            step()
        if limit:  # the next day replaces gold
            spark.read.parquet(fact).select("sk_quote", "sk_stage", "gross", "net").write.parquet(first_day)
    return layers.quote_changes(spark.read.parquet(first_day), spark.read.parquet(fact))


def layer_views(spark: SparkSession, path: str) -> DataFrame:
    """Late post-sale steps per branch, asked in SQL over the views of a newly built warehouse."""
    c, root = Context(spark, path), new_run_dir(spark, "views")
    for _, step in layers.layer_steps(spark, path, root, _as_of_id(c), _as_of_time(c)):
        step()
    layers.open_views(spark, path, root)
    return spark.sql(layers.LATE_STEPS_BY_BRANCH)


# ------------------------------------------------------------------ further units


def typed_scan(spark: SparkSession, path: str) -> DataFrame:
    """The quote extract read under its declared schema (types never inferred)."""
    return Context(spark, path).t.quotes


def multi_load_scan(spark: SparkSession, path: str) -> DataFrame:
    """The quote log landed as one bronze folder per load, read back as one table."""
    c = Context(spark, path)
    root = new_run_dir(spark, "bronze_loads")
    _land_loads(c.t.quotes, root)
    return ingest.multi_load_scan(spark, root, "quotes")


def _land_loads(quotes: DataFrame, root: str) -> None:
    """Writes the quote log as one bronze folder per load."""
    # Rebalancing by load id gives each load few files; adaptive execution splits a load
    # that holds a large share of the rows across several tasks.
    (
        quotes.hint("rebalance", "load_id")
        .write.mode("overwrite")
        .partitionBy("load_id")
        .parquet(os.path.join(root, "quotes"))
    )


def bronze_compaction(spark: SparkSession, path: str, keep_days: int = compaction.KEEP_DAYS) -> DataFrame:
    """Old quote loads merged into one base; what the base and each later load hold."""
    root = new_run_dir(spark, "bronze_loads")
    _land_loads(Context(spark, path).t.quotes, root)
    log = compaction.CompactedLog(spark, root, "quotes")
    log.compact(keep_days)
    return log.parts()


def gold_close_coherence(spark: SparkSession, path: str) -> DataFrame:
    """Open quotes have close key -1 and closed quotes do not."""
    g = Gold(Context(spark, path))
    snap = layer_checks.gold_snapshot_coherence(g.fact_quote, g.fact_funnel_position)
    return snap.where(F.col("check").isin("open_close_key", "closed_close_key"))




def gold_conversion_bands(spark: SparkSession, path: str) -> DataFrame:
    """Mature conversion recomputed from the quote fact, judged against its ranges."""
    return layer_checks.gold_conversion_bands(build_fact_quote(spark, path))


def served_orphans(spark: SparkSession, path: str) -> DataFrame:
    """Publishes the star schema, then finds orphan keys in the published copy."""
    c = Context(spark, path)
    g = Gold(c)
    root = new_run_dir(spark, "served")
    tables = g.dimensions() | g.facts()
    jobs_ = {}
    for n, df in tables.items():
        if n.startswith("fact_"):
            jobs_[n] = lambda n=n, df=df: publish.fact_partition_write(df, os.path.join(root, n)).select(
                F.lit(n).alias("table_name"), F.col("rows").alias("rows_written"))
        else:
            jobs_[n] = lambda n=n, df=df: publish.snapshot_write(df, os.path.join(root, n), n)
    publish.write_all(jobs_).collect()
    served = layers.GoldTables(spark, root)
    return layer_checks.orphans_by_fact(
        *({n: getattr(served, n) for n in tables if n.startswith(kind)} for kind in ("fact_", "dim_")))


def quote_version_history(spark: SparkSession, path: str) -> DataFrame:
    return core.version_history(Context(spark, path).t.quotes)


def customer_referrals(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return kpis.customer_referrals(c.t.customer_accounts, c.scoped)


def quote_families(spark: SparkSession, path: str) -> DataFrame:
    return families.quote_families(Context(spark, path).current)


def partner_ticket_mix(spark: SparkSession, path: str) -> DataFrame:
    """Ticket sizes and conversion per partner, asked in SQL with the model's functions.

    In an open warehouse the same statement runs on the view ``s_quotes``.
    """
    open_functions(spark)
    quotes = Context(spark, path).current.withColumn("partner_text", conform.partner_text())
    return spark.sql(layers.PARTNER_TICKETS, quotes=quotes)


def calendar_lag_resolution(spark: SparkSession, path: str) -> DataFrame:
    """Days of the calendar whose keys one and two years back lead to no day."""
    return layer_checks.lag_resolution(dim_calendar(spark, path))


def rewind_all_tables(spark: SparkSession, path: str, instant: dt.datetime | None = None) -> DataFrame:
    """Nine tables written as they stood at ``instant``, and every quote's state then.

    The default is one calendar year before the as-of instant.
    """
    c = Context(spark, path)
    if instant is None:
        instant = c.current.agg(F.max("created_at") - F.expr("INTERVAL 1 YEAR")).first()[0] or dt.datetime(1900, 1, 1)
    at, root = time_literal(instant), new_run_dir(spark, "rewound")
    sources = {name: c.t.get(name) for name in rewind.TABLES} | {"quotes": c.current}
    tables = rewind.rewind_tables(sources, at)
    publish.write_all({name: lambda n=name, d=df: publish.snapshot_write(d, os.path.join(root, n), n)
                       for name, df in tables.items()})
    stored = {name: spark.read.schema(df.schema).parquet(os.path.join(root, name)) for name, df in tables.items()}
    return rewind.quote_states(stored, F.to_date(at))


def stream_staging(spark: SparkSession, path: str) -> DataFrame:
    """Staging mirrors of all versioned tables, fed from streams."""
    return stream_tables(spark, path, new_run_dir(spark, "streamed"), layers.VERSIONED)


def overdue_customers(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    t = c.t
    return finance.overdue_customers(c.scoped, t.receivables, t.installments, t.payments, t.customer_accounts, c.t_date)


def commission_settlement(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return finance.commission_settlement(commission_accrual(spark, path), c.t.commissions, c.t_date)


def product_margin(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return finance.product_margin(c.scoped, c.t.stage_trail, c.t.quote_lines, c.t.registry)


def conversion_cohorts(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return funnel.conversion_cohorts(c.scoped, c.t.stage_trail, c.t_date)


def stage_flow(spark: SparkSession, path: str) -> DataFrame:
    c = Context(spark, path)
    return funnel.stage_flow(c.scoped, c.t.stage_trail)
