"""Deterministic business rules: pricing, installment plans, commission accrual, rewind.

These are the rules a quoting system applies when it prices a quote, closes a sale and
accrues commissions, expressed as table jobs so they can be re-run over history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow import config
from quoteflow.operators import conform, core


def _dec(v: str, t: str = "decimal(5,2)") -> Column:
    return F.lit(v).cast(t)


def point_in_time_state(current: DataFrame, trail: DataFrame, instant: Column) -> DataFrame:
    """Quotes as they stood at ``instant``: later quotes dropped, later timestamps blanked.

    The stage is that of the latest trail entry at or before the instant (latest
    ``entered_at``, then highest id).
    """
    at = trail.where(F.col("entered_at") <= instant)
    last = at.groupBy(F.col("quote_id").alias("id")).agg(
        F.max(F.struct("entered_at", "id", "stage_id")).alias("_l")
    ).select("id", F.col("_l.stage_id").alias("stage_at"))
    q = current.where(F.col("created_at") <= instant).select("id", "closed_at", "cancelled_at")
    return q.join(last, "id", "left").select(
        "id",
        "stage_at",
        F.when(F.col("closed_at") <= instant, F.col("closed_at")).alias("closed_at"),
        F.when(F.col("cancelled_at") <= instant, F.col("cancelled_at")).alias("cancelled_at"),
        F.coalesce(F.col("stage_at").isin(*config.OPEN_STAGES), F.lit(False)).alias("is_open_at"),
    )


def seller_rate_for(discount_pct: Column) -> Column:
    """Seller commission rate tier set by the discount percentage."""
    expr = None
    for upper, rate in config.SELLER_RATE_TIERS:
        cond = discount_pct <= F.lit(upper).cast("decimal(5,2)")
        expr = F.when(cond, _dec(rate)) if expr is None else expr.when(cond, _dec(rate))
    return expr.otherwise(_dec(config.SELLER_RATE_ABOVE))


def quote_pricing(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Gross from active lines, discount, net and the seller commission they imply."""
    q = conform.with_item_rollup(current.select("id", "discount_pct", "gross_total", "net_total"), lines)
    gross = F.col("items_gross").cast("decimal(18,2)")
    discount = F.round(gross * F.col("discount_pct") / F.lit(100), 2).cast("decimal(18,2)")
    rate = seller_rate_for(F.col("discount_pct"))
    return (
        q.select("id", gross.alias("gross"), discount.alias("discount"), rate.alias("seller_rate"))
        .withColumn("net", (F.col("gross") - F.col("discount")).cast("decimal(18,2)"))
        .withColumn(
            "seller_commission",
            F.round(F.col("net") * F.col("seller_rate") / F.lit(100), 2).cast("decimal(18,2)"),
        )
        .select("id", "gross", "discount", "net", "seller_rate", "seller_commission")
    )


def installment_schedule(scoped_won: DataFrame, registry: DataFrame) -> DataFrame:
    """Installments of each sale with a win date and a known plan.

    One part takes the whole net; otherwise the first is the down payment, the middle parts
    are equal rounded shares of the rest and the last takes the remainder, so the parts add
    up exactly to the net. Part i is due ``3 + 30 (i - 1)`` days after the win.
    """
    plans = core.registry_kind(registry, "plan").select(
        F.col("id").cast("smallint").alias("plan_id"), F.col("sort_order").cast("int").alias("n")
    )
    sales = scoped_won.where(core.is_won() & F.col("win_date").isNotNull()).join(
        plans.where("n > 0"), "plan_id")
    net = F.col("net_total")
    first = F.round(net * _dec(config.DOWN_PAYMENT_PCT) / F.lit(100), 2)
    middle = F.round((net - first) / (F.col("n") - 1), 2)
    parts = sales.select(
        F.col("id").alias("quote_id"),
        "net_total",
        "n",
        "win_date",
        F.when(F.col("n") > 1, first).alias("_first"),
        F.when(F.col("n") > 1, middle).alias("_middle"),
        F.explode(F.sequence(F.lit(1), F.col("n"))).alias("number"),
    )
    i = F.col("number")
    amount = (
        F.when(F.col("n") == 1, F.col("net_total"))
        .when(i == 1, F.col("_first"))
        .when(i < F.col("n"), F.col("_middle"))
        .otherwise(F.col("net_total") - F.col("_first") - F.col("_middle") * (F.col("n") - 2))
    )
    due = F.date_add(
        "win_date", F.lit(config.FIRST_DUE_DAYS) + F.lit(config.INSTALLMENT_INTERVAL_DAYS) * (i - 1)
    )
    return parts.select(
        "quote_id",
        i.cast("int").alias("number"),
        amount.cast("decimal(14,2)").alias("amount"),
        due.alias("due_on"),
    )


def first_payment_per_quote(receivables: DataFrame, installments: DataFrame,
                            payments: DataFrame) -> DataFrame:
    """Earliest payment over all installments of all receivables of a quote."""
    paid = payments.groupBy("installment_id").agg(F.min("paid_on").alias("_p"))
    inst = installments.select(F.col("id").alias("installment_id"), "receivable_id").join(
        paid, "installment_id"
    )
    recv = receivables.select(F.col("id").alias("receivable_id"), "quote_id")
    return inst.join(recv, "receivable_id").groupBy(F.col("quote_id").alias("id")).agg(
        F.min("_p").alias("first_payment")
    )


def commission_accrual(scoped_won: DataFrame, receivables: DataFrame,
                       installments: DataFrame, payments: DataFrame) -> DataFrame:
    """One commission row per beneficiary of each sale with a positive rate.

    Accrues in the win month, is calculated on the first day of the next month and is paid
    30 days after the later of that day and the sale's first payment.
    """
    sales = scoped_won.where(core.is_won() & F.col("win_date").isNotNull())
    sales = sales.join(first_payment_per_quote(receivables, installments, payments), "id", "left")
    beneficiaries = F.array(
        F.struct(F.lit("SELLER").alias("kind"), F.col("seller_rate").alias("rate")),
        F.struct(
            F.lit("PARTNER").alias("kind"),
            F.when(F.col("partner_id").isNotNull(), F.col("partner_rate")).alias("rate"),
        ),
        F.struct(
            F.lit("DESIGNER").alias("kind"),
            F.when(F.col("designer_id").isNotNull(), _dec(config.DESIGNER_RATE)).alias("rate"),
        ),
        F.struct(
            F.lit("SUPERVISOR").alias("kind"),
            F.when(F.col("supervisor_id").isNotNull(), _dec(config.SUPERVISOR_RATE)).alias("rate"),
        ),
    )
    rows = sales.select(
        F.col("id").alias("quote_id"), "net_total", "win_date", "first_payment",
        F.inline(beneficiaries),
    ).where(F.col("rate") > 0)
    calculated = F.add_months(F.trunc("win_date", "month"), 1)
    return rows.select(
        "quote_id",
        "kind",
        F.col("rate").cast("decimal(5,2)").alias("rate"),
        F.round(F.col("net_total") * F.col("rate") / F.lit(100), 2).cast("decimal(14,2)").alias("amount"),
        F.date_format("win_date", "yyyy-MM").alias("accrual_month"),
        calculated.alias("calculated_on"),
        F.when(
            F.col("first_payment").isNotNull(),
            F.date_add(F.greatest(calculated, F.col("first_payment")), config.COMMISSION_PAY_DELAY_DAYS),
        ).alias("paid_on"),
    )
