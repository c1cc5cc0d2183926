"""Money questions: who owes, which commissions are off, which items earn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.operators import conform, core


def overdue_customers(scoped: DataFrame, receivables: DataFrame, installments: DataFrame, payments: DataFrame,
                      customers: DataFrame, t_date: Column) -> DataFrame:
    """Overdue balance, late interest and oldest debt per canonical customer.

    Part payments reduce the balance; interest is 1% per 30 days, pro rata by days.
    """
    paid = payments.groupBy(F.col("installment_id").alias("id")).agg(F.sum("amount").alias("_paid"))
    late = installments.where(~F.col("is_paid") & F.col("cancelled_on").isNull() & (F.col("due_on") < t_date))
    live = receivables.where("cancelled_on is null").select(F.col("id").alias("receivable_id"), "quote_id")
    canonical = conform.canonical_customers(customers).select(F.col("id").alias("customer_id"), "canonical_id")
    balance = (F.col("amount") - F.coalesce("_paid", F.lit(0))).cast("decimal(18,2)")
    owed = (
        late.join(paid, "id", "left").withColumn("balance", balance).where("balance > 0")
        .join(live, "receivable_id").join(scoped.select(F.col("id").alias("quote_id"), "customer_id"), "quote_id")
        .join(canonical, "customer_id", "left"))
    interest = F.round(F.col("balance") * F.datediff(t_date, "due_on") / F.lit(3000), 2)
    return owed.groupBy(F.coalesce("canonical_id", "customer_id").alias("sk_customer")).agg(
        F.count(F.lit(1)).alias("installments"), F.sum("balance").cast("decimal(18,2)").alias("balance"),
        F.sum(interest).cast("decimal(18,2)").alias("interest"), F.min("due_on").alias("oldest_due_on"),
    ).withColumn("days_late", F.datediff(t_date, "oldest_due_on"))


def commission_settlement(accrued: DataFrame, commissions: DataFrame, t_date: Column) -> DataFrame:
    """Earned against recorded commissions per quote and kind, with what is wrong between them."""
    earned = accrued.groupBy("quote_id", "kind").agg(
        F.sum("amount").alias("expected"), F.max("calculated_on").alias("_calculated"))
    booked = commissions.groupBy("quote_id", "kind").agg(
        F.sum("amount").alias("recorded"), F.sum(F.when(F.col("is_paid"), F.col("amount"))).alias("paid"))
    status = (
        F.when(F.col("recorded").isNull() & (F.col("_calculated") > t_date), "pending")
        .when(F.col("recorded").isNull(), "missing").when(F.col("expected").isNull(), "unfounded")
        .when(F.col("expected") != F.col("recorded"), "different").otherwise("ok"))
    return earned.join(booked, ["quote_id", "kind"], "full").select(
        "quote_id", "kind",
        *(F.coalesce(c, F.lit(0)).cast("decimal(18,2)").alias(c) for c in ("expected", "recorded", "paid")),
        status.alias("status"))


def product_margin(scoped: DataFrame, trail: DataFrame, lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Revenue after discounts, cost and margin of sold items per win year.

    A sale's net is spread over its lines by list value, each share rounded half up to cents. The
    shares are divided as whole cents, so rounding sees the exact quotient.
    """
    sales = core.with_win_date(scoped.where(core.is_won()), trail).select(
        F.col("id").alias("quote_id"), F.year("win_date").cast("int").alias("year"), "net_total")
    sold = lines.where("cancelled_at is null")
    totals = sold.groupBy("quote_id").agg(F.sum("line_total").alias("_list"))
    cents = {c: (F.col(c) * 100).cast("decimal(18,0)") for c in ("net_total", "line_total", "_list")}
    spread = sold.join(sales, "quote_id").join(totals, "quote_id").withColumns(
        {"_product": (cents["net_total"] * cents["line_total"]).cast("decimal(36,0)"), "_whole": cents["_list"]})
    net = F.expr("CASE WHEN _whole = 0 THEN 0 ELSE sign(_product) * sign(_whole) "
                 "* ((2 * abs(_product) + abs(_whole)) div (2 * abs(_whole))) END").cast("decimal(18,0)") / F.lit(100)
    names = conform.catalog_items(registry).select(F.col("id").alias("item_id"), F.col("name").alias("item_name"))
    items = spread.withColumn("_net", net.cast("decimal(18,2)")).groupBy(
        "year", F.col("catalog_item_id").alias("item_id")).agg(
        F.sum("quantity").cast("decimal(22,3)").alias("quantity"), F.sum("line_total").cast("decimal(22,2)").alias("list_value"),
        F.sum("_net").cast("decimal(22,2)").alias("net"), core.sum_or_zero("line_cost", "decimal(22,2)").alias("cost"))
    margin = (F.col("net") - F.col("cost")).cast("decimal(22,2)")
    return items.join(names, "item_id", "left").select(
        "year", "item_id", "item_name", "quantity", "list_value", "net", "cost", margin.alias("margin"),
        F.when(F.col("net") > 0, margin.cast("double") / F.col("net").cast("double")).alias("margin_share"))
