"""Silver conforming rules: flag bad rows, never drop or impute them.

Each function adds rule columns to the current rows of one source table. They all read the
current versions (``core.current_quotes`` and friends) and aggregate children to the
parent's grain before joining, so every join is one-to-one or many-to-one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow import config
from quoteflow.functions import normalize_name, parse_br_amount
from quoteflow.functions.columns import time_literal
from quoteflow.operators import core, matching

AMOUNT_FIELDS = ("net_total", "gross_total", "discount_total")


# ---------------------------------------------------------------- customers and addresses


def canonical_customers(customers: DataFrame) -> DataFrame:
    """``id, normalized_name, canonical_id, is_duplicate`` for every customer.

    The canonical id is the lowest id sharing the normalised name. It is computed by an
    aggregate joined back on the name rather than a window, so a very common (or blank)
    name is pre-aggregated on the map side and the join can be split by adaptive execution.
    """
    named = customers.select("id", normalize_name("name").alias("normalized_name"))
    canon = named.groupBy("normalized_name").agg(F.min("id").alias("canonical_id"))
    return named.join(canon, "normalized_name", "left").select(
        "id",
        "normalized_name",
        "canonical_id",
        (F.col("canonical_id") != F.col("id")).alias("is_duplicate"),
    )


def primary_address(addresses: Column) -> Column:
    """The customer's primary address (primary first, then lowest address_id); null if none.

    Chosen inside the row with array functions, so no shuffle is needed.
    """
    keyed = F.transform(
        addresses,
        lambda a: F.struct(
            (~F.coalesce(a["is_primary"], F.lit(False))).alias("not_primary"),
            a["address_id"].alias("address_id"),
            a.alias("address"),
        ),
    )
    return F.array_min(keyed)["address"]


def silver_customers(customers: DataFrame, match_on: Sequence[str] = ()) -> DataFrame:
    """Conformed customers: name key, canonical id, duplicate flag and primary geography."""
    return with_customer_rules(customers, match_on).select(
        "id",
        "normalized_name",
        "canonical_id",
        "is_duplicate",
        "district",
        "city",
        "state",
        "missing_district",
    )


def with_customer_rules(customers: DataFrame, match_on: Sequence[str] = ()) -> DataFrame:
    """Adds the name key, canonical id, duplicate flag and primary geography to customers.

    Customers are merged by name alone, or over the columns of ``match_on`` (see ``matching``).
    """
    named = customers.withColumns({"normalized_name": normalize_name("name"),
                                   "_a": primary_address(F.col("addresses"))})
    if match_on:
        found = matching.matched_accounts(customers, match_on)
        canon, on = found.select("id", F.col("matched_id").alias("canonical_id")), "id"
    else:
        canon, on = named.groupBy("normalized_name").agg(F.min("id").alias("canonical_id")), "normalized_name"
    return named.join(canon, on, "left").select(
        *customers.columns,
        "normalized_name",
        "canonical_id",
        (F.col("canonical_id") != F.col("id")).alias("is_duplicate"),
        F.col("_a.district").alias("district"),
        F.col("_a.city").alias("city"),
        F.col("_a.state").alias("state"),
        F.col("_a.district").isNull().alias("missing_district"),
    )


def silver_addresses(customers: DataFrame) -> DataFrame:
    """One row per stored address with missing-postcode and missing-district flags."""
    return customers.select(
        F.col("id").alias("customer_id"), F.explode("addresses").alias("a")
    ).select(
        F.col("a.address_id").alias("address_id"),
        "customer_id",
        F.col("a.kind").alias("kind"),
        F.col("a.district").alias("district"),
        F.col("a.city").alias("city"),
        F.col("a.state").alias("state"),
        F.col("a.postcode").alias("postcode"),
        F.col("a.is_primary").alias("is_primary"),
        F.col("a.postcode").isNull().alias("missing_postcode"),
        F.col("a.district").isNull().alias("missing_district"),
    )


# ---------------------------------------------------------------------------- quotes


def sentinel_close() -> Column:
    return F.col("closed_at") == time_literal(config.SENTINEL_CLOSE)


def closed_before_created() -> Column:
    s = time_literal(config.SENTINEL_CLOSE)
    return (F.col("closed_at") > s) & (F.col("closed_at") < F.col("created_at"))


def with_stage_group(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds ``stage_group`` (OPEN / WON / LOST) from the registry stages."""
    stages = core.registry_kind(registry, "stage").select(
        F.col("id").cast("smallint").alias("stage_id"), F.col("group_name").alias("stage_group")
    )
    return current.join(stages, "stage_id", "left")


def quote_scope_flags(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Stage group, in-scope flag and recorded close-date and zero-value flags."""
    return with_stage_group(current, registry).select(
        "id",
        "stage_group",
        core.in_scope_condition().alias("in_scope"),
        F.col("closed_at").alias("recorded_close"),
        sentinel_close().alias("sentinel_close"),
        closed_before_created().alias("closed_before_created"),
        (F.col("gross_total") == 0).alias("zero_value"),
    )


def close_date_from_trail(current: DataFrame, trail: DataFrame) -> DataFrame:
    """Close date from the first trail entry into won or lost, and days to close."""
    return core.with_close_at(current, trail).select("id", "close_at", "days_to_close")


def line_rollup(lines: DataFrame) -> DataFrame:
    """Active (uncancelled) lines per quote: ``quote_id, items_gross, items_cost, items``."""
    return (
        lines.where(F.col("cancelled_at").isNull())
        .groupBy("quote_id")
        .agg(
            F.sum("line_total").alias("items_gross"),
            F.sum(F.coalesce(F.col("line_cost"), F.lit(0))).alias("items_cost"),
            F.count(F.lit(1)).alias("items"),
        )
    )


def with_item_rollup(current: DataFrame, lines: DataFrame) -> DataFrame:
    """Adds the active-line totals, the mismatch flag and the margin to quotes."""
    roll = line_rollup(lines).select(
        F.col("quote_id").alias("id"),
        F.col("items_gross").alias("_g"),
        F.col("items_cost").alias("_c"),
        F.col("items").alias("_n"),
    )
    tol = F.lit(config.ITEM_TOLERANCE).cast("decimal(4,2)")
    gross = F.coalesce("_g", F.lit(0)).cast("decimal(18,2)")
    cost = F.coalesce("_c", F.lit(0)).cast("decimal(18,2)")
    return current.join(roll, "id", "left").select(
        *[F.col(c) for c in current.columns],
        gross.alias("items_gross"),
        cost.alias("items_cost"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("items"),
        (F.abs(F.col("gross_total") - gross) > tol).alias("items_mismatch"),
        (F.col("net_total") - cost).cast("decimal(18,2)").alias("margin"),
    )


def item_rollup(current: DataFrame, lines: DataFrame) -> DataFrame:
    return with_item_rollup(current, lines).select(
        "id", "items_gross", "items_cost", "items", "items_mismatch", "margin"
    )


def partner_text() -> Column:
    """Free-text referrer from the notes, or null when the notes are not a referral."""
    pattern = config.REFERRAL_PREFIX + r" ([^.]*)\."
    extracted = F.trim(F.regexp_extract(F.col("notes"), pattern, 1))
    return F.when(F.col("notes").startswith(config.REFERRAL_PREFIX), extracted)


def free_text_partner(current: DataFrame) -> DataFrame:
    return current.select("id", partner_text().alias("partner_text"))


def follow_up_count(current: DataFrame, follow_ups: DataFrame) -> DataFrame:
    return core.count_children(
        current.select("id"), "id", follow_ups, "quote_id", "follow_ups"
    )


def revision_filter() -> Column:
    return (
        (F.col("field") == "net_total")
        & F.col("new_value").isNotNull()
        & (F.col("new_value") != config.CREATION_MARKER)
    )


def revision_count(current: DataFrame, audit: DataFrame) -> DataFrame:
    return core.count_children(
        current.select("id"), "id", audit, "quote_id", "revisions", where=revision_filter()
    )


def current_step(current: DataFrame, steps: DataFrame, registry: DataFrame) -> DataFrame:
    """Name of the newest live post-sale step, and wins that have none."""
    return with_current_step(current.select("id", "stage_id"), steps, registry).drop("stage_id")


def with_current_step(current: DataFrame, steps: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds ``step_status`` and ``won_without_steps`` to quotes."""
    newest = (
        steps.where(F.col("cancelled_at").isNull())
        .groupBy(F.col("quote_id").alias("id"))
        .agg(F.max(F.struct("created_at", "id", "step_type_id")).alias("_s"))
        .select("id", F.col("_s.step_type_id").alias("step_type_id"))
    )
    types = core.registry_kind(registry, "step_type").select(
        F.col("id").cast("smallint").alias("step_type_id"), F.col("name").alias("_name")
    )
    named = newest.join(types, "step_type_id", "left").select(
        "id", F.lit(True).alias("_has"), "_name"
    )
    return current.join(named, "id", "left").select(
        *[F.col(c) for c in current.columns],
        F.when(F.col("_has"), F.coalesce("_name", F.lit("NOT DEFINED")))
        .otherwise(F.lit("NOT DEFINED"))
        .alias("step_status"),
        (core.is_won() & F.col("_has").isNull()).alias("won_without_steps"),
    )


def won_without_receivable(current: DataFrame, receivables: DataFrame) -> DataFrame:
    flagged = core.exists_flag(
        current.select("id", "stage_id"), "id", receivables, "quote_id", "_has_receivable"
    )
    return flagged.select(
        "id", (core.is_won() & ~F.col("_has_receivable")).alias("won_without_receivable")
    )


# ---------------------------------------------------------------------------- children


def catalog_items(registry: DataFrame) -> DataFrame:
    return core.registry_kind(registry, "catalog_item")


def silver_quote_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Lines with a known catalogue item, with cancelled flag, category and margin."""
    return with_line_rules(lines, registry).select("id", "quote_id", "cancelled", "category_id", "margin")


def with_line_rules(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds cancelled flag, category and margin to the lines with a known catalogue item."""
    items = catalog_items(registry).select(
        F.col("id").alias("catalog_item_id"), F.col("parent_id").alias("category_id")
    )
    return lines.join(items, "catalog_item_id").select(
        *[F.col(c) for c in lines.columns],
        F.col("cancelled_at").isNotNull().alias("cancelled"),
        "category_id",
        (F.col("line_total") - F.coalesce(F.col("line_cost"), F.lit(0)))
        .cast("decimal(15,2)")
        .alias("margin"),
    )


def late_steps(steps: DataFrame, registry: DataFrame, t_date: Column) -> DataFrame:
    """Steps finished after their deadline, or still open with the deadline before T."""
    known = with_step_rules(steps, registry, t_date).where("known_step")
    return known.select("id", "step_name", "step_order", "late")


def with_step_rules(steps: DataFrame, registry: DataFrame, t_date: Column) -> DataFrame:
    """Adds the step type's name and order, whether it is registered, and the late flag."""
    types = core.registry_kind(registry, "step_type").select(
        F.col("id").cast("smallint").alias("step_type_id"),
        F.col("name").alias("step_name"),
        F.col("sort_order").alias("step_order"),
        F.lit(True).alias("_known"),
    )
    late = F.col("cancelled_at").isNull() & (
        (F.col("finished_at").isNotNull() & (F.to_date("finished_at") > F.col("due_on")))
        | (F.col("finished_at").isNull() & (F.col("due_on") < t_date))
    )
    return steps.join(types, "step_type_id", "left").select(
        *[F.col(c) for c in steps.columns], "step_name", "step_order",
        F.coalesce("_known", F.lit(False)).alias("known_step"),
        F.coalesce(late, F.lit(False)).alias("late"),
    )


def audit_amounts(audit: DataFrame) -> DataFrame:
    """Old and new amounts parsed from the text of money-field audit rows."""
    return with_audit_amounts(audit).select("id", "old_amount", "new_amount")


def with_audit_amounts(audit: DataFrame) -> DataFrame:
    """Adds ``old_amount`` and ``new_amount`` to audit rows; null outside the money fields."""
    money = F.col("field").isin(*AMOUNT_FIELDS)
    return audit.select(
        *[F.col(c) for c in audit.columns],
        F.when(money, parse_br_amount("old_value")).alias("old_amount"),
        F.when(money, parse_br_amount("new_value")).alias("new_amount"),
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per installment: ``installment_id, first_paid_on, paid_total, payments``."""
    return payments.groupBy("installment_id").agg(
        F.min("paid_on").alias("first_paid_on"),
        F.sum("amount").cast("decimal(18,2)").alias("paid_total"),
        F.count(F.lit(1)).alias("payments"),
    )


def with_installment_status(
    installments: DataFrame, payments: DataFrame, t_date: Column
) -> DataFrame:
    """Adds first payment, amount paid, overdue flag and days late to installments."""
    paid = payment_rollup(payments).withColumnRenamed("installment_id", "id")
    overdue = (~F.col("is_paid")) & F.col("cancelled_on").isNull() & (F.col("due_on") < t_date)
    days_late = F.when(
        F.col("first_paid_on").isNotNull(),
        F.greatest(F.datediff("first_paid_on", "due_on"), F.lit(0)),
    ).cast("int")
    return installments.join(paid, "id", "left").withColumns(
        {"overdue": F.coalesce(overdue, F.lit(False)), "days_late": days_late}
    )


def installment_status(installments: DataFrame, payments: DataFrame, t_date: Column) -> DataFrame:
    return with_installment_status(installments, payments, t_date).select(
        "id", "first_paid_on", "paid_total", "overdue", "days_late"
    )


def expected_rate() -> Column:
    """The quote's agreed rate for the commission's kind; null for supervisors."""
    expr = None
    for kind, column in config.COMMISSION_RATE_COLUMNS.items():
        cond = F.col("kind") == kind
        expr = F.when(cond, F.col(column)) if expr is None else expr.when(cond, F.col(column))
    return expr.cast("decimal(5,2)")


def with_commission_variance(commissions: DataFrame, current: DataFrame) -> DataFrame:
    """Commissions of current quotes with expected rate, divergence flag and variance."""
    rates = current.select(
        F.col("id").alias("quote_id"), *config.COMMISSION_RATE_COLUMNS.values()
    )
    supervisor = F.col("kind") == config.SUPERVISOR_KIND
    joined = commissions.join(rates, "quote_id").withColumn("expected_rate", expected_rate())
    applied = (
        F.when(supervisor, F.col("rate"))
        .when(F.col("expected_rate").isNotNull(), F.col("expected_rate"))
        .otherwise(F.lit(0).cast("decimal(5,2)"))
    )
    return joined.withColumns(
        {
            "divergent": F.when(supervisor, F.lit(False)).otherwise(
                F.col("rate") != F.col("expected_rate")
            ),
            "variance": F.round(F.col("amount") - F.col("base") * applied / F.lit(100), 2).cast(
                "decimal(18,2)"
            ),
        }
    ).drop(*config.COMMISSION_RATE_COLUMNS.values())


def commission_variance(commissions: DataFrame, current: DataFrame) -> DataFrame:
    return with_commission_variance(commissions, current).select(
        "id", "expected_rate", "divergent", "variance"
    )
