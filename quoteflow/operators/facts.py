"""Gold facts: one grain each, in-scope quotes only, additive 0/1 flags, keyed to dimensions.

Every fact takes the *current* quotes (one row per id, all types) so that the as-of instant
T is the same for every fact, and keeps only in-scope quotes itself. Children are reduced
to the fact's grain before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow import config
from quoteflow.functions import date_key, partner_key, value_band
from quoteflow.operators import conform, core


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0).cast("int")


def _key(c: str) -> Column:
    return F.coalesce(F.col(c).cast("bigint"), F.lit(-1).cast("bigint"))


def with_canonical_customer(df: DataFrame, customers: DataFrame,
                            customer_col: str = "customer_id") -> DataFrame:
    """Adds ``sk_customer``: the canonical id of the quote's customer (-1 if unknown)."""
    return with_customer_key(df, conform.canonical_customers(customers), customer_col)


def with_customer_key(df: DataFrame, canonical: DataFrame,
                      customer_col: str = "customer_id") -> DataFrame:
    """Adds ``sk_customer`` from customers whose ``canonical_id`` is known already."""
    canon = canonical.select(
        F.col("id").alias(customer_col), F.col("canonical_id").alias("_canonical")
    )
    return df.join(canon, customer_col, "left").select(
        *[F.col(c) for c in df.columns],
        F.coalesce("_canonical", F.lit(-1).cast("bigint")).alias("sk_customer"),
    )


# ------------------------------------------------------------------------------ quote


def fact_quote(
    current: DataFrame,
    trail: DataFrame,
    lines: DataFrame,
    follow_ups: DataFrame,
    audit: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """One row per in-scope quote with keys, amounts, counts and 0/1 flags."""
    q = core.in_scope(current)
    q = core.with_close_at(q, trail)
    q = conform.with_item_rollup(q, lines)
    q = core.count_children(q, "id", follow_ups, "quote_id", "follow_ups")
    q = core.count_children(q, "id", audit, "quote_id", "revisions", where=conform.revision_filter())
    return quote_fact(with_canonical_customer(q, customers))


def quote_fact(q: DataFrame) -> DataFrame:
    """The quote fact from in-scope quotes that hold their conformed columns and ``sk_customer``."""
    # First in-scope quote of each canonical customer by (created_at, id): an aggregate
    # joined back, so one customer with very many quotes is combined on the map side.
    first = q.groupBy("sk_customer").agg(F.min(F.struct("created_at", "id")).alias("_first"))
    q = q.join(first, "sk_customer", "left")
    repeat = F.struct("created_at", "id") != F.col("_first")
    corrected = conform.sentinel_close() | (F.col("closed_at") < F.col("created_at"))
    zero = F.lit(0).cast("decimal(14,2)")
    return q.select(
        F.year("created_at").cast("int").alias("year"),
        F.col("id").alias("sk_quote"),
        date_key("created_at").alias("sk_created_date"),
        date_key("close_at").alias("sk_close_date"),
        F.col("branch_id").cast("bigint").alias("sk_branch"),
        F.col("seller_id").alias("sk_seller"),
        "sk_customer",
        _key("channel_id").alias("sk_channel"),
        partner_key().alias("sk_partner"),
        F.col("stage_id").cast("bigint").alias("sk_stage"),
        _key("loss_reason_id").alias("sk_loss_reason"),
        value_band("gross_total").alias("sk_value_band"),
        _key("designer_id").alias("sk_designer"),
        "items",
        F.col("gross_total").alias("gross"),
        F.col("discount_total").alias("discount"),
        F.col("net_total").alias("net"),
        F.col("items_cost").alias("cost"),
        "margin",
        F.coalesce("seller_commission", zero).alias("seller_commission"),
        F.coalesce("partner_commission", zero).alias("partner_commission"),
        F.coalesce("designer_commission", zero).alias("designer_commission"),
        "days_to_close",
        "follow_ups",
        "revisions",
        _flag(core.is_won()).alias("is_won"),
        _flag(core.is_lost()).alias("is_lost"),
        _flag(core.is_open()).alias("is_open"),
        _flag(core.is_closed()).alias("is_closed"),
        _flag(F.col("gross_total") == 0).alias("is_zero_value"),
        _flag(F.col("items_mismatch")).alias("has_item_mismatch"),
        _flag(corrected).alias("date_corrected"),
        _flag(repeat).alias("is_repeat"),
        _flag(F.col("partner_id").isNotNull()).alias("has_partner"),
    )


# ------------------------------------------------------------------------------ sale


def sale_collections(receivables: DataFrame, inst: DataFrame) -> DataFrame:
    """Per quote, over live receivables: first payment, received, installments, overdue.

    ``inst`` holds the installments with their payment status.
    """
    live = receivables.where(F.col("cancelled_on").isNull()).select(
        F.col("id").alias("receivable_id"), "quote_id"
    )
    return (
        inst.join(live, "receivable_id")
        .groupBy(F.col("quote_id").alias("id"))
        .agg(
            F.min("first_paid_on").alias("first_payment"),
            F.sum("paid_total").alias("amount_received"),
            F.count_distinct("id").alias("installments"),
            F.count_distinct(F.when(F.col("overdue"), F.col("id"))).alias("overdue_installments"),
        )
    )


def fact_sale(
    current: DataFrame,
    trail: DataFrame,
    lines: DataFrame,
    receivables: DataFrame,
    installments: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    t_date: Column | None = None,
) -> DataFrame:
    """One row per in-scope won quote, by win year, with ratios and collections.

    ``t_date`` defaults to the as-of date of ``current``.
    """
    t_date = t_date if t_date is not None else core.as_of_date(current)
    q = core.in_scope(current).where(core.is_won())
    q = core.with_close_at(q, trail)
    q = conform.with_item_rollup(q, lines)
    q = with_canonical_customer(q, customers)
    q = core.exists_flag(q, "id", receivables, "quote_id", "_has_receivable")
    q = q.withColumn("won_without_receivable", ~F.col("_has_receivable"))
    return sale_fact(q, receivables, conform.with_installment_status(installments, payments, t_date))


def sale_fact(q: DataFrame, receivables: DataFrame, inst: DataFrame) -> DataFrame:
    """The sale fact from won in-scope quotes and installments that hold their conformed columns."""
    q = q.join(sale_collections(receivables, inst), "id", "left")
    zero = F.lit(0)
    total_commission = (
        F.coalesce("seller_commission", zero)
        + F.coalesce("partner_commission", zero)
        + F.coalesce("designer_commission", zero)
    )
    return q.select(
        F.year("close_at").cast("int").alias("year"),
        F.col("id").alias("sk_quote"),
        date_key("close_at").alias("sk_win_date"),
        date_key("created_at").alias("sk_created_date"),
        date_key("first_payment").alias("sk_first_payment_date"),
        F.col("seller_id").alias("sk_seller"),
        "sk_customer",
        _key("channel_id").alias("sk_channel"),
        partner_key().alias("sk_partner"),
        _key("payment_method_id").alias("sk_payment_method"),
        F.col("gross_total").alias("gross"),
        F.col("net_total").alias("net"),
        "margin",
        F.when(F.col("gross_total") > 0, F.col("net_total").cast("double") / F.col("gross_total").cast("double")).alias("net_over_gross"),
        F.when(F.col("net_total") > 0, F.col("margin").cast("double") / F.col("net_total").cast("double")).alias("margin_over_net"),
        total_commission.cast("decimal(16,2)").alias("total_commission"),
        F.coalesce("amount_received", zero).cast("decimal(18,2)").alias("amount_received"),
        F.coalesce("installments", zero).cast("bigint").alias("installments"),
        F.coalesce("overdue_installments", zero).cast("bigint").alias("overdue_installments"),
        _flag(F.col("won_without_receivable")).alias("no_receivable"),
        _flag(F.col("gross_total") == 0).alias("is_zero_value"),
        _flag(F.col("partner_id").isNotNull()).alias("has_partner"),
    )


# ------------------------------------------------------------------------------ commission


def fact_commission(current: DataFrame, commissions: DataFrame) -> DataFrame:
    """One row per commission of an in-scope quote, by accrual year."""
    scoped = core.in_scope(current)
    return commission_fact(conform.with_commission_variance(commissions, scoped))


def commission_fact(c: DataFrame) -> DataFrame:
    """The commission fact from in-scope commissions with their expected rate and variance."""
    supervisor = F.col("kind") == config.SUPERVISOR_KIND
    divergent = (~supervisor) & F.col("expected_rate").isNotNull() & (
        F.col("rate") != F.col("expected_rate")
    )
    return c.select(
        F.substring("accrual_month", 1, 4).cast("int").alias("year"),
        F.col("id").alias("sk_commission"),
        F.col("quote_id").alias("sk_quote"),
        "accrual_month",
        date_key(F.to_date(F.concat("accrual_month", F.lit("-01")))).alias("sk_accrual_date"),
        date_key("calculated_on").alias("sk_calculated_date"),
        date_key("paid_on").alias("sk_paid_date"),
        "kind",
        _key("user_id").alias("sk_seller"),
        _key("partner_id").alias("sk_partner"),
        "rate",
        "expected_rate",
        "base",
        "amount",
        "variance",
        _flag(F.col("is_paid")).alias("is_paid"),
        _flag(divergent).alias("is_divergent"),
    )


# ------------------------------------------------------------------------------ line item


def fact_quote_item(current: DataFrame, lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Every line of an in-scope quote with a known catalogue item, cancelled ones flagged."""
    items = conform.catalog_items(registry).select(
        F.col("id").alias("catalog_item_id"), F.col("parent_id").alias("category_id")
    )
    return quote_item_fact(core.in_scope(current), lines.join(items, "catalog_item_id"))


def quote_item_fact(scoped: DataFrame, lines: DataFrame) -> DataFrame:
    """The line fact from in-scope quotes and lines that hold their ``category_id``."""
    quotes = scoped.select(
        F.col("id").alias("quote_id"),
        F.col("created_at").alias("_created"),
        "branch_id",
        "seller_id",
        "channel_id",
        "stage_id",
    )
    cost = F.coalesce(F.col("line_cost"), F.lit(0)).cast("decimal(14,2)")
    return (
        lines.join(quotes, "quote_id")
        .select(
            F.year("_created").cast("int").alias("year"),
            F.col("id").alias("sk_quote_item"),
            F.col("quote_id").alias("sk_quote"),
            date_key("_created").alias("sk_created_date"),
            F.col("catalog_item_id").alias("sk_item"),
            F.col("category_id").alias("sk_category"),
            _key("room_id").alias("sk_room"),
            F.col("branch_id").cast("bigint").alias("sk_branch"),
            F.col("seller_id").alias("sk_seller"),
            _key("channel_id").alias("sk_channel"),
            F.col("stage_id").cast("bigint").alias("sk_stage"),
            "quantity",
            "unit_price",
            "line_total",
            cost.alias("cost"),
            (F.col("line_total") - cost).cast("decimal(15,2)").alias("margin"),
            _flag(F.col("cancelled_at").isNotNull()).alias("is_cancelled"),
            _flag(core.is_won()).alias("is_won"),
        )
    )


# ------------------------------------------------------------------------------ installment


def fact_installment(
    current: DataFrame,
    receivables: DataFrame,
    installments: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    t_date: Column | None = None,
) -> DataFrame:
    """Every live installment of an in-scope quote, by due year.

    ``t_date`` defaults to the as-of date of ``current``.
    """
    t_date = t_date if t_date is not None else core.as_of_date(current)
    quotes = with_canonical_customer(
        core.in_scope(current).select("id", "customer_id", "seller_id", "branch_id"), customers
    )
    return installment_fact(quotes, receivables,
                            conform.with_installment_status(installments, payments, t_date))


def installment_fact(quotes: DataFrame, receivables: DataFrame, inst: DataFrame) -> DataFrame:
    """The installment fact from in-scope quotes with ``sk_customer`` and installments with status."""
    quotes = quotes.select(F.col("id").alias("quote_id"), "sk_customer", "seller_id", "branch_id")
    recv = receivables.select(
        F.col("id").alias("receivable_id"),
        "quote_id",
        F.col("payment_method_id").alias("_method"),
        "installment_count",
    )
    return (
        inst.where(F.col("cancelled_on").isNull()).join(recv, "receivable_id")
        .join(quotes, "quote_id")
        .select(
            F.year("due_on").cast("int").alias("year"),
            F.col("id").alias("sk_installment"),
            F.col("quote_id").alias("sk_quote"),
            date_key("due_on").alias("sk_due_date"),
            date_key("first_paid_on").alias("sk_payment_date"),
            _key("_method").alias("sk_payment_method"),
            "sk_customer",
            F.col("seller_id").alias("sk_seller"),
            F.col("branch_id").cast("bigint").alias("sk_branch"),
            "number",
            "installment_count",
            "amount",
            F.coalesce("paid_total", F.lit(0)).cast("decimal(18,2)").alias("amount_paid"),
            _flag(F.col("is_paid")).alias("is_paid"),
            _flag(F.col("overdue")).alias("is_overdue"),
            F.coalesce("days_late", F.lit(0)).cast("int").alias("days_late"),
        )
    )


# ------------------------------------------------------------------------------ follow-up


def fact_follow_up(current: DataFrame, follow_ups: DataFrame) -> DataFrame:
    """One row per contact on an in-scope quote, credited to the contact's author."""
    quotes = core.in_scope(current).select(
        F.col("id").alias("quote_id"), "branch_id", "channel_id"
    )
    return follow_ups.join(quotes, "quote_id").select(
        F.year("contacted_at").cast("int").alias("year"),
        F.col("id").alias("sk_follow_up"),
        F.col("quote_id").alias("sk_quote"),
        date_key("contacted_at").alias("sk_date"),
        F.col("user_id").alias("sk_seller"),
        F.col("branch_id").cast("bigint").alias("sk_branch"),
        _key("channel_id").alias("sk_channel"),
        "contact_type",
        _flag(F.col("next_contact_on").isNotNull()).alias("has_next_contact"),
        F.lit(1).alias("contacts"),
    )


# ------------------------------------------------------------------------------ site work


def _site_quotes(current: DataFrame) -> DataFrame:
    return core.in_scope(current).select(
        F.col("id").alias("quote_id"), F.col("branch_id").cast("bigint").alias("sk_branch"),
        F.col("seller_id").alias("sk_seller"), F.to_date("created_at").alias("_created"))


def fact_site_survey(current: DataFrame, surveys: DataFrame) -> DataFrame:
    """One row per measuring visit of an in-scope quote, double bookings included."""
    return surveys.join(_site_quotes(current), "quote_id").select(
        F.year("scheduled_at").cast("int").alias("year"), F.col("id").alias("sk_survey"),
        F.col("quote_id").alias("sk_quote"), date_key("scheduled_at").alias("sk_scheduled_date"),
        date_key("done_at").alias("sk_done_date"), "surveyor_id", "sk_branch", "sk_seller",
        F.datediff(F.to_date("done_at"), "_created").alias("days_to_survey"),
        _flag(F.col("done_at").isNotNull()).alias("is_done"), _flag(F.col("is_repeat")).alias("is_repeat"))


def fact_site_installation(current: DataFrame, installations: DataFrame) -> DataFrame:
    """One row per installation job of an in-scope quote; a quote may have several."""
    return installations.join(_site_quotes(current), "quote_id").select(
        F.year("planned_on").cast("int").alias("year"), F.col("id").alias("sk_installation"),
        F.col("quote_id").alias("sk_quote"), date_key("planned_on").alias("sk_planned_date"),
        date_key("started_on").alias("sk_start_date"), date_key("finished_on").alias("sk_finish_date"),
        date_key("approved_on").alias("sk_approved_date"), "installer_id", "sk_branch", "sk_seller",
        F.datediff("started_on", "planned_on").alias("start_delay"),
        _flag(F.col("finished_on").isNotNull()).alias("is_finished"),
        _flag(F.col("has_problem")).alias("has_problem"), _flag(F.col("approved")).alias("is_approved"))


# ------------------------------------------------------------------------------ funnel


FUNNEL_KEYS = ("sk_branch", "sk_seller", "sk_channel", "sk_partner", "sk_stage")


def _funnel_keys() -> list[Column]:
    """The funnel group of a quote's trail entry."""
    return [
        F.col("branch_id").cast("bigint").alias("sk_branch"),
        F.col("seller_id").alias("sk_seller"),
        _key("channel_id").alias("sk_channel"),
        partner_key().alias("sk_partner"),
        F.col("trail_stage").cast("bigint").alias("sk_stage"),
    ]


def month_index(d: Column, start) -> Column:
    s = F.lit(start).cast("date")
    return (F.year(d) - F.year(s)) * 12 + F.month(d) - F.month(s)


def stage_intervals(current_in_scope: DataFrame, trail: DataFrame, t_date: Column,
                    start=config.SNAPSHOT_START) -> DataFrame:
    """Each trail row of an in-scope quote as a half-open range of position months.

    A trail row holds from the later of its entry date and the quote's creation date until
    the entry date of the quote's next row (by entered_at, then id). Months are indexed
    from ``start``; position date of month m is its last day, except that T's month uses T.
    Returns the quote columns plus ``stage_id, m_from, m_to`` with ``m_from < m_to``.
    """
    last = month_index(t_date, start)

    def first_month_on_or_after(d: Column) -> Column:
        idx = month_index(d, start)
        idx = F.when(d.isNull(), last + 1).when((idx == last) & (d > t_date), last + 1).otherwise(idx)
        return F.least(F.greatest(idx, F.lit(0)), last + 1)

    # Of a quote's dated rows that first hold in the same position month, all but the last
    # are superseded before that month's position date and never hold. Keeping the last one
    # per (quote, month) is a partial aggregate, combined before the shuffle, so the window
    # below sees at most one dated row per quote and month even for a quote with a huge
    # trail. Undated rows sort first and pass through unchanged.
    entry = F.to_date("entered_at")
    dated = (
        trail.where(F.col("entered_at").isNotNull())
        .groupBy("quote_id", first_month_on_or_after(entry).alias("_m"))
        .agg(F.max(F.struct("entered_at", "id", "stage_id")).alias("_last"))
        .select("quote_id", "_last.*")
    )
    undated = trail.where(F.col("entered_at").isNull()).select(
        "quote_id", "entered_at", "id", "stage_id"
    )
    w = Window.partitionBy("quote_id").orderBy("entered_at", "id")
    rows = dated.unionByName(undated).select(
        "quote_id",
        F.col("stage_id").alias("trail_stage"),
        entry.alias("entry_date"),
        F.lead(entry).over(w).alias("next_date"),
    )
    q = current_in_scope.withColumnRenamed("id", "quote_id")
    joined = rows.join(q, "quote_id")
    start_date = F.greatest(F.col("entry_date"), F.to_date("created_at"))
    return (
        joined.withColumn("m_from", first_month_on_or_after(start_date))
        .withColumn("m_to", first_month_on_or_after(F.col("next_date")))
        .where(F.col("m_from") < F.col("m_to"))
    )


def fact_funnel_position(current: DataFrame, trail: DataFrame, registry: DataFrame,
                         start=config.SNAPSHOT_START) -> DataFrame:
    """Month-end funnel snapshot aggregated by branch, seller, channel, partner and stage.

    Instead of pairing every month with every earlier trail row, each trail row emits +1 at
    the month it starts to hold and -1 at the month it stops; a running sum per group then
    gives the level at every month. Work grows with the number of trail rows and with the
    output, not with quotes x months.
    """
    t_date = core.as_of_date(current)
    scoped = core.in_scope(current).select(
        "id", "created_at", "branch_id", "seller_id", "channel_id", "partner_id", "notes",
        "gross_total", "net_total",
    )
    iv = stage_intervals(scoped, trail, t_date, start)
    base = iv.select(*_funnel_keys(), "m_from", "m_to", "gross_total", "net_total")
    last = month_index(t_date, start)
    plus = base.select(*FUNNEL_KEYS, F.col("m_from").alias("m"), F.lit(1).alias("dq"),
                       F.col("gross_total").alias("dg"), F.col("net_total").alias("dn"))
    minus = base.where(F.col("m_to") <= last).select(
        *FUNNEL_KEYS, F.col("m_to").alias("m"), F.lit(-1).alias("dq"),
        (-F.col("gross_total")).alias("dg"), (-F.col("net_total")).alias("dn"),
    )
    levels = month_levels(plus.unionByName(minus), last).where(F.col("quotes") > 0)
    return position_rows(levels, t_date, registry, start)


def month_levels(changes: DataFrame, last: Column) -> DataFrame:
    """Running sums of changes per funnel group, for every month from the first change to ``last``.

    ``changes`` holds the funnel keys, the month ``m`` and the changes ``dq, dg, dn``.
    """
    deltas = changes.groupBy(*FUNNEL_KEYS, "m").agg(
        F.sum("dq").alias("dq"), F.sum("dg").alias("dg"), F.sum("dn").alias("dn")
    )
    w = Window.partitionBy(*FUNNEL_KEYS).orderBy("m")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = deltas.select(
        *FUNNEL_KEYS,
        "m",
        F.sum("dq").over(running).alias("quotes"),
        F.sum("dg").over(running).alias("gross"),
        F.sum("dn").over(running).alias("net"),
        F.coalesce(F.lead("m").over(w), last + 1).alias("m_next"),
    ).where((F.col("quotes") != 0) | (F.col("gross") != 0) | (F.col("net") != 0))
    return levels.select(
        *FUNNEL_KEYS, "quotes", "gross", "net",
        F.explode(F.sequence(F.col("m"), F.col("m_next") - 1)).alias("m"),
    )


def position_rows(levels: DataFrame, t_date: Column, registry: DataFrame,
                  start=config.SNAPSHOT_START) -> DataFrame:
    """Rows of the funnel fact from the level of every group and month."""
    month_start = F.add_months(F.lit(start).cast("date"), F.col("m"))
    position_date = F.least(F.last_day(month_start), t_date)
    stages = core.registry_kind(registry, "stage").select(
        F.col("id").alias("sk_stage"), F.col("group_name").alias("stage_group")
    )
    return (
        levels.withColumn("position_date", position_date)
        .join(stages, "sk_stage", "left")
        .select(
            F.year("position_date").cast("int").alias("year"),
            date_key("position_date").alias("sk_position_date"),
            "position_date",
            *FUNNEL_KEYS,
            "stage_group",
            F.col("quotes").cast("bigint").alias("quotes"),
            F.col("gross").cast("decimal(18,2)").alias("gross"),
            F.col("net").cast("decimal(18,2)").alias("net"),
        )
    )


def stage_changes(scoped: DataFrame, trail: DataFrame) -> DataFrame:
    """When in-scope quotes enter and leave a funnel group: ``sk_quote``, the group's keys, the
    date ``changed_on`` and the changes ``dq, dg, dn``.

    Unlike month levels these don't depend on the as-of date, so they can be kept and replaced
    quote by quote. Of several entries on one day the last one counts.
    """
    entry = F.to_date("entered_at")
    days = trail.groupBy("quote_id", entry.alias("_day")).agg(
        F.max(F.struct("entered_at", "id", "stage_id")).alias("_last"))
    held = days.select("quote_id", "_day", F.col("_last.stage_id").alias("trail_stage"),
                       F.lead("_day").over(Window.partitionBy("quote_id").orderBy("_day")).alias("_next"))
    q = held.join(scoped.withColumnRenamed("id", "quote_id"), "quote_id").withColumn(
        "_from", F.greatest("_day", F.to_date("created_at")))
    q = q.where(F.col("_next").isNull() | (F.col("_from") < F.col("_next")))
    sides = F.array(F.struct(F.col("_from").alias("changed_on"), F.lit(1).alias("sign")),
                    F.struct(F.col("_next").alias("changed_on"), F.lit(-1).alias("sign")))
    return q.select(F.col("quote_id").alias("sk_quote"), *_funnel_keys(), "gross_total", "net_total",
                    F.inline(sides)).where("changed_on is not null").select(
        "sk_quote", *FUNNEL_KEYS, "changed_on", F.col("sign").alias("dq"),
        (F.col("sign") * F.col("gross_total")).cast("decimal(18,2)").alias("dg"),
        (F.col("sign") * F.col("net_total")).cast("decimal(18,2)").alias("dn"))


def positions_at(current_in_scope: DataFrame, trail: DataFrame, d: Column) -> DataFrame:
    """Stage of every in-scope quote at date ``d``: ``id, position_stage``.

    Quotes created after ``d`` or with no trail entry dated on or before it are absent.
    """
    q = current_in_scope.where(F.to_date("created_at") <= d).select("id")
    last = core.last_trail_entry(trail, up_to_date=d).select(
        F.col("quote_id").alias("id"), F.col("last_stage").alias("position_stage")
    )
    return q.join(last, "id")
