"""Funnel KPIs and reports.

Quote counts use the creation date; sales use the win date (the first closing of a won
quote). Rates are ratios of sums, never averages of row ratios. Every report aggregates
first and joins small results afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow import config
from quoteflow.functions import date_key, partner_key, rounded_ratio, sla_band
from quoteflow.operators import conform, core, dimensions

DEC = "decimal(18,2)"


def _year(c: str = "created_at") -> Column:
    return F.year(c).cast("int").alias("year")


def _outcomes() -> list[Column]:
    return [
        core.count_if(core.is_won()).alias("won"),
        core.count_if(core.is_lost()).alias("lost"),
        core.count_if(core.is_open()).alias("open"),
    ]


def _conversion_pct(won: str = "won", lost: str = "lost") -> Column:
    return rounded_ratio(F.col(won), F.col(won) + F.col(lost), 1, scale=100)


def _commission_total() -> Column:
    z = F.lit(0)
    return (
        F.coalesce("seller_commission", z)
        + F.coalesce("partner_commission", z)
        + F.coalesce("designer_commission", z)
    )


def _year_spine(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """Years ``first..last`` (scalar columns) as a one-column DataFrame ``year``."""
    return df.sparkSession.range(1).select(
        F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("year")
    )


# ------------------------------------------------------------------------ yearly totals


def quotes_by_year(scoped: DataFrame) -> DataFrame:
    return scoped.groupBy(_year()).agg(
        F.count(F.lit(1)).alias("quotes"), F.sum("gross_total").cast(DEC).alias("gross")
    )


def sales_by_year(scoped_won: DataFrame) -> DataFrame:
    """``scoped_won``: in-scope quotes with ``win_date`` (see ``core.with_win_date``)."""
    return (
        scoped_won.where(core.is_won())
        .groupBy(F.year("win_date").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("net_total").cast(DEC).alias("net"),
            F.max("net_total").alias("largest"),
        )
    )


def scoped_commissions(scoped: DataFrame, commissions: DataFrame) -> DataFrame:
    return commissions.join(scoped.select(F.col("id").alias("quote_id")), "quote_id")


def commission_by_year(scoped: DataFrame, commissions: DataFrame) -> DataFrame:
    return (
        scoped_commissions(scoped, commissions)
        .groupBy(F.substring("accrual_month", 1, 4).cast("int").alias("year"))
        .agg(
            F.sum("amount").cast(DEC).alias("commission"),
            F.count(F.lit(1)).alias("commissions"),
        )
    )


def commission_by_month_type(scoped: DataFrame, commissions: DataFrame) -> DataFrame:
    return (
        scoped_commissions(scoped, commissions)
        .groupBy("accrual_month", "kind")
        .agg(
            F.count(F.lit(1)).alias("commissions"),
            F.sum("amount").cast(DEC).alias("amount"),
            core.sum_or_zero(F.when(F.col("is_paid"), F.col("amount")), DEC).alias("paid"),
        )
    )


def funnel_status(scoped: DataFrame, registry: DataFrame) -> DataFrame:
    stages = core.registry_kind(registry, "stage").select(
        F.col("id").cast("smallint").alias("stage_id"), F.col("group_name").alias("stage_group")
    )
    counts = scoped.groupBy("stage_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.join(stages, "stage_id")
        .groupBy("stage_group")
        .agg(F.sum("n").cast("bigint").alias("quotes"))
    )


def quotes_by_channel_group(scoped: DataFrame, registry: DataFrame) -> DataFrame:
    channels = dimensions.dim_channel(registry).select(
        F.col("sk_channel").alias("_ch"), "group_label"
    )
    counts = scoped.groupBy(F.coalesce(F.col("channel_id").cast("bigint"), F.lit(-1)).alias("_ch")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        counts.join(channels, "_ch", "left")
        .groupBy(F.coalesce("group_label", F.lit(dimensions.NOT_INFORMED)).alias("group_label"))
        .agg(F.sum("n").cast("bigint").alias("quotes"))
    )


def sales_by_seller(scoped: DataFrame) -> DataFrame:
    return (
        scoped.where(core.is_won())
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("net_total").cast(DEC).alias("net"))
    )


def live_installments_of(scoped: DataFrame, receivables: DataFrame,
                         installments: DataFrame) -> DataFrame:
    """Uncancelled installments whose receivable belongs to an in-scope quote."""
    recv = receivables.select(F.col("id").alias("receivable_id"), "quote_id").join(
        scoped.select(F.col("id").alias("quote_id")), "quote_id"
    )
    return installments.where(F.col("cancelled_on").isNull()).join(recv, "receivable_id")


def overdue_by_year(scoped: DataFrame, receivables: DataFrame, installments: DataFrame,
                    t_date: Column) -> DataFrame:
    inst = live_installments_of(scoped, receivables, installments)
    return inst.groupBy(F.year("due_on").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("installments"),
        core.count_if((~F.col("is_paid")) & (F.col("due_on") < t_date)).alias("overdue"),
    )


# ------------------------------------------------------------------------ conversion


def conversion_sla(scoped: DataFrame) -> DataFrame:
    """Conversion and loss percent over closed quotes per creation year, with SLA bands.

    The band is chosen on the unrounded rate; the percentages are rounded half up to one
    place afterwards.
    """
    agg = scoped.groupBy(_year()).agg(
        core.count_if(core.is_closed()).alias("closed"),
        core.count_if(core.is_won()).alias("won"),
        core.count_if(core.is_lost()).alias("lost"),
    )
    conv = F.when(F.col("closed") > 0, F.col("won") * 100.0 / F.col("closed"))
    loss = F.when(F.col("closed") > 0, F.col("lost") * 100.0 / F.col("closed"))
    return agg.select(
        "year",
        "closed",
        "won",
        "lost",
        rounded_ratio(F.col("won"), F.col("closed"), 1, scale=100).alias("conversion_pct"),
        sla_band(conv, config.CONVERSION_BAND_LABELS).alias("conversion_band"),
        rounded_ratio(F.col("lost"), F.col("closed"), 1, scale=100).alias("loss_pct"),
        sla_band(loss, config.LOSS_BAND_LABELS).alias("loss_band"),
    )


def conversion_variants(scoped: DataFrame) -> DataFrame:
    agg = scoped.groupBy(_year()).agg(
        F.count(F.lit(1)).alias("quotes"),
        core.count_if(core.is_won()).alias("won"),
        core.count_if(core.is_lost()).alias("lost"),
    )
    closed = F.col("won") + F.col("lost")

    def frac(n: Column, d: Column) -> Column:
        return F.when(d != 0, n / d)

    return agg.select(
        "year",
        "quotes",
        "won",
        "lost",
        frac(F.col("won"), F.col("quotes")).alias("conversion_all"),
        frac(F.col("lost"), F.col("quotes")).alias("loss_all"),
        frac(F.col("won"), closed).alias("conversion_closed"),
        frac(F.col("lost"), closed).alias("loss_closed"),
    )


def funnel_portrait(scoped: DataFrame) -> DataFrame:
    agg = scoped.groupBy(_year()).agg(
        F.count(F.lit(1)).alias("quotes"), *_outcomes(), F.sum("net_total").alias("_net")
    )
    return agg.select(
        "year",
        "quotes",
        "won",
        "lost",
        "open",
        _conversion_pct().alias("conversion_pct"),
        F.round(F.col("_net") / F.lit(1_000_000), 2).cast("double").alias("net_millions"),
    )


# ------------------------------------------------------------------------ reviews


def same_month_review(scoped_won: DataFrame, t: Column, month: int | None = None) -> DataFrame:
    """Sales, net and commission of one calendar month in T's year and the two before."""
    m = F.month(t) if month is None else F.lit(month)
    sales = (
        scoped_won.where(core.is_won() & (F.month("win_date") == m))
        .groupBy(F.year("win_date").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("net_total").alias("net"),
            F.sum(_commission_total()).alias("commission"),
        )
    )
    years = _year_spine(scoped_won, F.year(t) - 2, F.year(t))
    return years.join(sales, "year", "left").select(
        "year",
        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce("net", F.lit(0)).cast(DEC).alias("net"),
        F.coalesce("commission", F.lit(0)).cast(DEC).alias("commission"),
    )


def partial_year_review(scoped: DataFrame, t: Column, first_month: int = 1,
                        last_month: int = 7) -> DataFrame:
    """Quotes and outcomes for the same months in T's year and the two before."""
    part = scoped.where(F.month("created_at").between(first_month, last_month))
    agg = part.groupBy(_year()).agg(F.count(F.lit(1)).alias("quotes"), *_outcomes())
    years = _year_spine(scoped, F.year(t) - 2, F.year(t))
    z = F.lit(0).cast("bigint")
    return years.join(agg, "year", "left").select(
        "year",
        F.coalesce("quotes", z).alias("quotes"),
        F.coalesce("won", z).alias("won"),
        F.coalesce("lost", z).alias("lost"),
        F.coalesce("open", z).alias("open"),
        _conversion_pct().alias("conversion_pct"),
    )


def annual_review(scoped_won_margin: DataFrame, t: Column) -> DataFrame:
    """The three complete years before T's: sales, net, gross, ratios and commission.

    ``scoped_won_margin``: in-scope quotes with ``win_date`` and ``margin``.
    """
    sales = (
        scoped_won_margin.where(core.is_won())
        .groupBy(F.year("win_date").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("net_total").alias("net"),
            F.sum("gross_total").alias("gross"),
            F.sum("margin").alias("margin"),
            F.sum(_commission_total()).alias("commission"),
        )
    )
    years = _year_spine(scoped_won_margin, F.year(t) - 3, F.year(t) - 1)
    j = years.join(sales, "year", "left")
    return j.select(
        "year",
        F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce("net", F.lit(0)).cast(DEC).alias("net"),
        F.coalesce("gross", F.lit(0)).cast(DEC).alias("gross"),
        F.when(F.col("gross") != 0, F.round(F.col("net") / F.col("gross"), 3).cast("double")).alias("net_over_gross"),
        F.when(F.col("net") != 0, F.round(F.col("margin") / F.col("net"), 3).cast("double")).alias("margin_over_net"),
        F.coalesce("commission", F.lit(0)).cast(DEC).alias("commission"),
    )


def seller_scorecard(scoped: DataFrame, registry: DataFrame, t: Column,
                     year: int | None = None) -> DataFrame:
    y = F.year(t) if year is None else F.lit(year)
    users = core.registry_kind(registry, "user").select(
        F.col("id").alias("seller_id"), F.col("name").alias("seller_name")
    )
    agg = (
        scoped.where(F.year("created_at") == y)
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            core.count_if(core.is_won()).alias("wins"),
            core.count_if(core.is_lost()).alias("lost"),
        )
    )
    conv = F.when(
        (F.col("wins") + F.col("lost")) > 0,
        F.col("wins") * 100.0 / (F.col("wins") + F.col("lost")),
    )
    # The ranking window covers one row per seller of one year: small and bounded.
    w = Window.orderBy(F.col("wins").desc(), F.col("seller_id"))
    return agg.join(users, "seller_id", "left").select(
        F.row_number().over(w).cast("int").alias("rank"),
        "seller_id",
        "seller_name",
        "quotes",
        "wins",
        "lost",
        _conversion_pct("wins", "lost").alias("conversion_pct"),
        sla_band(conv, config.CONVERSION_BAND_LABELS).alias("band"),
    )


def top_partners(scoped_won: DataFrame, registry: DataFrame, t: Column, k: int = 12) -> DataFrame:
    """The ``k`` registered partners (by type and name) with the highest net over two years."""
    partners = core.registry_kind(registry, "partner").select(
        F.col("id").alias("partner_id"),
        F.col("group_name").alias("partner_type"),
        F.col("name").alias("partner_name"),
    )
    sales = scoped_won.where(
        core.is_won()
        & F.col("partner_id").isNotNull()
        & F.year("win_date").between(F.year(t) - 1, F.year(t))
    )
    agg = (
        sales.join(partners, "partner_id")
        .groupBy("partner_type", "partner_name")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("net_total").cast(DEC).alias("net"),
            core.sum_or_zero("partner_commission", DEC).alias("commission"),
        )
    )
    order = [F.col("net").desc(), F.col("partner_type"), F.col("partner_name")]
    top = agg.orderBy(*order).limit(k)
    # ``top`` holds at most k rows, so this window is a k-row sort.
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "partner_type", "partner_name", "sales", "net", "commission",
    )


def volume_ranking(scoped: DataFrame) -> DataFrame:
    """Sellers by number of sales; ties share a rank and gaps follow."""
    agg = scoped.where(core.is_won()).groupBy("seller_id").agg(F.count(F.lit(1)).alias("sales"))
    # One row per seller: the ranking window is over an aggregate, not over the fact.
    w = Window.orderBy(F.col("sales").desc())
    return agg.select("seller_id", "sales", F.rank().over(w).cast("int").alias("rank"))


def ticket_and_cycle(scoped_won: DataFrame) -> DataFrame:
    sales = scoped_won.where(core.is_won() & F.col("win_date").isNotNull())
    nonzero = F.col("gross_total") != 0
    days = F.datediff("win_date", F.to_date("created_at"))
    agg = sales.groupBy(F.year("win_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.when(nonzero, F.col("net_total"))).alias("_ticket_sum"),
        core.count_if(nonzero).alias("_ticket_n"),
        F.sum(days).alias("_days_sum"),
    )
    return agg.select(
        "year",
        "sales",
        F.when(F.col("_ticket_n") > 0, F.col("_ticket_sum").cast("double") / F.col("_ticket_n")).alias("avg_ticket"),
        (F.col("_days_sum").cast("double") / F.col("sales")).alias("avg_days_to_close"),
    )


def loss_reasons(scoped: DataFrame, registry: DataFrame) -> DataFrame:
    reasons = core.registry_kind(registry, "loss_reason").select(
        F.col("id").cast("smallint").alias("loss_reason_id"), F.col("name").alias("_name")
    )
    counts = scoped.where(core.is_lost()).groupBy("loss_reason_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.join(reasons, "loss_reason_id", "left")
        .groupBy(F.coalesce("_name", F.lit("Not applicable")).alias("reason"))
        .agg(F.sum("n").cast("bigint").alias("lost"))
    )


def comparable_ytd(scoped: DataFrame, t: Column) -> DataFrame:
    md = (F.month("created_at") < F.month(t)) | (
        (F.month("created_at") == F.month(t)) & (F.dayofmonth("created_at") <= F.dayofmonth(t))
    )
    return scoped.where(md).groupBy(_year()).agg(
        F.count(F.lit(1)).alias("quotes"), F.sum("net_total").cast(DEC).alias("net")
    )


def day_aligned_yoy(scoped: DataFrame, start=config.CALENDAR_START,
                    end=config.CALENDAR_END) -> DataFrame:
    """Quotes per day beside the same day one and two years earlier.

    Quotes are counted per day first; the day spine and the daily counts are both bounded
    by the number of calendar days, so the three joins are between small tables.
    """
    daily = scoped.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    spine = scoped.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day")
    )
    lag1 = daily.select(F.col("day").alias("_d1"), F.col("n").alias("quotes_1y"))
    lag2 = daily.select(F.col("day").alias("_d2"), F.col("n").alias("quotes_2y"))
    return (
        spine.join(daily, "day", "left")
        .withColumn("_d1", F.add_months("day", -12))
        .withColumn("_d2", F.add_months("day", -24))
        .join(lag1, "_d1", "left")
        .join(lag2, "_d2", "left")
        .select(
            "day",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("quotes"),
            F.coalesce("quotes_1y", F.lit(0)).cast("bigint").alias("quotes_1y"),
            F.coalesce("quotes_2y", F.lit(0)).cast("bigint").alias("quotes_2y"),
        )
    )


def open_funnel_trend(positions: DataFrame, spine: DataFrame) -> DataFrame:
    """Open quotes and their net at each position date, from the funnel snapshot."""
    open_rows = positions.where(F.col("sk_stage").isin(*config.OPEN_STAGES))
    agg = open_rows.groupBy("position_date").agg(
        F.sum("quotes").alias("open_quotes"), F.sum("net").alias("open_net")
    )
    return spine.join(agg, "position_date", "left").select(
        "position_date",
        F.coalesce("open_quotes", F.lit(0)).cast("bigint").alias("open_quotes"),
        F.coalesce("open_net", F.lit(0)).cast(DEC).alias("open_net"),
    )


# ------------------------------------------------------------------------ slices

CUTS = ("seller", "customer", "channel", "partner")
PERIODS = ("week", "month", "year")


def period_label(d: Column, period: str) -> Column:
    if period == "week":
        return F.concat(
            F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
            F.lit("-W"),
            F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
        )
    if period == "month":
        return F.date_format(d, "yyyy-MM")
    if period == "year":
        return F.year(d).cast("string")
    raise ValueError(f"period must be one of {PERIODS}: {period!r}")


def cut_key(cut: str) -> Column:
    if cut == "seller":
        return F.col("seller_id")
    if cut == "customer":
        return F.col("sk_customer")
    if cut == "channel":
        return F.coalesce(F.col("channel_id").cast("bigint"), F.lit(-1).cast("bigint"))
    if cut == "partner":
        return partner_key()
    raise ValueError(f"cut must be one of {CUTS}: {cut!r}")


def kpi_slice(scoped_won_customer: DataFrame, cut: str = "seller",
              period: str = "month") -> DataFrame:
    """Quote and sale counts and values by one dimension and one period.

    ``scoped_won_customer``: in-scope quotes with ``win_date`` and ``sk_customer``.
    """
    base = scoped_won_customer.withColumn("cut_key", cut_key(cut).cast("bigint"))
    quotes = base.groupBy(
        "cut_key", period_label(F.to_date("created_at"), period).alias("period")
    ).agg(
        F.count(F.lit(1)).alias("quotes"),
        core.count_if(core.is_open()).alias("open"),
        core.count_if(core.is_won()).alias("won"),
        core.count_if(core.is_lost()).alias("lost"),
        F.sum("gross_total").alias("gross"),
        F.sum("net_total").alias("net"),
    )
    sales = (
        base.where(core.is_won())
        .groupBy("cut_key", period_label(F.col("win_date"), period).alias("period"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("net_total").alias("sales_net"))
    )
    q, s = quotes.alias("q"), sales.alias("s")
    cond = (F.col("q.cut_key") == F.col("s.cut_key")) & F.col("q.period").eqNullSafe(F.col("s.period"))
    z = F.lit(0)
    return q.join(s, cond, "full").select(
        F.coalesce("q.cut_key", "s.cut_key").alias("cut_key"),
        F.coalesce("q.period", "s.period").alias("period"),
        F.coalesce("quotes", z).cast("bigint").alias("quotes"),
        F.coalesce("open", z).cast("bigint").alias("open"),
        F.coalesce("won", z).cast("bigint").alias("won"),
        F.coalesce("lost", z).cast("bigint").alias("lost"),
        F.coalesce("gross", z).cast(DEC).alias("gross"),
        F.coalesce("net", z).cast(DEC).alias("net"),
        F.coalesce("sales", z).cast("bigint").alias("sales"),
        F.coalesce("sales_net", z).cast(DEC).alias("sales_net"),
    )


def _cut_period_pairs(date_col: Column, cuts, periods) -> Column:
    """Array of (cut, cut_key, period_kind, period) structs, one per cut and period."""
    return F.array(*[
        F.struct(
            F.lit(c).alias("cut"),
            cut_key(c).cast("bigint").alias("cut_key"),
            F.lit(p).alias("period_kind"),
            period_label(date_col, p).alias("period"),
        )
        for c in cuts
        for p in periods
    ])


def kpi_slices(scoped_won_customer: DataFrame, cuts=CUTS, periods=PERIODS) -> DataFrame:
    """Every cut and period of the KPI slice in one pass, stacked with ``cut, period_kind``.

    Each quote fans out to one row per (cut, period) before a single aggregate, so the
    quotes are read and shuffled once, and partial aggregation combines the fan-out on the
    map side.
    """
    keys = ["cut", "period_kind", "cut_key", "period"]
    quotes = (
        scoped_won_customer.select(
            "stage_id", "gross_total", "net_total",
            F.inline(_cut_period_pairs(F.to_date("created_at"), cuts, periods)),
        )
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            core.count_if(core.is_open()).alias("open"),
            core.count_if(core.is_won()).alias("won"),
            core.count_if(core.is_lost()).alias("lost"),
            F.sum("gross_total").alias("gross"),
            F.sum("net_total").alias("net"),
        )
    )
    sales = (
        scoped_won_customer.where(core.is_won())
        .select("net_total", F.inline(_cut_period_pairs(F.col("win_date"), cuts, periods)))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("net_total").alias("sales_net"))
    )
    q, s_ = quotes.alias("q"), sales.alias("s")
    cond = None
    for k in keys:
        c = F.col(f"q.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = c if cond is None else cond & c
    z = F.lit(0)
    return q.join(s_, cond, "full").select(
        *[F.coalesce(f"q.{k}", f"s.{k}").alias(k) for k in keys],
        F.coalesce("quotes", z).cast("bigint").alias("quotes"),
        F.coalesce("open", z).cast("bigint").alias("open"),
        F.coalesce("won", z).cast("bigint").alias("won"),
        F.coalesce("lost", z).cast("bigint").alias("lost"),
        F.coalesce("gross", z).cast(DEC).alias("gross"),
        F.coalesce("net", z).cast(DEC).alias("net"),
        F.coalesce("sales", z).cast("bigint").alias("sales"),
        F.coalesce("sales_net", z).cast(DEC).alias("sales_net"),
    )


def customer_referrals(customers: DataFrame, scoped: DataFrame) -> DataFrame:
    """Customers who brought in others, with the quotes and sales of those they referred."""
    merged = conform.canonical_customers(customers).select("id", "canonical_id")
    referred = customers.where("referrer_customer_id is not null").select(
        F.col("id").alias("customer_id"), F.col("referrer_customer_id").alias("id")).join(merged, "id")
    won = core.is_won()
    orders = scoped.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("quotes"), core.count_if(won).alias("sales"),
        F.sum(F.when(won, F.col("net_total"))).alias("net"))
    totals = referred.join(orders, "customer_id", "left").groupBy("canonical_id").agg(
        F.count(F.lit(1)).alias("referred_accounts"),
        F.coalesce(F.sum("quotes"), F.lit(0)).alias("quotes"),
        F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("decimal(18,2)").alias("net"))
    names = customers.select(F.col("id").alias("canonical_id"), "name")
    return totals.join(names, "canonical_id").select(
        F.col("canonical_id").alias("sk_customer"), "name", "referred_accounts", "quotes", "sales", "net")
