"""Data-quality findings on the current extract.

Each finding returns its evidence table; a rate that describes the whole population is
repeated on every evidence row. The evidence tables are aggregates, so attaching the overall
rate is a window over a handful of grouped rows, never over the raw data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow import config
from quoteflow.functions import normalize_name, ratio, rounded_ratio
from quoteflow.operators import conform, core

def _all() -> Window:
    """A window over every row of a (small, already grouped) result."""
    return Window.partitionBy()


def _overall(num: str, den: str) -> Column:
    """Ratio of the totals of two count columns over all rows of a grouped result."""
    return ratio(F.sum(num).over(_all()), F.sum(den).over(_all()))


def _year() -> Column:
    return F.year("created_at").cast("int").alias("year")


def dq_sentinel_date(scoped: DataFrame) -> DataFrame:
    closed = scoped.where(core.is_closed())
    agg = closed.groupBy("stage_id").agg(
        F.count(F.lit(1)).alias("closed"),
        core.count_if(conform.sentinel_close()).alias("sentinel"),
    )
    return agg.withColumn("rate", _overall("sentinel", "closed"))


def dq_closed_before_created(scoped: DataFrame, k: int = 15) -> DataFrame:
    closed = scoped.where(core.is_closed())
    bad = closed.where(conform.closed_before_created()).select(
        "id",
        "created_at",
        "closed_at",
        F.datediff(F.to_date("closed_at"), F.to_date("created_at")).cast("int").alias("days"),
    )
    rate = ratio(bad.agg(F.count(F.lit(1))).scalar(), closed.agg(F.count(F.lit(1))).scalar())
    return bad.orderBy("days", "id").limit(k).withColumn("rate", rate)


def dq_zero_value(scoped: DataFrame) -> DataFrame:
    agg = scoped.groupBy(_year()).agg(
        F.count(F.lit(1)).alias("quotes"),
        core.count_if(F.col("gross_total") == 0).alias("zero_value"),
    )
    return agg.withColumn("rate", _overall("zero_value", "quotes"))


def dq_header_vs_items(current: DataFrame, lines: DataFrame) -> DataFrame:
    pop = current.where(F.col("cancelled_at").isNull())
    sums = lines.groupBy(F.col("quote_id").alias("id")).agg(
        F.sum(F.when(F.col("cancelled_at").isNull(), F.col("line_total"))).alias("active"),
        F.sum("line_total").alias("all_lines"),
    )
    tol = F.lit(config.ITEM_TOLERANCE).cast("decimal(4,2)")
    j = pop.join(sums, "id", "left")
    active = F.coalesce(F.col("active"), F.lit(0))
    all_lines = F.coalesce(F.col("all_lines"), F.lit(0))
    mismatched = F.abs(F.col("gross_total") - active) > tol
    explained = mismatched & (F.abs(F.col("gross_total") - all_lines) <= tol)
    agg = j.groupBy(_year()).agg(
        F.count(F.lit(1)).alias("quotes"),
        core.count_if(mismatched).alias("mismatched"),
        core.count_if(explained).alias("explained"),
    )
    return agg.withColumn("rate", _overall("mismatched", "quotes"))


def dq_duplicate_names(customers: DataFrame, k: int = 15) -> DataFrame:
    named = customers.select("id", "name", normalize_name("name").alias("normalized_name"))
    groups = named.groupBy("normalized_name").agg(F.count(F.lit(1)).alias("customers"))
    totals = groups.agg(F.count(F.lit(1)).alias("names"), F.sum("customers").alias("rows"))
    rate = (F.lit(1.0) - totals.select(F.col("names") / F.col("rows")).scalar())
    top = groups.where(F.col("customers") > 1).orderBy(
        F.col("customers").desc(), F.col("normalized_name")
    ).limit(k)
    # Spellings only for the k chosen groups: one row per (group, spelling) before listing.
    spellings = (
        named.join(top.select("normalized_name"), "normalized_name")
        .groupBy("normalized_name", "name")
        .agg(F.min("id").alias("first_id"))
        .groupBy("normalized_name")
        .agg(F.array_sort(F.collect_list(F.struct("first_id", "name"))).alias("_s"))
        .select(
            "normalized_name",
            F.array_join(F.transform("_s", lambda s: s["name"]), " | ").alias("spellings"),
        )
    )
    return top.join(spellings, "normalized_name").select(
        "normalized_name", "customers", "spellings", rate.alias("rate")
    )


def dq_address_gaps(customers: DataFrame) -> DataFrame:
    addr = conform.silver_addresses(customers)
    agg = addr.groupBy("kind").agg(
        F.count(F.lit(1)).alias("addresses"),
        core.count_if(F.col("missing_postcode")).alias("no_postcode"),
        core.count_if(F.col("missing_district")).alias("no_district"),
        core.count_if(F.col("missing_postcode") | F.col("missing_district")).alias("_either"),
    )
    return agg.withColumn("rate", _overall("_either", "addresses")).drop("_either")


def dq_free_text_partner(scoped: DataFrame, registry: DataFrame) -> DataFrame:
    free = F.coalesce(F.col("notes").startswith(config.REFERRAL_PREFIX), F.lit(False))
    base = F.col("partner_id").isNull() & (F.col("channel_id") == config.OTHER_CHANNEL_ID)
    channels = core.registry_kind(registry, "channel").select(
        F.col("id").cast("smallint").alias("channel_id"), F.col("name").alias("channel_name")
    )
    agg = scoped.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("quotes"),
        core.count_if(free).alias("free_text"),
        core.count_if(base & free).alias("_num"),
        core.count_if(base).alias("_den"),
    )
    return (
        agg.join(channels, "channel_id", "left")
        .withColumn("rate", _overall("_num", "_den"))
        .select("channel_id", "channel_name", "quotes", "free_text", "rate")
    )


def dq_won_without_steps(scoped: DataFrame, steps: DataFrame) -> DataFrame:
    wins = core.exists_flag(scoped.where(core.is_won()), "id", steps, "quote_id", "_has_step")
    agg = wins.groupBy(_year()).agg(
        F.count(F.lit(1)).alias("wins"),
        core.count_if(~F.col("_has_step")).alias("without_steps"),
    )
    return agg.withColumn("rate", _overall("without_steps", "wins"))


def dq_follow_up_adherence(scoped: DataFrame, follow_ups: DataFrame, registry: DataFrame,
                           min_quotes: int = 100) -> DataFrame:
    flagged = core.exists_flag(scoped, "id", follow_ups, "quote_id", "_has_fu")
    per_seller = flagged.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("quotes"),
        core.count_if(~F.col("_has_fu")).alias("without_follow_up"),
    )
    rate = ratio(F.sum("without_follow_up").over(_all()), F.sum("quotes").over(_all()))
    users = core.registry_kind(registry, "user").select(
        F.col("id").alias("seller_id"), F.col("name").alias("seller_name")
    )
    return (
        per_seller.withColumn("rate", rate)
        .where(F.col("quotes") >= min_quotes)
        .join(users, "seller_id", "left")
        .select(
            "seller_id",
            "seller_name",
            "quotes",
            "without_follow_up",
            rounded_ratio(F.col("without_follow_up"), F.col("quotes"), 3).alias("share"),
            "rate",
        )
    )


def dq_out_of_scope(current: DataFrame, registry: DataFrame) -> DataFrame:
    types = core.registry_kind(registry, "quote_type").select(
        F.col("id").cast("smallint").alias("type_id"), F.col("name").alias("type_name")
    )
    agg = current.groupBy("type_id").agg(
        core.count_if(F.col("cancelled_at").isNull()).alias("active"),
        core.count_if(F.col("cancelled_at").isNotNull()).alias("cancelled"),
        core.count_if(~core.in_scope_condition()).alias("_out"),
        F.count(F.lit(1)).alias("_all"),
    )
    return (
        agg.join(types, "type_id", "left")
        .withColumn("rate", _overall("_out", "_all"))
        .select("type_id", "type_name", "active", "cancelled", "rate")
    )


def dq_header_vs_trail(current: DataFrame, trail: DataFrame) -> DataFrame:
    last = core.last_trail_entry(trail).withColumnRenamed("quote_id", "id")
    j = current.join(last, "id", "left")
    agrees = F.col("stage_id") == F.col("last_stage")
    compared = F.col("cancelled_at").isNull() & F.col("last_stage").isNotNull()
    closed_last = F.col("last_stage").isin(*config.CLOSED_STAGES)
    date_agrees = closed_last & (F.to_date("closed_at") == F.to_date("last_entered_at"))
    agg = j.agg(
        core.count_if(compared).alias("compared"),
        core.count_if(compared & agrees).alias("stage_agrees"),
        core.count_if(compared & closed_last).alias("closed_last"),
        core.count_if(compared & date_agrees).alias("close_date_agrees"),
        core.count_if(agrees).alias("_agree_all"),
        F.count(F.lit(1)).alias("_all"),
    )
    return agg.select(
        "compared", "stage_agrees", "closed_last", "close_date_agrees",
        ratio(F.col("_agree_all"), F.col("_all")).alias("rate"),
    )


def dq_commission_rate(current: DataFrame, commissions: DataFrame) -> DataFrame:
    c = conform.with_commission_variance(commissions, current).where(
        F.col("kind") != config.SUPERVISOR_KIND
    )
    agg = c.groupBy("kind").agg(
        F.count(F.lit(1)).alias("commissions"),
        core.count_if(F.col("divergent")).alias("divergent"),
    )
    return agg.withColumn("rate", _overall("divergent", "commissions"))


def dq_overdue_installments(installments: DataFrame, payments: DataFrame,
                            t_date: Column) -> DataFrame:
    inst = conform.with_installment_status(installments, payments, t_date)
    late = F.col("first_paid_on") > F.date_add("due_on", config.LATE_PAYMENT_DAYS)
    agg = inst.groupBy(F.year("due_on").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("installments"),
        core.count_if(F.col("overdue")).alias("overdue"),
        core.count_if(late).alias("paid_late"),
    )
    return agg.withColumn("rate", _overall("overdue", "installments"))


def dq_text_amounts(audit: DataFrame) -> DataFrame:
    money = audit.where(F.col("field").isin("net_total", "discount_total"))
    changes = F.col("new_value").isNotNull() & (F.col("new_value") != config.CREATION_MARKER)
    return money.groupBy("field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("new_value").alias("min_text"),
        F.max("new_value").alias("max_text"),
        core.count_if(changes).alias("value_changes"),
    )


def dq_won_without_finance(scoped: DataFrame, receivables: DataFrame,
                           commissions: DataFrame) -> DataFrame:
    wins = scoped.where(core.is_won())
    wins = core.exists_flag(wins, "id", receivables, "quote_id", "_has_recv")
    wins = core.exists_flag(wins, "id", commissions, "quote_id", "_has_comm")
    agg = wins.groupBy(_year()).agg(
        F.count(F.lit(1)).alias("wins"),
        core.count_if(~F.col("_has_recv")).alias("no_receivable"),
        core.count_if(~F.col("_has_comm")).alias("no_commission"),
    )
    return agg.withColumn("rate", _overall("no_receivable", "wins"))


def dq_site_work(surveys: DataFrame, installations: DataFrame) -> DataFrame:
    """Surveys not carried out and installations with problems.

    Rows: (activity, jobs, not_done, finished, with_problem, rate). For surveys the rate is the
    share not carried out; for installations the share of finished ones that had a problem.
    """
    done, finished = F.col("done_at").isNotNull(), F.col("finished_on").isNotNull()
    total, none = F.count(F.lit(1)), F.lit(0).cast("bigint")
    s = surveys.agg(
        F.lit("survey").alias("activity"), total.alias("jobs"), core.count_if(~done).alias("not_done"),
        core.count_if(done).alias("finished"), none.alias("with_problem"),
        ratio(core.count_if(~done), total).alias("rate"))
    problem = F.coalesce("has_problem", F.lit(False))
    i = installations.agg(
        F.lit("installation").alias("activity"), total.alias("jobs"),
        core.count_if(~finished).alias("not_done"), core.count_if(finished).alias("finished"),
        core.count_if(problem).alias("with_problem"),
        ratio(core.count_if(problem & finished), core.count_if(finished)).alias("rate"))
    return s.unionByName(i)


FINDING_TITLES = (
    ("DQ-01", "Sentinel close date among closed quotes"),
    ("DQ-02", "Closed before created among closed quotes"),
    ("DQ-03", "Zero gross value among in-scope quotes"),
    ("DQ-04", "Header gross off its active lines"),
    ("DQ-05", "Customers merged by normalised name"),
    ("DQ-06", "Addresses missing postcode or district"),
    ("DQ-07", "Free-text referrals in channel other"),
    ("DQ-08", "Wins without any post-sale step"),
    ("DQ-09", "Quotes without any follow-up"),
    ("DQ-10", "Current quotes out of scope"),
    ("DQ-11", "Header stage agrees with the last trail entry"),
    ("DQ-12", "Commission rate differs from the quote"),
    ("DQ-13", "Overdue installments"),
    ("DQ-14", "Money changes stored as text"),
    ("DQ-15", "Wins without receivable"),
)


def no_follow_up_rate(scoped: DataFrame, follow_ups: DataFrame) -> DataFrame:
    flagged = core.exists_flag(scoped, "id", follow_ups, "quote_id", "_has_fu")
    return flagged.agg(ratio(core.count_if(~F.col("_has_fu")), F.count(F.lit(1))).alias("rate"))


def dq_catalog(current: DataFrame, t, lines, trail, steps, follow_ups, audit, installments,
               payments, receivables, commissions, customers, registry) -> DataFrame:
    """Every finding's summary metric in one table; a null metric reads as 0."""
    scoped = core.in_scope(current)
    t_date = core.as_of_date(current)
    closed = scoped.where(core.is_closed())
    metrics = [
        closed.agg(ratio(core.count_if(conform.sentinel_close()), F.count(F.lit(1)))),
        closed.agg(ratio(core.count_if(conform.closed_before_created()), F.count(F.lit(1)))),
        dq_zero_value(scoped).agg(F.max("rate")),
        dq_header_vs_items(current, lines).agg(F.max("rate")),
        dq_duplicate_names(customers).agg(F.max("rate")),
        dq_address_gaps(customers).agg(F.max("rate")),
        dq_free_text_partner(scoped, registry).agg(F.max("rate")),
        dq_won_without_steps(scoped, steps).agg(F.max("rate")),
        no_follow_up_rate(scoped, follow_ups),
        dq_out_of_scope(current, registry).agg(F.max("rate")),
        dq_header_vs_trail(current, trail).select("rate"),
        dq_commission_rate(current, commissions).agg(F.max("rate")),
        dq_overdue_installments(installments, payments, t_date).agg(F.max("rate")),
        dq_text_amounts(audit).agg(F.sum("value_changes")),
        dq_won_without_finance(scoped, receivables, commissions).agg(F.max("rate")),
    ]
    rows = [
        m.select(
            F.lit(fid).alias("finding_id"),
            F.lit(title).alias("title"),
            F.coalesce(F.col(m.columns[0]).cast("double"), F.lit(0.0)).alias("value"),
        )
        for (fid, title), m in zip(FINDING_TITLES, metrics)
    ]
    return core.union_all(rows)
