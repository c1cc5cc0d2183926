"""Model evaluation: inventory, dimension profiles, grain, snapshot and KPI reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import config
from quoteflow.operators import core, facts
from quoteflow.sources.tables import TABLE_NAMES, read_table


def table_inventory(df: DataFrame, name: str) -> DataFrame:
    """Rows (repeats included) and stored bytes of one file-based table.

    Bytes come from the scan's own file metadata: one row per file, summed.
    """
    files = df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
    sizes = files.groupBy("p").agg(F.first("s").alias("s"), F.count(F.lit(1)).alias("n"))
    return sizes.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("bytes"),
    ).select(F.lit(name).alias("table_name"), "rows", "bytes")


def model_inventory(spark: SparkSession, path: str, tables=TABLE_NAMES) -> DataFrame:
    return core.union_all([table_inventory(read_table(spark, path, name), name) for name in tables])


def dimension_profile(dim_customer, dim_seller, dim_partner, dim_channel, dim_calendar) -> DataFrame:
    def prof(df: DataFrame, name: str, key: str, flag: Column) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("members"),
            core.count_if(F.col(key) < 0).alias("special"),
            core.count_if(flag).alias("flagged"),
        ).select(F.lit(name).alias("dimension"), "members", "special", "flagged")

    return (
        prof(dim_customer, "dim_customer", "sk_customer", F.col("recurring"))
        .unionByName(prof(dim_seller, "dim_seller", "sk_seller", F.col("active")))
        .unionByName(prof(dim_partner, "dim_partner", "sk_partner", F.col("active")))
        .unionByName(prof(dim_channel, "dim_channel", "sk_channel", F.col("is_partnership")))
        .unionByName(prof(dim_calendar, "dim_calendar", "sk_date", F.col("up_to_t")))
    )


def channel_partner_split(scoped: DataFrame, registry: DataFrame) -> DataFrame:
    channels = core.registry_kind(registry, "channel").select(
        F.col("id").cast("smallint").alias("channel_id"), F.col("group_name").alias("_g")
    )
    free = F.col("partner_id").isNull() & F.coalesce(
        F.col("notes").startswith(config.REFERRAL_PREFIX), F.lit(False)
    )
    per_channel = scoped.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("quotes"),
        core.count_if(F.col("partner_id").isNotNull()).alias("registered"),
        core.count_if(free).alias("free_text"),
    )
    return (
        per_channel.join(channels, "channel_id", "left")
        .groupBy(F.coalesce("_g", F.lit("n/a")).alias("channel_group"))
        .agg(
            F.sum("quotes").cast("bigint").alias("quotes"),
            F.sum("registered").cast("bigint").alias("registered"),
            F.sum("free_text").cast("bigint").alias("free_text"),
        )
    )


def fact_grain_by_year(scoped_won: DataFrame) -> DataFrame:
    """Rows and distinct quotes per year for the quote fact and the sale fact."""
    q = scoped_won.groupBy(F.year("created_at").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_quotes")
    ).select(F.lit("fact_quote").alias("fact"), "*")
    s = scoped_won.where(core.is_won()).groupBy(F.year("win_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_quotes")
    ).select(F.lit("fact_sale").alias("fact"), "*")
    return q.unionByName(s)


def position_vs_current(scoped: DataFrame, trail: DataFrame, registry: DataFrame,
                        t_date: Column) -> DataFrame:
    stages = core.registry_kind(registry, "stage").select(
        F.col("id").cast("smallint").alias("stage_id"), F.col("group_name").alias("stage_group")
    )
    groups = stages.select("stage_group").distinct()
    pos = facts.positions_at(scoped, trail, t_date).groupBy(
        F.col("position_stage").alias("stage_id")
    ).agg(F.count(F.lit(1)).alias("n")).join(stages, "stage_id").groupBy("stage_group").agg(
        F.sum("n").alias("last_position")
    )
    cur = scoped.groupBy("stage_id").agg(F.count(F.lit(1)).alias("n")).join(stages, "stage_id").groupBy(
        "stage_group"
    ).agg(F.sum("n").alias("current"))
    z = F.lit(0).cast("bigint")
    return groups.join(pos, "stage_group", "left").join(cur, "stage_group", "left").select(
        "stage_group",
        F.coalesce(F.col("last_position").cast("bigint"), z).alias("last_position"),
        F.coalesce(F.col("current").cast("bigint"), z).alias("current"),
        (F.coalesce(F.col("last_position"), z) - F.coalesce(F.col("current"), z)).cast("bigint").alias("difference"),
    )


def keyed_reconcile(left: DataFrame, right: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compares two ``(kpi, key, value)`` results; a side missing a key reads as 0."""
    a = left.select("kpi", "key", F.col("value").cast("double").alias("gold_value"))
    b = right.select("kpi", "key", F.col("value").cast("double").alias("source_value"))
    cond = (a["kpi"] == b["kpi"]) & a["key"].eqNullSafe(b["key"])
    j = a.join(b, cond, "full")
    g = F.coalesce(F.col("gold_value"), F.lit(0.0))
    s = F.coalesce(F.col("source_value"), F.lit(0.0))
    return j.select(
        F.coalesce(a["kpi"], b["kpi"]).alias("kpi"),
        F.coalesce(a["key"], b["key"]).alias("key"),
        g.alias("gold_value"),
        s.alias("source_value"),
        F.round(g - s, 2).alias("difference"),
        (F.abs(F.round(g - s, 2)) < tolerance).alias("ok"),
    )


def _kv(df: DataFrame, kpi: str, key: Column, value: Column) -> DataFrame:
    return df.groupBy(F.coalesce(key.cast("string"), F.lit("null")).alias("key")).agg(
        value.cast("double").alias("value")
    ).select(F.lit(kpi).alias("kpi"), "key", "value")


def gold_kpis(fact_quote, fact_sale, fact_commission, fact_installment, dim_channel,
              registry) -> DataFrame:
    """The ten headline KPIs read from the star schema."""
    stages = core.registry_kind(registry, "stage").select(
        F.col("id").alias("sk_stage"), F.col("group_name").alias("_g")
    )
    channels = dim_channel.select("sk_channel", F.col("channel_group").alias("_c"))
    dated = fact_sale.where(F.col("year").isNotNull())  # a sale without a closing entry has no win year
    parts = [
        _kv(fact_quote, "quotes_by_year", F.col("year"), F.count(F.lit(1))),
        _kv(fact_quote, "gross_by_year", F.col("year"), F.sum("gross")),
        _kv(dated, "sales_by_year", F.col("year"), F.count(F.lit(1))),
        _kv(dated, "net_by_year", F.col("year"), F.sum("net")),
        _kv(dated, "largest_by_year", F.col("year"), F.max("net")),
        _kv(fact_commission, "commission_by_year", F.col("year"), F.sum("amount")),
        _kv(fact_quote.join(stages, "sk_stage", "left"), "quotes_by_stage_group", F.col("_g"), F.count(F.lit(1))),
        _kv(fact_quote.join(channels, "sk_channel", "left"), "quotes_by_channel_group", F.col("_c"), F.count(F.lit(1))),
        _kv(fact_sale, "net_by_seller", F.col("sk_seller"), F.sum("net")),
        _kv(fact_installment, "overdue_by_year", F.col("year"), F.sum("is_overdue")),
    ]
    return core.union_all(parts)


def source_kpis(quotes, trail, commissions, receivables, installments, registry) -> DataFrame:
    """The same ten KPIs straight from the extracts, without the star schema.

    Sales are dated by the first entry into the won stage, which is how the operational
    system reports a win; quotes lost and later won therefore show up as differences.
    """
    current = core.current_quotes(quotes)
    scoped = core.in_scope(current)
    t_date = core.as_of_date(current)
    first_win = trail.where(F.col("stage_id") == config.WON_STAGE).groupBy(
        F.col("quote_id").alias("id")
    ).agg(F.min("entered_at").alias("_win"))
    sales = scoped.where(core.is_won()).join(first_win, "id")
    stages = core.registry_kind(registry, "stage").select(
        F.col("id").cast("smallint").alias("stage_id"), F.col("group_name").alias("_g")
    )
    channels = core.registry_kind(registry, "channel").select(
        F.col("id").cast("smallint").alias("channel_id"), F.col("group_name").alias("_c")
    )
    comm = commissions.join(scoped.select(F.col("id").alias("quote_id")), "quote_id")
    inst = (
        installments.where(F.col("cancelled_on").isNull())
        .join(receivables.select(F.col("id").alias("receivable_id"), "quote_id"), "receivable_id")
        .join(scoped.select(F.col("id").alias("quote_id")), "quote_id")
    )
    overdue = F.sum(F.when((~F.col("is_paid")) & (F.col("due_on") < t_date), 1).otherwise(0))
    parts = [
        _kv(scoped, "quotes_by_year", F.year("created_at"), F.count(F.lit(1))),
        _kv(scoped, "gross_by_year", F.year("created_at"), F.sum("gross_total")),
        _kv(sales, "sales_by_year", F.year("_win"), F.count(F.lit(1))),
        _kv(sales, "net_by_year", F.year("_win"), F.sum("net_total")),
        _kv(sales, "largest_by_year", F.year("_win"), F.max("net_total")),
        _kv(comm, "commission_by_year", F.substring("accrual_month", 1, 4).cast("int"), F.sum("amount")),
        _kv(scoped.join(stages, "stage_id"), "quotes_by_stage_group", F.col("_g"), F.count(F.lit(1))),
        _kv(scoped.join(channels, "channel_id", "left"), "quotes_by_channel_group",
            F.coalesce(F.col("_c"), F.lit("n/a")), F.count(F.lit(1))),
        _kv(scoped.where(core.is_won()), "net_by_seller", F.col("seller_id"), F.sum("net_total")),
        _kv(inst, "overdue_by_year", F.year("due_on"), overdue),
    ]
    return core.union_all(parts)
