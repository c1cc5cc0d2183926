"""Gold dimensions: conformed members plus special members (-1 unknown, -2 unregistered).

Dimensions built from the registry are small and fixed in size; Spark's size-checked
broadcast (``autoBroadcastJoinThreshold`` and adaptive re-planning) decides when to
broadcast them, falling back to a sort-merge join for anything that turns out large. The
customer dimension grows with the data and is always joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow import config
from quoteflow.functions import date_key, value_band
from quoteflow.operators import conform, core
from quoteflow.session import literal_table

NOT_INFORMED = "Not informed"


# ------------------------------------------------------------------------------ calendar


def dim_calendar(t: Column, start=config.CALENDAR_START, end=config.CALENDAR_END,
                 session_df: DataFrame | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` plus member -1, with labels and as-of flags.

    ``t`` is the as-of instant (a scalar column); ``session_df`` supplies the session.
    """
    spark = session_df.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"),
        F.to_date(t).alias("_t"),
    )
    d = F.col("date")
    q = F.quarter(d)
    half = F.when(F.month(d) <= 6, 1).otherwise(2)
    iso_weekday = F.weekday(d) + 1
    cal = days.select(
        date_key(d).alias("sk_date"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        q.alias("quarter"),
        half.alias("half"),
        F.weekofyear(d).alias("iso_week"),
        iso_weekday.alias("iso_weekday"),
        F.dayofyear(d).alias("day_of_year"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.substring(F.date_format(d, "MMMM"), 1, 3).alias("month_short"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), q.cast("string")).alias("year_quarter"),
        F.concat(F.year(d).cast("string"), F.lit("-H"), half.cast("string")).alias("year_half"),
        F.concat(
            F.extract(F.lit("YEAROFWEEK"), d).cast("string"),
            F.lit("-W"),
            F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
        ).alias("year_week"),
        (iso_weekday <= 5).alias("is_weekday"),
        (iso_weekday > 5).alias("is_weekend"),
        date_key(F.add_months(d, -12)).alias("sk_date_1y"),
        date_key(F.add_months(d, -24)).alias("sk_date_2y"),
        (d <= F.col("_t")).alias("up_to_t"),
        (F.trunc(d, "month") == F.trunc(F.col("_t"), "month")).alias("in_t_month"),
        (F.year(d) == F.year(F.col("_t"))).alias("in_t_year"),
        (
            (F.month(d) < F.month(F.col("_t")))
            | ((F.month(d) == F.month(F.col("_t"))) & (F.dayofmonth(d) <= F.dayofmonth(F.col("_t"))))
        ).alias("comparable_ytd"),
    )
    ints = [
        "sk_date", "year", "month", "day", "quarter", "half", "iso_week", "iso_weekday",
        "day_of_year", "sk_date_1y", "sk_date_2y",
    ]
    cal = cal.select(*[F.col(c).cast("int") if c in ints else F.col(c) for c in cal.columns])
    texts = [
        "day_name", "month_name", "month_short", "year_month", "year_quarter", "year_half",
        "year_week",
    ]
    flags = ["is_weekday", "is_weekend", "up_to_t", "in_t_month", "in_t_year", "comparable_ytd"]
    member = {c: -1 for c in ints} | {c: "n/a" for c in texts} | {c: False for c in flags}
    return core.with_unknown_member(cal, member)


# ------------------------------------------------------------------------------ registry


def channel_group_label(group: Column) -> Column:
    expr = None
    for g, (label, _) in config.CHANNEL_GROUP_LABELS.items():
        expr = F.when(group == g, label) if expr is None else expr.when(group == g, label)
    return expr.otherwise(F.lit(config.OTHER_CHANNEL_LABEL[0]))


def channel_group_order(group: Column) -> Column:
    expr = None
    for g, (_, order) in config.CHANNEL_GROUP_LABELS.items():
        expr = F.when(group == g, order) if expr is None else expr.when(group == g, order)
    return expr.otherwise(F.lit(config.OTHER_CHANNEL_LABEL[1])).cast("int")


def dim_channel(registry: DataFrame) -> DataFrame:
    ch = core.registry_kind(registry, "channel")
    dim = ch.select(
        F.col("id").alias("sk_channel"),
        "code",
        "name",
        F.col("group_name").alias("channel_group"),
        channel_group_label(F.col("group_name")).alias("group_label"),
        F.col("group_name").isin(*config.PARTNERSHIP_GROUPS).alias("is_partnership"),
        channel_group_order(F.col("group_name")).alias("group_order"),
    )
    return core.with_unknown_member(
        dim,
        {
            "sk_channel": -1,
            "code": "n/a",
            "name": NOT_INFORMED,
            "channel_group": "n/a",
            "group_label": NOT_INFORMED,
            "is_partnership": False,
            "group_order": 9,
        },
    )


def dim_seller(registry: DataFrame) -> DataFrame:
    users = core.registry_kind(registry, "user").where(
        F.col("group_name").isin(*config.SELLER_ROLES)
    )
    branches = core.registry_kind(registry, "branch").select(
        F.col("id").alias("parent_id"), F.col("code").alias("branch_code")
    )
    dim = users.join(branches, "parent_id").select(
        F.col("id").alias("sk_seller"),
        "name",
        F.col("code").alias("login"),
        F.col("group_name").alias("role"),
        F.col("parent_id").alias("sk_branch"),
        "branch_code",
        F.col("started_on").alias("hired_on"),
        F.col("ended_on").alias("left_on"),
        F.year("started_on").cast("int").alias("hire_year"),
        F.col("ended_on").isNull().alias("active"),
    )
    return core.with_unknown_member(
        dim,
        {
            "sk_seller": -1,
            "name": NOT_INFORMED,
            "login": "n/a",
            "role": "n/a",
            "sk_branch": -1,
            "branch_code": "n/a",
            "hire_year": -1,
            "active": False,
        },
    )


def dim_partner(registry: DataFrame) -> DataFrame:
    partners = core.registry_kind(registry, "partner")
    users = core.registry_kind(registry, "user").select(
        F.col("id").alias("parent_id"), F.col("name").alias("account_seller")
    )
    dim = partners.join(users, "parent_id", "left").select(
        F.col("id").alias("sk_partner"),
        F.when(F.col("group_name") == "OFFICE", "Architecture office")
        .otherwise("Builder")
        .alias("partner_type"),
        "name",
        F.col("rate").alias("default_rate"),
        "started_on",
        F.year("started_on").cast("int").alias("start_year"),
        "active",
        "account_seller",
    )
    for key, label in ((-1, "No partner"), (-2, "Other / unregistered")):
        dim = core.with_unknown_member(
            dim,
            {
                "sk_partner": key,
                "partner_type": label,
                "name": label,
                "start_year": -1,
                "active": False,
            },
        )
    return dim


def dim_item(registry: DataFrame) -> DataFrame:
    items = core.registry_kind(registry, "catalog_item")
    cats = core.registry_kind(registry, "category").select(
        F.col("id").alias("parent_id"),
        F.col("name").alias("category"),
        F.col("flag").alias("is_service"),
    )
    return items.join(cats, "parent_id").select(
        F.col("id").alias("sk_item"),
        "code",
        F.col("name").alias("description"),
        F.col("group_name").alias("unit"),
        "ref_price",
        "ref_cost",
        F.col("flag").alias("pays_commission"),
        "active",
        F.col("parent_id").alias("sk_category"),
        "category",
        "is_service",
    )


LOOKUP_KINDS = ("branch", "stage", "loss_reason", "step_type", "room", "payment_method", "category")
NO_UNKNOWN_MEMBER = ("stage", "category")


def lookup_dimensions(registry: DataFrame) -> DataFrame:
    """The small dimensions stacked as (dimension, sk, ...) with their -1 members."""
    rows = (
        registry.where(F.col("kind").isin(*LOOKUP_KINDS))
        .dropDuplicates(["kind", "id"])
        .select(
            F.col("kind").alias("dimension"),
            F.col("id").alias("sk"),
            "code",
            "name",
            F.when(F.col("kind").isin("stage", "branch"), F.col("group_name")).alias("group_name"),
            F.col("sort_order").cast("int").alias("sort_order"),
            F.when(F.col("kind") == "step_type", F.col("limit_days")).cast("int").alias("limit_days"),
            F.when(F.col("kind").isin("step_type", "category"), F.col("flag")).alias("flag"),
            F.when(F.col("kind") == "branch", F.year("started_on")).cast("int").alias("start_year"),
        )
    )
    spark = registry.sparkSession
    members = [
        (k, -1, "n/a", "Not applicable" if k == "loss_reason" else NOT_INFORMED)
        for k in LOOKUP_KINDS
        if k not in NO_UNKNOWN_MEMBER
    ]
    unknown = literal_table(spark, members, "dimension string, sk bigint, code string, name string")
    return rows.unionByName(unknown, allowMissingColumns=True)


def lookup_dimension(registry: DataFrame, kind: str) -> DataFrame:
    """One of the stacked lookup dimensions, keyed ``sk``."""
    return lookup_dimensions(registry).where(F.col("dimension") == kind).drop("dimension")


# ------------------------------------------------------------------------------ bands


def value_band_table(spark_df: DataFrame) -> DataFrame:
    """The five ticket bands with limits and order, plus member -1 (no value)."""
    spark = spark_df.sparkSession
    tops = [None, *config.VALUE_BAND_TOPS]
    rows = []
    for i, label in enumerate(config.VALUE_BAND_LABELS, start=1):
        lower = tops[i - 1] or "0.00"
        upper = tops[i] if i < len(tops) else None
        rows.append((i, label, lower, upper, i))
    rows.append((-1, "No value", None, None, 9))
    return literal_table(
        spark, rows, "sk_value_band int, label string, lower string, upper string, band_order int"
    ).select(
        "sk_value_band",
        "label",
        F.col("lower").cast("decimal(14,2)").alias("lower_exclusive"),
        F.col("upper").cast("decimal(14,2)").alias("upper_inclusive"),
        "band_order",
    )


def dim_value_band(in_scope_quotes: DataFrame) -> DataFrame:
    """Ticket band of every in-scope quote from its gross value."""
    band = value_band("gross_total")
    return in_scope_quotes.select(
        "id",
        band.alias("sk_value_band"),
        F.when(band == -1, 9).otherwise(band).cast("int").alias("band_order"),
    )


def sla_band_table(spark_df: DataFrame) -> DataFrame:
    """SLA bands as data: (band_type, band, lower, upper, label); lower exclusive but 0."""
    spark = spark_df.sparkSession
    cuts = config.SLA_CUTS
    rows = []
    for band_type, labels in (
        ("conversion", config.CONVERSION_BAND_LABELS),
        ("loss", config.LOSS_BAND_LABELS),
    ):
        for i, label in enumerate(labels, start=1):
            rows.append((band_type, i, float(cuts[i - 1]), float(cuts[i]), label))
    return literal_table(
        spark, rows, "band_type string, band int, lower double, upper double, label string"
    )


# ------------------------------------------------------------------------------ customer


def dim_customer(customers: DataFrame, current: DataFrame, registry: DataFrame) -> DataFrame:
    """Canonical customers with geography, first channel, referral flags and quote counts."""
    canon = conform.canonical_customers(customers).select("id", "canonical_id")
    merged = canon.groupBy(F.col("canonical_id").alias("sk_customer")).agg(
        F.count(F.lit(1)).alias("merged_records")
    )
    quotes = (
        core.in_scope(current)
        .select(F.col("customer_id").alias("id"))
        .join(canon, "id")
        .groupBy(F.col("canonical_id").alias("sk_customer"))
        .agg(F.count(F.lit(1)).alias("quotes"))
    )
    channels = core.registry_kind(registry, "channel").select(
        F.col("id").cast("smallint").alias("channel_id"),
        F.col("group_name").alias("channel_group"),
        F.col("name").alias("channel_name"),
    )
    heads = (
        customers.join(canon.where(F.col("canonical_id") == F.col("id")).select("id"), "id")
        .select(
            F.col("id").alias("sk_customer"),
            "name",
            "person_type",
            conform.primary_address(F.col("addresses")).alias("_a"),
            "channel_id",
            F.year("created_at").cast("int").alias("signup_year"),
            F.col("referrer_customer_id").isNotNull().alias("referred_by_customer"),
            F.col("referrer_partner_id").isNotNull().alias("referred_by_partner"),
        )
        .join(channels, "channel_id", "left")
    )
    dim = (
        heads.join(merged, "sk_customer", "left")
        .join(quotes, "sk_customer", "left")
        .select(
            "sk_customer",
            "name",
            "person_type",
            F.coalesce(F.col("_a.district"), F.lit(NOT_INFORMED)).alias("district"),
            F.coalesce(F.col("_a.city"), F.lit(NOT_INFORMED)).alias("city"),
            F.coalesce(F.col("_a.state"), F.lit(NOT_INFORMED)).alias("state"),
            F.coalesce("channel_group", F.lit(NOT_INFORMED)).alias("channel_group"),
            F.coalesce("channel_name", F.lit(NOT_INFORMED)).alias("channel_name"),
            "signup_year",
            "referred_by_customer",
            "referred_by_partner",
            F.coalesce("quotes", F.lit(0)).cast("bigint").alias("quotes"),
            (F.coalesce("quotes", F.lit(0)) > 1).alias("recurring"),
            F.coalesce("merged_records", F.lit(0)).cast("bigint").alias("merged_records"),
        )
    )
    return core.with_unknown_member(
        dim,
        {
            "sk_customer": -1,
            "name": NOT_INFORMED,
            "person_type": NOT_INFORMED,
            "district": NOT_INFORMED,
            "city": NOT_INFORMED,
            "state": NOT_INFORMED,
            "channel_group": NOT_INFORMED,
            "channel_name": NOT_INFORMED,
            "signup_year": -1,
            "referred_by_customer": False,
            "referred_by_partner": False,
            "quotes": 0,
            "recurring": False,
            "merged_records": 0,
        },
    )
