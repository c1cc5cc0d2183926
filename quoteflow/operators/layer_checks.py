"""Checks of one layer against the one before: silver against the extract, gold against silver.

Every check is a row ``(check, ..., ok)``. The checks of one table are fused into one
aggregate over it, so each table is scanned once per gate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow import config
from quoteflow.operators import conform, core, gates
from quoteflow.session import literal_table


def _rows(spark_df: DataFrame, agg: DataFrame, names: list[str], value: str) -> DataFrame:
    return agg.select(*[F.col(n).cast("double").alias(n) for n in names]).unpivot(
        [], names, "check", value
    )


# ------------------------------------------------------------------ silver


def silver_quotes(current: DataFrame, registry: DataFrame, trail: DataFrame,
                  lines: DataFrame) -> DataFrame:
    """The silver quote table: current quotes with scope, close date and item rollup."""
    q = conform.with_stage_group(current, registry)
    q = q.withColumn("in_scope", core.in_scope_condition())
    q = core.with_close_at(q, trail)
    return conform.with_item_rollup(q, lines)


def silver_conservation(quotes: DataFrame, silver: DataFrame, lines: DataFrame,
                        silver_lines: DataFrame, current_only: bool = False) -> DataFrame:
    """Silver keeps every quote and line of the extract and conserves gross totals.

    ``current_only`` says that ``quotes`` holds current rows only.
    """
    cur = quotes if current_only else core.current_quotes(quotes)
    sums = core.one_row_join(
        silver.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("id").alias("ids"),
            core.count_if(F.col("in_scope")).alias("in_scope"),
            core.sum_or_zero("gross_total").alias("gross"),
        ),
        quotes.agg(F.count_distinct("id").alias("raw_ids")),
        cur.agg(
            core.count_if(core.in_scope_condition()).alias("raw_in_scope"),
            core.sum_or_zero("gross_total").alias("raw_gross"),
        ),
        lines.agg(F.count(F.lit(1)).alias("raw_lines")),
        silver_lines.agg(F.count(F.lit(1)).alias("silver_lines")),
    )
    rows = sums.select(
        F.col("rows").cast("double").alias("unique_quote_id"),
        F.col("rows").cast("double").alias("quote_rows"),
        F.col("silver_lines").cast("double").alias("line_rows"),
        F.col("in_scope").cast("double").alias("in_scope"),
        F.col("gross").cast("double").alias("gross_sum"),
        (F.col("rows") == F.col("ids")).alias("ok_unique_quote_id"),
        (F.col("rows") == F.col("raw_ids")).alias("ok_quote_rows"),
        (F.col("silver_lines") == F.col("raw_lines")).alias("ok_line_rows"),
        (F.col("in_scope") == F.col("raw_in_scope")).alias("ok_in_scope"),
        (F.abs(F.col("gross") - F.col("raw_gross")) <= F.lit(0.01)).alias("ok_gross_sum"),
    )
    names = ["unique_quote_id", "quote_rows", "line_rows", "in_scope", "gross_sum"]
    stack = ", ".join(f"'{n}', {n}, ok_{n}" for n in names)
    return rows.selectExpr(f"stack({len(names)}, {stack}) AS (check, observed, ok)")


def silver_invariants(current: DataFrame, trail: DataFrame, commissions: DataFrame,
                      customers: DataFrame) -> DataFrame:
    """Blocking invariants: close dates follow stage, no negative durations, valid
    canonical customers, no orphan commissions."""
    q = core.with_close_at(current, trail).agg(
        core.count_if(core.is_closed() & F.col("close_at").isNull()).alias("closed_without_date"),
        core.count_if(core.is_open() & F.col("close_at").isNotNull()).alias("open_with_date"),
        core.count_if(F.col("days_to_close") < 0).alias("negative_duration"),
    )
    canon = conform.canonical_customers(customers)
    bad = canon.where(F.col("canonical_id").isNull() | (F.col("canonical_id") > F.col("id")))
    orphans = commissions.join(current.select(F.col("id").alias("quote_id")), "quote_id", "left_anti")
    rows = core.one_row_join(
        q,
        bad.agg(F.count(F.lit(1)).alias("bad_canonical")),
        orphans.agg(F.count(F.lit(1)).alias("orphan_commission")),
    )
    names = ["closed_without_date", "open_with_date", "negative_duration", "bad_canonical",
             "orphan_commission"]
    return rows.unpivot([], names, "check", "violations").select(
        "check", F.col("violations").cast("bigint"), (F.col("violations") == 0).alias("ok")
    )


def silver_rule_impact(current, registry, trail, lines, steps, audit, installments, payments,
                       commissions, customers, receivables) -> DataFrame:
    """Rows touched by each conforming rule: ``table_name, rule, rows``. Informative only."""
    t_date = core.as_of_date(current)
    q = silver_quotes(current, registry, trail, lines)
    q = q.join(conform.free_text_partner(current), "id", "left")
    q = q.join(conform.current_step(current, steps, registry), "id", "left")
    q = q.join(conform.won_without_receivable(current, receivables), "id", "left")
    quote_rules = q.agg(
        core.count_if(conform.sentinel_close()).alias("sentinel_close"),
        core.count_if(conform.closed_before_created()).alias("closed_before_created"),
        core.count_if(F.col("close_at").isNotNull()).alias("close_date_from_trail"),
        core.count_if(F.col("gross_total") == 0).alias("zero_value"),
        core.count_if(F.col("items_mismatch")).alias("item_mismatch"),
        core.count_if(F.col("partner_text").isNotNull()).alias("free_text_partner"),
        core.count_if(F.col("won_without_steps")).alias("won_without_steps"),
        core.count_if(F.col("won_without_receivable")).alias("won_without_receivable"),
    )
    cust = conform.silver_customers(customers).agg(
        core.count_if(F.col("is_duplicate")).alias("duplicate_customer"),
        core.count_if(F.col("missing_district")).alias("missing_district"),
    )
    addr = conform.silver_addresses(customers).agg(
        core.count_if(F.col("missing_postcode")).alias("missing_postcode")
    )
    late = conform.late_steps(steps, registry, t_date).agg(core.count_if(F.col("late")).alias("late_step"))
    amounts = conform.audit_amounts(audit).join(audit.select("id", "field", "new_value"), "id").agg(
        core.count_if(
            F.col("field").isin(*conform.AMOUNT_FIELDS)
            & F.col("new_value").isNotNull()
            & (F.col("new_value") != config.CREATION_MARKER)
            & F.col("new_amount").isNull()
        ).alias("unparsed_amount")
    )
    inst = conform.installment_status(installments, payments, t_date).agg(
        core.count_if(F.col("overdue")).alias("overdue_installment")
    )
    comm = conform.commission_variance(commissions, current).agg(
        core.count_if(F.col("divergent")).alias("divergent_commission")
    )
    parts = [
        ("quotes", quote_rules),
        ("customer_accounts", cust),
        ("addresses", addr),
        ("quote_steps", late),
        ("quote_audit", amounts),
        ("installments", inst),
        ("commissions", comm),
    ]
    return core.union_all([
        agg.unpivot([], agg.columns, "rule", "rows").select(
            F.lit(table).alias("table_name"), "rule", F.col("rows").cast("bigint")
        )
        for table, agg in parts
    ])


# ------------------------------------------------------------------ gold


def gold_reconcile(scoped: DataFrame, receivables: DataFrame, installments: DataFrame,
                   lines: DataFrame, commissions: DataFrame, fact_quote: DataFrame, fact_sale: DataFrame,
                   fact_installment: DataFrame, fact_quote_item: DataFrame,
                   fact_commission: DataFrame) -> DataFrame:
    """Gold facts against silver: row counts exactly, money sums within 0.5; an empty sum is 0."""
    ids = scoped.select(F.col("id").alias("quote_id"))
    live = (
        installments.where(F.col("cancelled_on").isNull())
        .join(receivables.select(F.col("id").alias("receivable_id"), "quote_id"), "receivable_id")
        .join(ids, "quote_id")
    )
    items = lines.where(F.col("cancelled_at").isNull()).join(ids, "quote_id")
    silver_vals = core.one_row_join(
        scoped.agg(
            F.count(F.lit(1)).alias("quote_rows"),
            core.count_if(core.is_won()).alias("sale_rows"),
            F.sum(F.when(core.is_won(), F.col("net_total"))).alias("net_sum"),
            F.sum("gross_total").alias("gross_sum"),
        ),
        commissions.join(ids, "quote_id").agg(F.sum("amount").alias("commission_sum")),
        live.agg(F.count(F.lit(1)).alias("installment_rows")),
        items.agg(F.sum("line_total").alias("active_item_sum")),
    )
    gold_vals = core.one_row_join(
        fact_quote.agg(
            F.count(F.lit(1)).alias("quote_rows"),
            F.sum("gross").alias("gross_sum"),
        ),
        fact_commission.agg(F.sum("amount").alias("commission_sum")),
        fact_sale.agg(F.count(F.lit(1)).alias("sale_rows"), F.sum("net").alias("net_sum")),
        fact_installment.agg(F.count(F.lit(1)).alias("installment_rows")),
        fact_quote_item.where(F.col("is_cancelled") == 0).agg(F.sum("line_total").alias("active_item_sum")),
    )
    names = ["quote_rows", "sale_rows", "installment_rows", "net_sum", "gross_sum",
             "commission_sum", "active_item_sum"]
    numbers = [F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for n in names]
    sv = silver_vals.select(*numbers).unpivot([], names, "check", "silver_value")
    gv = gold_vals.select(*numbers).unpivot([], names, "check", "gold_value")
    counts = ["quote_rows", "sale_rows", "installment_rows"]
    diff = F.abs(F.col("silver_value") - F.col("gold_value"))
    ok = F.when(F.col("check").isin(*counts), F.col("silver_value") == F.col("gold_value")).otherwise(diff <= 0.5)
    return sv.join(gv, "check").select("check", "silver_value", "gold_value", F.coalesce(ok, F.lit(False)).alias("ok"))


def grain_check(table: DataFrame, name: str, key: str) -> DataFrame:
    """Rows minus distinct keys of one table (0 when the key is unique)."""
    return table.agg(
        (F.count(F.lit(1)) - F.count_distinct(key)).cast("bigint").alias("extra_rows")
    ).select(F.lit(name).alias("table_name"), "extra_rows", (F.col("extra_rows") == 0).alias("ok"))


def gold_grain(fact_quote, fact_sale, dim_customer, dim_calendar) -> DataFrame:
    return (
        grain_check(fact_quote, "fact_quote", "sk_quote")
        .unionByName(grain_check(fact_sale, "fact_sale", "sk_quote"))
        .unionByName(grain_check(dim_customer, "dim_customer", "sk_customer"))
        .unionByName(grain_check(dim_calendar, "dim_calendar", "sk_date"))
    )


#: Keys whose dimension has another name than they have.
KEY_ROLES = {"designer": "seller", "category": "item_category"}


def foreign_keys(facts_by_name: Mapping[str, DataFrame], dims_by_name: Mapping[str, DataFrame]
                 ) -> list[tuple[str, str, str, str]]:
    """Every fact column that points at a dimension: ``(fact, column, dimension, key)``.

    Columns are named for where they lead: ``sk_room`` to ``dim_room``, all dates to the calendar.
    A dimension's key is its first column.
    """
    found = []
    for fact, rows in sorted(facts_by_name.items()):
        for column in rows.columns:
            role = column.removeprefix("sk_")
            dim = "dim_calendar" if role.endswith("date") else f"dim_{KEY_ROLES.get(role, role)}"
            if role != column and dim in dims_by_name:
                found.append((fact, column, dim, dims_by_name[dim].columns[0]))
    return found


def orphans_by_fact(facts_by_name: dict[str, DataFrame], dims_by_name: dict[str, DataFrame],
                    pairs=None) -> DataFrame:
    """Orphan rows for every (fact, column, dimension, key) pair, one pass per fact.

    ``pairs`` default to all foreign keys.

    Each fact's key columns are unpivoted to (column, dimension, key) rows and anti-joined
    once with the keys of all dimensions, so each fact is read once however many keys it
    has. A null key has no dimension row and counts as an orphan.
    """
    spark = next(iter(facts_by_name.values())).sparkSession
    pairs = pairs or foreign_keys(facts_by_name, dims_by_name)
    dim_keys = core.union_all([
        dims_by_name[dim].select(F.lit(dim).alias("dimension"), F.col(key).cast("bigint").alias("key"))
        for dim, key in sorted({(d, k) for _, _, d, k in pairs})
    ]).distinct()
    by_fact: dict[str, list] = {}
    for fact, col, dim, _ in pairs:
        by_fact.setdefault(fact, []).append((col, dim))
    rows = []
    for fact, cols in by_fact.items():
        entries = ", ".join(f"'{c}', '{d}', CAST(`{c}` AS BIGINT)" for c, d in cols)
        rows.append(
            facts_by_name[fact].selectExpr(
                f"'{fact}' AS fact", f"stack({len(cols)}, {entries}) AS (column, dimension, key)"
            )
        )
    # Only distinct keys with their counts are shuffled, so a key on a third of all rows is cheap.
    keyed = core.union_all(rows).groupBy("fact", "column", "dimension", "key").agg(
        F.count(F.lit(1)).alias("rows"))
    orphan_rows = keyed.join(dim_keys, ["dimension", "key"], "left_anti")
    counts = orphan_rows.groupBy("fact", "column", "dimension").agg(F.sum("rows").alias("orphans"))
    spec = literal_table(
        spark, [(f, c, d) for f, c, d, _ in pairs], "fact string, column string, dimension string"
    )
    return spec.join(counts, ["fact", "column", "dimension"], "left").select(
        "fact", "column", "dimension",
        F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"),
        (F.coalesce("orphans", F.lit(0)) == 0).alias("ok"),
    )


def gold_snapshot_coherence(fact_quote: DataFrame, positions: DataFrame) -> DataFrame:
    per_date = positions.groupBy("position_date").agg(
        F.sum(F.when(F.col("stage_group") == "OPEN", F.col("quotes"))).alias("open_pos"),
        F.sum(F.when(F.col("stage_group") == "WON", F.col("quotes"))).alias("won_pos"),
    )
    # One row per month end: taking the latest is a sort of a few dozen rows.
    last = per_date.orderBy(F.col("position_date").desc()).limit(1).select("open_pos", "won_pos")
    fq = fact_quote.agg(
        F.sum("is_open").alias("open_now"),
        F.sum("is_won").alias("won_now"),
        core.count_if((F.col("is_open") == 1) & (F.col("sk_close_date") != -1)).alias("open_key"),
        core.count_if((F.col("is_closed") == 1) & (F.col("sk_close_date") == -1)).alias("closed_key"),
    )
    r = core.one_row_join(fq, last).select(
        F.col("open_now").cast("bigint").alias("e1"),
        F.coalesce("open_pos", F.lit(0)).cast("bigint").alias("o1"),
        F.col("won_now").cast("bigint").alias("e2"),
        F.coalesce("won_pos", F.lit(0)).cast("bigint").alias("o2"),
        F.lit(0).cast("bigint").alias("e3"),
        F.col("open_key").alias("o3"),
        F.lit(0).cast("bigint").alias("e4"),
        F.col("closed_key").alias("o4"),
    )
    return r.selectExpr(
        "stack(4, 'last_position_open', e1, o1, 'last_position_won', e2, o2, "
        "'open_close_key', e3, o3, 'closed_close_key', e4, o4) AS (check, expected, observed)"
    ).withColumn("ok", F.col("expected") == F.col("observed"))


def calendar_coverage(dim_calendar: DataFrame, start=config.CALENDAR_START,
                      end=config.CALENDAR_END) -> DataFrame:
    expected = (end - start).days + 1 + 1
    return dim_calendar.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("calendar_coverage").alias("check"),
        F.lit(expected).cast("bigint").alias("expected"),
        F.col("rows").cast("bigint").alias("observed"),
        (F.col("rows") == expected).alias("ok"),
    )


def lag_resolution(dim_calendar: DataFrame) -> DataFrame:
    """From the calendar's third year on: days whose keys one or two years back are no day in it."""
    days = dim_calendar.where(F.col("sk_date") != -1)
    known = days.select("sk_date").distinct()
    looked_at = days.where(F.col("year") >= days.agg(F.min("year")).scalar() + 2)
    for lag in ("1y", "2y"):
        looked_at = looked_at.join(
            known.select(F.col("sk_date").alias(f"sk_date_{lag}"), F.lit(True).alias(f"found_{lag}")),
            f"sk_date_{lag}", "left")
    return looked_at.agg(
        F.count(F.lit(1)).alias("days"),
        *(core.count_if(F.col(f"found_{lag}").isNull()).alias(f"without_{lag}") for lag in ("1y", "2y")))


def band_contiguity(bands: DataFrame) -> DataFrame:
    """Every SLA band ends where the next band of its type begins."""
    # The band table holds ten rows; the window runs over that configuration table.
    w = Window.partitionBy("band_type").orderBy("band")
    gaps = bands.select(
        "upper", F.lead("lower").over(w).alias("next_lower")
    ).where(F.col("next_lower").isNotNull() & (F.col("next_lower") != F.col("upper")))
    return gaps.agg(F.count(F.lit(1)).alias("gaps")).select(
        F.lit("band_contiguity").alias("check"),
        F.lit(0).cast("bigint").alias("expected"),
        F.col("gaps").cast("bigint").alias("observed"),
        (F.col("gaps") == 0).alias("ok"),
    )


def gold_conversion(fact_quote: DataFrame, days: int = config.MATURE_DAYS) -> DataFrame:
    """Mature conversion per creation year recomputed from the quote fact (T from the fact)."""
    created = F.to_date(F.col("sk_created_date").cast("string"), "yyyyMMdd")
    t = fact_quote.agg(F.max(created)).scalar()
    mature = (F.year(created) == F.year(t)) | (created <= F.date_sub(t, days))
    q = fact_quote.where((F.col("is_closed") == 1) & mature)
    return q.groupBy(F.concat(F.lit("conversion_"), F.col("year").cast("string")).alias("check")).agg(
        F.avg(F.col("is_won").cast("double")).alias("value")
    )


def gold_conversion_bands(fact_quote: DataFrame) -> DataFrame:
    ranges = gates.range_table(
        fact_quote, {f"conversion_{y}": v for y, v in config.MATURE_CONVERSION_RANGES.items()}
    )
    return gates.band_gate(gold_conversion(fact_quote), ranges)


def ok_rows(df: DataFrame, group: str, check: Column, value: Column) -> DataFrame:
    """Normalises a check table to ``group, check, value, ok``."""
    return df.select(
        F.lit(group).alias("group"), check.cast("string").alias("check"),
        value.cast("double").alias("value"), F.col("ok"),
    )
