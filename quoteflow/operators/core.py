"""Shared building blocks: current row per key, scope, as-of instant, child rollups.

These are written once with column names as arguments and reused by every layer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow import config


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps one row per key: the first in ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the shuffle, so a
    key with very many versions is cut down on the map side, and columns the caller does not
    use are pruned from the scan.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_quotes(quotes: DataFrame) -> DataFrame:
    """Current row of every quote: highest ``rv``, then greatest ``load_id`` (as text)."""
    return latest_per_key(quotes, ["id"], [F.col("rv").desc(), F.col("load_id").desc()])


def in_scope_condition() -> Column:
    """Sale quotes that were not cancelled."""
    return (F.col("type_id") == config.SALE_TYPE_ID) & F.col("cancelled_at").isNull()


def in_scope(current: DataFrame) -> DataFrame:
    """Current quotes that count in the funnel."""
    return current.where(in_scope_condition())


def in_scope_quotes(quotes: DataFrame) -> DataFrame:
    """In-scope current quotes straight from the versioned extract."""
    return in_scope(current_quotes(quotes))


def as_of(current: DataFrame) -> Column:
    """T: the latest ``created_at`` among current quotes, as a scalar subquery."""
    return current.agg(F.max("created_at")).scalar()


def as_of_date(current: DataFrame) -> Column:
    """Date of T."""
    return F.to_date(as_of(current))


def is_open() -> Column:
    return F.col("stage_id").isin(*config.OPEN_STAGES)


def is_won() -> Column:
    return F.col("stage_id") == config.WON_STAGE


def is_lost() -> Column:
    return F.col("stage_id") == config.LOST_STAGE


def is_closed() -> Column:
    return F.col("stage_id").isin(*config.CLOSED_STAGES)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def first_closing(trail: DataFrame) -> DataFrame:
    """Earliest trail entry into won or lost per quote: ``quote_id, close_at``.

    A quote lost, reopened and then won keeps its first closing.
    """
    return (
        trail.where(F.col("stage_id").isin(*config.CLOSED_STAGES))
        .groupBy("quote_id")
        .agg(F.min("entered_at").alias("close_at"))
    )


def with_close_at(current: DataFrame, trail: DataFrame) -> DataFrame:
    """Adds ``close_at`` (first closing, closed quotes only) and ``days_to_close``."""
    closing = first_closing(trail).select(F.col("quote_id").alias("id"), F.col("close_at").alias("_first"))
    close_at = F.when(is_closed(), F.col("_first"))
    return current.join(closing, "id", "left").select(
        *[F.col(c) for c in current.columns],
        close_at.alias("close_at"),
        F.datediff(F.to_date(close_at), F.to_date("created_at")).cast("int").alias("days_to_close"),
    )


def with_win_date(current: DataFrame, trail: DataFrame) -> DataFrame:
    """Adds ``win_date``: the date of the first closing of a won quote, else null."""
    closing = first_closing(trail).select(F.col("quote_id").alias("id"), F.col("close_at").alias("_first"))
    return current.join(closing, "id", "left").select(
        *[F.col(c) for c in current.columns], F.when(is_won(), F.to_date("_first")).alias("win_date")
    )


def last_trail_entry(trail: DataFrame, up_to_date: Column | None = None) -> DataFrame:
    """Latest trail row per quote (latest ``entered_at``, then highest id).

    With ``up_to_date``, only entries whose date is on or before it are considered.
    Returns ``quote_id, last_stage, last_entered_at``. An aggregate, not a window, so a
    quote with a very long trail is reduced on the map side.
    """
    t = trail
    if up_to_date is not None:
        t = t.where(F.to_date("entered_at") <= up_to_date)
    return (
        t.groupBy("quote_id")
        .agg(F.max(F.struct("entered_at", "id", "stage_id")).alias("_last"))
        .select(
            "quote_id",
            F.col("_last.stage_id").alias("last_stage"),
            F.col("_last.entered_at").alias("last_entered_at"),
        )
    )


def exists_flag(
    df: DataFrame, key: str, other: DataFrame, other_key: str, name: str
) -> DataFrame:
    """Adds boolean ``name``: some ``other`` row has ``other_key`` equal to ``key``."""
    keys = other.select(F.col(other_key).alias(key), F.lit(True).alias(f"_{name}")).distinct()
    return df.join(keys, key, "left").select(
        *[F.col(c) for c in df.columns], F.coalesce(F.col(f"_{name}"), F.lit(False)).alias(name)
    )


def count_children(
    df: DataFrame,
    key: str,
    child: DataFrame,
    child_key: str,
    name: str,
    where: Column | None = None,
) -> DataFrame:
    """Adds ``name``: number of ``child`` rows pointing at ``key`` (0 when none).

    The children are counted per key before the join, so the join is one-to-one.
    """
    c = child if where is None else child.where(where)
    counts = c.groupBy(F.col(child_key).alias(key)).agg(F.count(F.lit(1)).alias(f"_{name}"))
    return df.join(counts, key, "left").select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col(f"_{name}"), F.lit(0)).cast("bigint").alias(name),
    )


def with_unknown_member(df: DataFrame, values: dict) -> DataFrame:
    """Appends one special member (such as -1 "not informed") to a dimension.

    Columns missing from ``values`` are null; every value is cast to the column's type.
    """
    cols = []
    for f in df.schema.fields:
        v = values.get(f.name)
        cols.append(F.lit(v).cast(f.dataType).alias(f.name))
    spark = df.sparkSession
    member = spark.range(1).select(*cols)
    return df.unionByName(member)


def registry_kind(registry: DataFrame, kind: str) -> DataFrame:
    """Registry rows of one kind, one row per id (repeated rows collapse)."""
    return registry.where(F.col("kind") == kind).dropDuplicates(["kind", "id"])


def sum_or_zero(c: Column | str, dtype: str = "decimal(18,2)") -> Column:
    """Sum that reads as 0 when there is nothing to add."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype)


def month_spine(spark_df: DataFrame, start, t_date: Column) -> DataFrame:
    """Position dates: every month end from ``start`` to T's month, the last replaced by T.

    ``spark_df`` is any DataFrame of the session; only its session is used.
    """
    spark = spark_df.sparkSession
    start_lit = F.lit(start).cast("date")
    months = F.sequence(
        F.trunc(start_lit, "month"), F.trunc(t_date, "month"), F.expr("interval 1 month")
    )
    return (
        spark.range(1)
        .select(F.explode(months).alias("month_start"), t_date.alias("_t"))
        .select(
            F.least(F.last_day("month_start"), F.col("_t")).alias("position_date"),
        )
    )


def one_row_join(*aggs: DataFrame) -> DataFrame:
    """Puts several one-row aggregates side by side in one plan.

    Each input must be a global aggregate (exactly one row). Joining them on a constant
    key keeps everything in one query, so shared inputs are computed once, where separate
    scalar subqueries would each recompute theirs.
    """
    out = aggs[0].withColumn("_one", F.lit(1))
    for a in aggs[1:]:
        out = out.join(a.withColumn("_one", F.lit(1)), "_one")
    return out.drop("_one")


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Unions many DataFrames by name as a balanced tree.

    A left-deep chain of unions is re-analysed at every step, which grows quadratically
    with the number of parts; a balanced tree keeps plan construction near-linear.
    """
    parts = list(parts)
    while len(parts) > 1:
        nxt = [parts[i].unionByName(parts[i + 1]) for i in range(0, len(parts) - 1, 2)]
        if len(parts) % 2:
            nxt.append(parts[-1])
        parts = nxt
    return parts[0]


def version_history(quotes: DataFrame) -> DataFrame:
    """Every version of every quote in row-version order, with the values before and after.

    Deliveries of one version count once, with the values of the greatest load id. A quote's
    window holds its distinct versions only.
    """
    versions = quotes.groupBy("id", "rv").agg(
        F.min("load_id").alias("first_load_id"),
        F.max(F.struct("load_id", "updated_at", "stage_id", "net_total")).alias("v"))
    w = Window.partitionBy("id").orderBy("rv")
    upcoming = F.lead("rv").over(w)
    return versions.select(
        "id", "rv", F.row_number().over(w).alias("version_no"), "first_load_id",
        F.col("v.updated_at").alias("valid_from"), F.lead("v.updated_at").over(w).alias("valid_to"),
        upcoming.isNull().alias("is_current"), F.lag("v.stage_id").over(w).alias("stage_before"),
        F.col("v.stage_id").alias("stage_id"), F.lag("v.net_total").over(w).alias("net_before"),
        F.col("v.net_total").alias("net_total"))


def fingerprint(columns: Sequence[str]) -> Column:
    """128 bits of a row's values; a null differs from every value and from a null elsewhere."""
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns))
    return F.struct(F.xxhash64(nulls, *columns).alias("a"),
                    F.xxhash64(F.lit("b"), *reversed(columns), nulls).alias("b"))
