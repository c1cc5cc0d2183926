"""Sales and finance tables put back to a past instant."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.operators import core

#: When a row came to be; installments come with their receivable.
BORN = {"quotes": "created_at", "quote_lines": "created_at", "quote_steps": "created_at", "stage_trail": "entered_at",
        "follow_ups": "contacted_at", "receivables": "issued_on", "payments": "paid_on", "commissions": "calculated_on"}

#: What happened to a row later, and the columns that tell of it.
LATER = {
    "quotes": {"closed_at": ("closed_by", "loss_reason_id"), "cancelled_at": ("cancelled_by",), "updated_at": ()},
    "quote_lines": {"cancelled_at": ()},
    "quote_steps": {"finished_at": ("finished_by",), "cancelled_at": ("cancelled_by",)},
    "stage_trail": {"left_at": ()},
    "receivables": {"cancelled_on": ("cancel_reason",)},
    "installments": {"cancelled_on": ()},
    "commissions": {"paid_on": ()},
}
TABLES = (*BORN, "installments")


def rewind_tables(t: Mapping[str, DataFrame], instant: Column) -> dict[str, DataFrame]:
    """The nine tables as they stood at ``instant``, in their own columns.

    ``quotes`` holds current rows. Later rows are dropped; of the others, what happened later is
    blanked together with who did it. A quote's stage is that of its latest trail entry, an
    installment is paid if no payment of it came later. Dates compare with the instant's date.
    """
    def reached(table: DataFrame, column: str) -> Column:
        is_date = table.schema[column].dataType.typeName() == "date"
        return F.col(column) <= (F.to_date(instant) if is_date else instant)

    out = {}
    for name in TABLES:
        table = t[name] if name == "installments" else t[name].where(reached(t[name], BORN[name]))
        for column, others in LATER.get(name, {}).items():
            future = F.coalesce(~reached(table, column), F.lit(False))
            blanked = {c: F.when(~future, F.col(c)) for c in (column, *others)}
            flag = {"commissions": "is_paid", "quote_steps": "finished_manually"}.get(name)
            if flag and column in ("paid_on", "finished_at"):
                blanked[flag] = F.when(future, False).otherwise(F.col(flag))
            table = table.withColumns(blanked)
        out[name] = table

    last = core.last_trail_entry(out["stage_trail"]).select(F.col("quote_id").alias("id"), "last_stage")
    quotes = out["quotes"].join(last, "id", "left").withColumn("stage_id", F.col("last_stage"))
    out["quotes"] = quotes.select(t["quotes"].columns)
    receivables = out["receivables"].select(F.col("id").alias("receivable_id"))
    paid_later = t["payments"].where(F.col("paid_on") > F.to_date(instant)).select(
        F.col("installment_id").alias("id"), F.lit(True).alias("_later")).distinct()
    out["installments"] = (
        out["installments"].join(receivables, "receivable_id", "left_semi").join(paid_later, "id", "left")
        .withColumn("is_paid", F.col("is_paid") & F.col("_later").isNull()).select(t["installments"].columns))
    return out


def quote_states(t: Mapping[str, DataFrame], t_date: Column) -> DataFrame:
    """One row per quote of rewound tables: stage, children and what was paid and owed."""
    received = t["payments"].groupBy(F.col("installment_id").alias("id")).agg(F.sum("amount").alias("received"))
    live = t["receivables"].where("cancelled_on is null").select(F.col("id").alias("receivable_id"), "quote_id")
    owed = (
        t["installments"].where("cancelled_on is null").join(live, "receivable_id").join(received, "id", "left")
        .groupBy("quote_id").agg(
            F.count(F.lit(1)).alias("installments"), core.count_if(F.col("is_paid")).alias("paid"),
            core.count_if(~F.col("is_paid") & (F.col("due_on") < t_date)).alias("overdue"),
            F.sum("received").alias("received")))
    q = t["quotes"].select("id", "stage_id", F.col("cancelled_at").isNotNull().alias("is_cancelled"))
    q = core.count_children(q, "id", t["quote_lines"], "quote_id", "items", F.col("cancelled_at").isNull())
    q = core.count_children(q, "id", t["follow_ups"], "quote_id", "follow_ups")
    q = core.count_children(q, "id", t["commissions"], "quote_id", "commissions")
    q = core.count_children(q, "id", t["quote_steps"], "quote_id", "open_steps",
                            F.col("finished_at").isNull() & F.col("cancelled_at").isNull())
    zero = F.lit(0).cast("bigint")
    return q.withColumnRenamed("id", "quote_id").join(owed, "quote_id", "left").select(
        *(F.col(c) for c in ("quote_id", "stage_id", "is_cancelled", "items", "follow_ups", "commissions", "open_steps")),
        *(F.coalesce(c, zero).alias(c) for c in ("installments", "paid", "overdue")),
        F.coalesce("received", F.lit(0)).cast("decimal(18,2)").alias("received"))
