"""Refresh of the facts after new loads, by recomputing only what the loads affect.

Every source table has a mirror that tells which rows changed since the last refresh. Their
quotes are followed through all child tables, and only these quotes' rows are computed anew, in
buckets of neighbouring quotes. The funnel fact keeps the dated changes of every quote: past
months are corrected by the difference between a quote's old and new changes, and later months
continue from the last full month. Then the published copy gets the years whose rows changed.

One log entry, written last, names the state of all mirrors and facts. A refresh that stops
earlier has changed nothing, and the next one takes up all changes since the last entry.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import config
from quoteflow.functions import normalize_name
from quoteflow.operators import core, facts
from quoteflow.session import kept, literal_table
from quoteflow.sources import publish
from quoteflow.sources.buckets import LAYOUT, BucketStore, Layout, span_for
from quoteflow.sources.capture import SnapshotLoader
from quoteflow.sources.ingest import ControlTables

FACT_KEYS = {
    "fact_quote": ["sk_quote"], "fact_sale": ["sk_quote"], "fact_commission": ["sk_commission"],
    "fact_quote_item": ["sk_quote_item"], "fact_installment": ["sk_installment"],
    "fact_follow_up": ["sk_follow_up"], "fact_funnel_position": ["position_date", *facts.FUNNEL_KEYS],
}
#: Child tables that name their quote.
CHILDREN = ("quote_lines", "stage_trail", "follow_ups", "quote_audit", "receivables", "commissions")
SOURCES = ("quotes", *CHILDREN, "installments", "payments", "customer_accounts", "registry")

STATE = f"seq bigint, as_of date, layouts map<string, {LAYOUT}>"
REPORT = ("table_name string, year int, rows_before bigint, rows_after bigint, added bigint, "
          "removed bigint, changed bigint, rewritten boolean")


def _month(day: dt.date) -> int:
    start = config.SNAPSHOT_START
    return (day.year - start.year) * 12 + day.month - start.month


class GoldRefresh:
    """Mirrors, facts and published facts of one star schema below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.control = ControlTables(spark, os.path.join(root, "_control"))
        self.loaders = {name: SnapshotLoader(
            spark, os.path.join(root, "staging"), None, name,
            ("id", "kind") if name == "registry" else ("id",)) for name in SOURCES}
        self.stores = {name: BucketStore(
            spark, os.path.join(root, "gold", name),
            "sk_position_date" if name == "fact_funnel_position" else "sk_quote")
            for name in (*FACT_KEYS, "funnel_changes")}

    def state(self) -> dict | None:
        log = self.control.read("refreshes")
        row = None if log is None else log.orderBy(F.desc("seq")).first()
        return row and {"seq": row["seq"], "as_of": row["as_of"],
                        "layouts": {k: Layout(**v.asDict()) for k, v in row["layouts"].items()}}

    def fact(self, name: str) -> DataFrame:
        """A fact as of the last refresh."""
        return self.stores[name].read(self.state()["layouts"][name])

    def run(self, sources: Mapping[str, DataFrame], run_id: str, run_time: dt.datetime) -> DataFrame:
        """Brings facts and published copy up to date with the source tables.

        Returns one row per fact and year, before or after: its rows, and how many were added,
        removed or changed by key. Only years with such rows are published again, and their
        published content must equal the fact's, or the run fails.
        """
        before = self.state()
        sources = dict(sources) | {
            "quotes": core.current_quotes(sources["quotes"]).drop("load_id"),
            "customer_accounts": sources["customer_accounts"].select("id", "name")}
        with ThreadPoolExecutor(max_workers=6) as pool:
            list(pool.map(lambda n: self.loaders[n].load(sources[n], run_id, run_time), SOURCES))
        layouts = {f"staging/{n}": loader.last()["layout"] for n, loader in self.loaders.items()}
        t = {n: self.loaders[n].store.read(layouts[f"staging/{n}"]).select(sources[n].columns) for n in SOURCES}
        low, high, latest = t["quotes"].agg(F.min("id"), F.max("id"), F.max("created_at")).first()
        as_of = latest.date() if latest else config.SNAPSHOT_START
        # Master data colours every row, so a change there makes everything new.
        whole = before is None or before["layouts"]["staging/registry"].parts != layouts["staging/registry"].parts
        affected = None if whole else self._affected(t, before, as_of)
        rows = fact_rows(_limited(t, affected), F.lit(as_of))
        folder = f"{(before['seq'] if before else 0) + 1:06d}-{run_id}"

        def write(name: str) -> tuple[str, Layout]:
            old = None if affected is None else before["layouts"][name]
            touched, new = None, rows[name]
            if old:
                touched = affected.agg(F.collect_set(old.bucket("sk_quote"))).first()[0]
                others = self.stores[name].read(old, touched).join(affected, "sk_quote", "left_anti")
                new = others.unionByName(new)
            return name, self.stores[name].write(new, folder, old, span_for(low, high), touched)

        with ThreadPoolExecutor(max_workers=4) as pool:
            layouts |= dict(pool.map(write, rows))
        layouts["fact_funnel_position"] = self._funnel(
            before, layouts["funnel_changes"], affected, as_of, t["registry"], folder)

        with ThreadPoolExecutor(max_workers=4) as pool:
            reports = list(pool.map(lambda n: self._publish(n, before, layouts[n], affected), FACT_KEYS))
        entry = ((before["seq"] if before else 0) + 1, as_of,
                 {k: (v.columns, v.span, v.parts) for k, v in layouts.items()})
        self.control.append("refreshes", literal_table(self.spark, [entry], STATE))
        return literal_table(self.spark, sum(reports, []), REPORT)

    def _affected(self, t: Mapping[str, DataFrame], before: dict, as_of: dt.date) -> DataFrame:
        """Quotes with a fact row that the changes since the last refresh may alter: ``sk_quote``."""
        changed = {n: loader.changed_since(before["layouts"][f"staging/{n}"]) for n, loader in self.loaders.items()}
        receivable = t["receivables"].select(F.col("id").alias("receivable_id"), "quote_id")
        paid = changed["payments"].select(F.col("installment_id").alias("id")).join(t["installments"], "id")
        since, until = sorted((before["as_of"], as_of))
        due = t["installments"].where(
            ~F.col("is_paid") & (F.col("due_on") >= F.lit(since)) & (F.col("due_on") < F.lit(until)))
        installments = core.union_all([df.select("receivable_id") for df in (changed["installments"], paid, due)])
        names = changed["customer_accounts"].select(normalize_name("name").alias("name"))
        accounts = t["customer_accounts"].select("id", normalize_name("name").alias("name")).join(
            names, "name", "left_semi").select("id").union(changed["customer_accounts"].select("id"))
        parts = [changed["quotes"].select("id"), *(changed[n].select("quote_id") for n in CHILDREN),
                 installments.join(receivable, "receivable_id").select("quote_id"),
                 t["quotes"].join(accounts.select(F.col("id").alias("customer_id")), "customer_id", "left_semi").select("id")]
        direct = kept(core.union_all([p.toDF("sk_quote") for p in parts]).distinct(), "changed-quotes")

        # A customer's first quote is the one that doesn't count as a repeat. Old and new first
        # quotes of the customers concerned are computed too.
        keyed = facts.with_canonical_customer(
            core.in_scope(t["quotes"]).select(F.col("id").alias("sk_quote"), "customer_id", "created_at"),
            t["customer_accounts"])
        old = self.stores["fact_quote"].read(before["layouts"]["fact_quote"])
        customers = core.union_all([df.join(direct, "sk_quote", "left_semi").select("sk_customer")
                                    for df in (keyed, old)]).distinct()
        first_before = old.where("is_repeat = 0").join(customers, "sk_customer", "left_semi").select("sk_quote")
        first_now = keyed.join(customers, "sk_customer", "left_semi").groupBy("sk_customer").agg(
            F.min(F.struct("created_at", "sk_quote")).alias("q")).select("q.sk_quote")
        return kept(core.union_all([direct, first_before, first_now]).distinct(), "affected-quotes")

    def _funnel(self, before: dict | None, changes: Layout, affected: DataFrame | None, as_of: dt.date,
                registry: DataFrame, folder: str) -> Layout:
        """Month ends from the dated changes; past ones are corrected, not computed again."""
        store, month = self.stores["fact_funnel_position"], facts.month_index(F.col("changed_on"), config.SNAPSHOT_START)
        month = F.greatest(month, F.lit(0)).alias("m")
        now, last = self.stores["funnel_changes"].read(changes), _month(as_of)
        measures = [*facts.FUNNEL_KEYS, month, "dq", "dg", "dn"]

        def rows(levels: DataFrame) -> DataFrame:
            return facts.position_rows(levels.where("quotes > 0"), F.lit(as_of), registry)

        seen = now.where(F.col("changed_on") <= F.lit(as_of))
        if affected is None or as_of < before["as_of"]:
            return store.write(rows(facts.month_levels(seen.select(measures), F.lit(last))), folder, None, 100)
        layout, full = before["layouts"]["fact_funnel_position"], _month(before["as_of"]) - 1
        then = self.stores["funnel_changes"].read(before["layouts"]["funnel_changes"])
        difference = core.union_all([
            now.join(affected, "sk_quote", "left_semi").select(measures),
            then.join(affected, "sk_quote", "left_semi").select(measures).withColumns(
                {c: -F.col(c) for c in ("dq", "dg", "dn")})])
        corrections = kept(facts.month_levels(difference.where(F.col("m") <= full), F.lit(full)), "corrections")
        first = corrections.agg(F.min("m")).first()[0]
        first = full if first is None else min(first, full)
        touched = [(config.SNAPSHOT_START.year + (config.SNAPSHOT_START.month - 1 + m) // 12) * 100
                   + (config.SNAPSHOT_START.month - 1 + m) % 12 + 1 for m in range(max(first, 0), last + 1)]
        levels = [*facts.FUNNEL_KEYS, "quotes", "gross", "net", "m"]
        old = store.read(layout, touched).withColumn("m", facts.month_index(F.col("position_date"), config.SNAPSHOT_START))
        past = old.where(F.col("m") <= full).select(levels).unionByName(corrections).groupBy(*facts.FUNNEL_KEYS, "m").agg(
            *(F.sum(c).alias(c) for c in ("quotes", "gross", "net"))).select(levels)
        opening = past.where(F.col("m") == full).select(
            *facts.FUNNEL_KEYS, (F.col("m") + 1).alias("m"), F.col("quotes").alias("dq"), F.col("gross").alias("dg"),
            F.col("net").alias("dn"))
        recent = opening.unionByName(seen.select(measures).where(F.col("m") > full))
        new = past.unionByName(facts.month_levels(recent, F.lit(last)).select(levels))
        return store.write(rows(new), folder, layout, touched=touched)

    def _publish(self, name: str, before: dict | None, layout: Layout, affected: DataFrame | None) -> list[tuple]:
        """Publishes the years of a fact whose rows changed; what changed per year."""
        store, keys = self.stores[name], FACT_KEYS[name]
        now = store.read(layout)
        if before is None:  # every row is new
            rows = [(name, y, 0, n, n, 0, 0, True) for y, n in now.groupBy("year").count().collect()]
            if rows:
                publish.publish_partitions(now, os.path.join(self.root, "served", name), {r[1] for r in rows})
            return rows
        then = store.read(before["layouts"][name])
        written = None
        if affected is not None:  # buckets that were not written hold the same rows
            previous = before["layouts"][name].parts
            written = {b for b in previous.keys() | layout.parts.keys() if previous.get(b) != layout.parts.get(b)}
        sides = []
        for side, df, state in (("a", then, before["layouts"][name]), ("b", now, layout)):
            part = df if written is None else store.read(state, written)
            if affected is not None and "sk_quote" in part.columns:
                part = part.join(affected, "sk_quote", "left_semi")
            values = [c for c in part.columns if c not in ("year", *keys)]
            sides.append(part.select("year", *keys, core.fingerprint(values).alias(side)))
        same = [sides[0][c].eqNullSafe(sides[1][c]) for c in ("year", *keys)]
        year = F.when(sides[0]["a"].isNull(), sides[1]["year"]).otherwise(sides[0]["year"]).alias("year")
        changes = sides[0].join(sides[1], same, "full").select(year, "a", "b").groupBy("year").agg(
            core.count_if(F.col("a").isNull()).alias("added"), core.count_if(F.col("b").isNull()).alias("removed"),
            core.count_if(F.col("a") != F.col("b")).alias("changed"))
        counts: dict = {}  # one entry per year
        for at, df in enumerate((then, now)):
            for y, n in df.groupBy("year").count().collect():
                counts.setdefault(y, [0, 0])[at] = n
        found = {r["year"]: (r["added"], r["removed"], r["changed"]) for r in changes.collect()}
        rows = [(name, y, *counts.get(y, (0, 0)), *found.get(y, (0, 0, 0)), any(found.get(y, ())))
                for y in counts.keys() | found.keys()]
        stale = {r[1] for r in rows if r[-1]}
        if stale:
            publish.publish_partitions(now, os.path.join(self.root, "served", name), stale)
        return rows


def _limited(t: Mapping[str, DataFrame], affected: DataFrame | None) -> dict[str, DataFrame]:
    """The source tables with the rows of the affected quotes only."""
    if affected is None:
        return dict(t)
    ids = affected.withColumnRenamed("sk_quote", "quote_id")
    out = dict(t) | {n: t[n].join(ids, "quote_id", "left_semi") for n in CHILDREN}
    out["quotes"] = t["quotes"].join(affected.withColumnRenamed("sk_quote", "id"), "id", "left_semi")
    out["installments"] = t["installments"].join(
        out["receivables"].select(F.col("id").alias("receivable_id")), "receivable_id", "left_semi")
    out["payments"] = t["payments"].join(
        out["installments"].select(F.col("id").alias("installment_id")), "installment_id", "left_semi")
    return out


def fact_rows(t: Mapping[str, DataFrame], as_of: Column) -> dict[str, DataFrame]:
    """Facts of the quotes in ``t`` and their dated funnel changes."""
    q, customers = t["quotes"], t["customer_accounts"]
    return {
        "fact_quote": facts.fact_quote(q, t["stage_trail"], t["quote_lines"], t["follow_ups"], t["quote_audit"], customers),
        "fact_sale": facts.fact_sale(q, t["stage_trail"], t["quote_lines"], t["receivables"], t["installments"],
                                     t["payments"], customers, as_of),
        "fact_commission": facts.fact_commission(q, t["commissions"]),
        "fact_quote_item": facts.fact_quote_item(q, t["quote_lines"], t["registry"]),
        "fact_installment": facts.fact_installment(q, t["receivables"], t["installments"], t["payments"], customers, as_of),
        "fact_follow_up": facts.fact_follow_up(q, t["follow_ups"]),
        "funnel_changes": facts.stage_changes(core.in_scope(q), t["stage_trail"]),
    }
