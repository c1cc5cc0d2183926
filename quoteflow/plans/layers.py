"""Layer builds: silver from the versioned extracts, gold from silver, and the daily run.

Each layer is written to storage and the next layer reads it back, which cuts lineage at
the layer boundary: a lost executor recomputes from the last written layer, not from the
raw extracts.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.columns import open_functions
from quoteflow.operators import conform, core, dimensions, facts, gates, layer_checks
from quoteflow.session import kept, literal_table, new_run_dir
from quoteflow.sources import capture, compaction, ingest, publish
from quoteflow.sources.tables import SCHEMAS_DDL, Tables, column_names, schema_of

QUOTE_COLUMNS = column_names("quotes")


def _quote_rules(t: Tables, current: DataFrame) -> DataFrame:
    q = layer_checks.silver_quotes(current, t.registry, t.stage_trail, t.quote_lines)
    q = core.count_children(q, "id", t.follow_ups, "quote_id", "follow_ups")
    q = core.count_children(q, "id", t.quote_audit, "quote_id", "revisions",
                            where=conform.revision_filter())
    q = conform.with_current_step(q, t.quote_steps, t.registry)
    q = core.exists_flag(q, "id", t.receivables, "quote_id", "_has_receivable")
    return q.withColumns(
        {
            "partner_text": conform.partner_text(),
            "won_without_receivable": core.is_won() & ~F.col("_has_receivable"),
            "sentinel_close": conform.sentinel_close(),
            "closed_before_created": conform.closed_before_created(),
            "zero_value": F.col("gross_total") == 0,
        }
    ).drop("_has_receivable")


def silver_tables(t: Tables) -> dict[str, DataFrame]:
    """Every silver table as a DataFrame (not yet written)."""
    current = t.quotes if t.current_only else core.current_quotes(t.quotes)
    t_date = core.as_of_date(current)
    return {
        "quotes": _quote_rules(t, current),
        "customer_accounts": conform.with_customer_rules(t.customer_accounts),
        "addresses": conform.silver_addresses(t.customer_accounts),
        "quote_lines": conform.with_line_rules(t.quote_lines, t.registry),
        "quote_steps": conform.with_step_rules(t.quote_steps, t.registry, t_date),
        "quote_audit": conform.with_audit_amounts(t.quote_audit),
        "installments": conform.with_installment_status(t.installments, t.payments, t_date),
        "commissions": conform.with_commission_variance(t.commissions, current),
        "stage_trail": t.stage_trail,
        "follow_ups": t.follow_ups,
        "receivables": t.receivables,
        "payments": t.payments,
        "registry": t.registry.dropDuplicates(["kind", "id"]),
    }


def silver_build(t: Tables, out: str, all_quotes: bool = True) -> DataFrame:
    """Writes every silver table, then runs the blocking silver checks.

    Returns ``table_name, rows_written``; raises ``GateFailed`` when a check fails. Commissions
    without a quote are no failure when some quotes are yet to arrive (``all_quotes`` is false).
    """
    spark = t.spark
    jobs = {
        name: (lambda n=name, d=df: publish.snapshot_write(d, os.path.join(out, n), n))
        for name, df in silver_tables(t).items()
    }
    written = publish.write_all(jobs)
    silver = spark.read.parquet(os.path.join(out, "quotes"))
    checks = layer_checks.silver_conservation(
        t.quotes, silver, t.quote_lines, spark.read.parquet(os.path.join(out, "quote_lines")), t.current_only
    )
    gates.assert_gate(checks, "silver conservation")
    current = silver.select(*QUOTE_COLUMNS)
    inv = layer_checks.silver_invariants(current, t.stage_trail, t.commissions, t.customer_accounts)
    if not all_quotes:
        inv = inv.where(F.col("check") != "orphan_commission")
    gates.assert_gate(inv, "silver invariants")
    return written


#: Tables with row versions, parents before their children.
VERSIONED = ("customer_accounts", "quotes", "quote_lines", "stage_trail", "receivables",
             "installments", "site_surveys", "installations")


def ingest_tables(t: Tables, root: str, run_id: str, run_time: dt.datetime,
                  upto: Mapping[str, int] | None = None) -> list[dict]:
    """Loads every versioned table into its staging mirror; returns one log entry per table.

    ``upto`` names versions by table: such a source is taken as it stood at that version.
    """
    def one(name: str) -> dict:
        source = t.get(name)
        if name in (upto or {}):
            source = source.where(F.col("rv") <= upto[name])
        return ingest.StagingLoader(t.spark, root, name).load(source, run_id, run_time, newest=True)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return list(pool.map(one, VERSIONED))


#: Tables without row versions, and what identifies their rows.
UNVERSIONED = {"quote_steps": ("id",), "follow_ups": ("id",), "quote_audit": ("id",), "payments": ("id",),
               "commissions": ("id",), "registry": ("id", "kind")}


#: The extracts that the star schema is built from.
EXTRACTS = ("quotes", "quote_lines", "stage_trail", "quote_steps", "follow_ups", "quote_audit", "receivables",
            "installments", "payments", "commissions", "customer_accounts", "registry")


def capture_tables(sources: Mapping[str, DataFrame], staging_root: str, bronze_root: str, run_id: str,
                   run_time: dt.datetime) -> list[dict]:
    """Brings staging and bronze up to date with whole deliveries; one log entry per table."""
    def one(item: tuple[str, DataFrame]) -> dict:
        name, source = item
        return capture.SnapshotLoader(source.sparkSession, staging_root, bronze_root, name,
                                      UNVERSIONED[name]).load(source, run_id, run_time)

    with ThreadPoolExecutor(max_workers=6) as pool:
        return list(pool.map(one, sources.items()))


def capture_snapshots(spark: SparkSession, deliveries: Sequence[Mapping[str, DataFrame]],
                      root: str | None = None) -> DataFrame:
    """Captures successive deliveries of the same tables; one row per run and table."""
    root = root or new_run_dir(spark, "capture")
    start, rows = dt.datetime(2000, 1, 1), []
    for run, sources in enumerate(deliveries, 1):
        for e in capture_tables(sources, os.path.join(root, "staging"), os.path.join(root, "bronze"),
                                f"run{run:05d}", start + dt.timedelta(days=run)):
            rows.append((run, e["table_name"], e["rows_read"], e["inserted"], e["updated"], e["deleted"],
                         e["rows_read"] - e["inserted"] - e["updated"]))
    return literal_table(spark, rows, "run int, table_name string, rows_seen bigint, inserted bigint, "
                                      "updated bigint, deleted bigint, unchanged bigint")


def _bronze_log(spark: SparkSession, bronze_root: str, name: str) -> compaction.CompactedLog:
    return compaction.CompactedLog(spark, bronze_root, name, version="source_rv")


class BronzeTables(Tables):
    """The extracts as bronze holds them: the current row of every key."""

    current_only = True

    def __init__(self, spark: SparkSession, base: str, bronze_root: str, staging_root: str):
        super().__init__(spark, base)
        self.bronze_root, self.staging_root = bronze_root, staging_root

    def __getattr__(self, name: str) -> DataFrame:
        if name in UNVERSIONED and name not in self._cache:
            rows = capture.SnapshotLoader(self.spark, self.staging_root, self.bronze_root, name,
                                          UNVERSIONED[name]).from_bronze()
            self._cache[name] = rows.select(*column_names(name))
        if name not in VERSIONED:
            return super().__getattr__(name)
        if name not in self._cache:
            if ingest.ControlTables(self.spark, self.bronze_root).read(name) is None:
                return self.spark.createDataFrame([], schema_of(name))  # no row was ever loaded
            latest = _bronze_log(self.spark, self.bronze_root, name).current(keyed_loads=True)
            self._cache[name] = latest.withColumn("rv", F.col("source_rv")).select(*column_names(name))
        return self._cache[name]

    def keep(self, name: str) -> None:
        """Picks a table's current rows out of its loads once, for all that read it from here."""
        rows = self.get(name)
        if name in self._cache and not _bronze_log(self.spark, self.bronze_root, name).one_load():
            self._cache[name] = kept(rows, f"current-{name}")


class SilverTables(Tables):
    """Typed-enough scans of a written silver folder, shaped like the extracts."""

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS_DDL:
            raise AttributeError(name)
        if name not in self._cache:
            df = self.spark.read.parquet(os.path.join(self.base, name))
            cols = column_names(name)
            self._cache[name] = df.select(*cols)
        return self._cache[name]

    def conformed(self, name: str) -> DataFrame:
        """A silver table with all columns that its rules added."""
        return self.spark.read.parquet(os.path.join(self.base, name))


def gold_tables(spark: SparkSession, silver_root: str) -> dict[str, DataFrame]:
    """Every dimension and fact, built from a written silver folder."""
    s = SilverTables(spark, silver_root)
    current = s.quotes
    t_instant = core.as_of(current)
    customers = s.conformed("customer_accounts")
    scoped = facts.with_customer_key(core.in_scope(s.conformed("quotes")), customers)
    installments = s.conformed("installments")
    commissions = s.conformed("commissions").join(
        scoped.select(F.col("id").alias("quote_id")), "quote_id", "left_semi")
    lookups = {k: dimensions.lookup_dimension(s.registry, k) for k in dimensions.LOOKUP_KINDS}
    dims = {
        "dim_calendar": dimensions.dim_calendar(t_instant, session_df=current),
        "dim_branch": lookups["branch"],
        "dim_seller": dimensions.dim_seller(s.registry),
        "dim_customer": dimensions.dim_customer(s.customer_accounts, current, s.registry),
        "dim_channel": dimensions.dim_channel(s.registry),
        "dim_partner": dimensions.dim_partner(s.registry),
        "dim_stage": lookups["stage"],
        "dim_loss_reason": lookups["loss_reason"],
        "dim_step_status": lookups["step_type"],
        "dim_item": dimensions.dim_item(s.registry),
        "dim_item_category": lookups["category"],
        "dim_room": lookups["room"],
        "dim_payment_method": lookups["payment_method"],
        "dim_value_band": dimensions.value_band_table(current),
        "dim_sla_band": dimensions.sla_band_table(current),
    }
    fcts = {
        "fact_quote": facts.quote_fact(scoped),
        "fact_sale": facts.sale_fact(scoped.where(core.is_won()), s.receivables, installments),
        "fact_commission": facts.commission_fact(commissions),
        "fact_funnel_position": facts.fact_funnel_position(current, s.stage_trail, s.registry),
        "fact_quote_item": facts.quote_item_fact(scoped, s.conformed("quote_lines")),
        "fact_installment": facts.installment_fact(scoped, s.receivables, installments),
        "fact_follow_up": facts.fact_follow_up(current, s.follow_ups),
    }
    return dims | fcts


def gold_build(spark: SparkSession, silver_root: str, out: str, run_id: str,
               started_at: dt.datetime) -> DataFrame:
    """Writes all dimensions and the seven year-partitioned facts, then a manifest."""
    def write_one(name: str, df: DataFrame) -> DataFrame:
        if name.startswith("fact_"):
            per_year = publish.fact_partition_write(df, os.path.join(out, name))
            return per_year.agg(F.sum("rows").alias("rows")).select(
                F.lit(name).alias("table_name"), F.col("rows").cast("bigint").alias("rows")
            )
        return publish.snapshot_write(df, os.path.join(out, name), name).select(
            "table_name", F.col("rows_written").alias("rows")
        )

    jobs = {
        name: (lambda n=name, d=df: write_one(n, d))
        for name, df in gold_tables(spark, silver_root).items()
    }
    counts = publish.write_all(jobs).withColumn("new_mark", F.lit(None).cast("bigint"))
    return publish.run_manifest(counts, "gold", run_id, started_at, started_at,
                                os.path.join(out, "_control"))


class GoldTables:
    """Scans of a written gold folder by table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.spark.read.parquet(os.path.join(self.root, name))


def gold_gate_on(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """All gold checks on written silver and gold folders."""
    s = SilverTables(spark, silver_root)
    g = GoldTables(spark, gold_root)
    scoped = core.in_scope(s.quotes)
    rec = layer_checks.gold_reconcile(scoped, s.receivables, s.installments, s.quote_lines, s.commissions,
                                      g.fact_quote, g.fact_sale, g.fact_installment,
                                      g.fact_quote_item, g.fact_commission)
    grain = layer_checks.gold_grain(g.fact_quote, g.fact_sale, g.dim_customer, g.dim_calendar)
    tables = {n: getattr(g, n) for n in gold_tables(spark, silver_root)}
    orphans = layer_checks.orphans_by_fact(
        *({n: d for n, d in tables.items() if n.startswith(kind)} for kind in ("fact_", "dim_")))
    snap = layer_checks.gold_snapshot_coherence(g.fact_quote, g.fact_funnel_position)
    cal = layer_checks.calendar_coverage(g.dim_calendar)
    bands = layer_checks.band_contiguity(g.dim_sla_band)
    conv = layer_checks.gold_conversion_bands(g.fact_quote)
    ok = layer_checks.ok_rows
    return (
        ok(rec, "reconcile", F.col("check"), F.col("gold_value"))
        .unionByName(ok(grain, "grain", F.col("table_name"), F.col("extra_rows")))
        .unionByName(ok(orphans, "orphans", F.concat_ws(".", "fact", "column"), F.col("orphans")))
        .unionByName(ok(snap, "snapshot", F.col("check"), F.col("observed")))
        .unionByName(ok(cal, "calendar", F.col("check"), F.col("observed")))
        .unionByName(ok(bands, "bands", F.col("check"), F.col("observed")))
        .unionByName(ok(conv, "conversion", F.col("check"), F.col("value")))
    )


def publish_star_schema(spark: SparkSession, gold_root: str, out: str, names: list[str],
                        run_id: str) -> DataFrame:
    """Publishes gold tables and compares the published rows with gold.

    Dimensions are replaced in full and facts year by year, so publishing twice leaves the same
    copy. Returns ``table_name, year, gold_rows, published_rows, ok``, one row per dimension and
    per year of a fact. These rows are logged first; any difference then fails the run.
    """
    gold, published = GoldTables(spark, gold_root), GoldTables(spark, out)

    def write(name: str) -> None:
        writer = getattr(gold, name).write.mode("overwrite").option("compression", "zstd")
        if name.startswith("fact_"):
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy("year")
        writer.parquet(os.path.join(out, name))

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(write, names))

    def counted(tables: GoldTables, *columns: str) -> list[DataFrame]:
        return [getattr(tables, n).select(
            F.lit(n).alias("table_name"),
            (F.col("year") if n.startswith("fact_") else F.lit(None)).cast("int").alias("year"),
            *(F.lit(int(c == columns[0])).alias(c) for c in ("gold_rows", "published_rows")),
        ).groupBy("table_name", "year").agg(
            F.sum("gold_rows").alias("gold_rows"), F.sum("published_rows").alias("published_rows"))
            for n in names]

    both = core.union_all(counted(gold, "gold_rows") + counted(published, "published_rows"))
    report = both.groupBy("table_name", "year").agg(
        F.sum("gold_rows").alias("gold_rows"), F.sum("published_rows").alias("published_rows"))
    rows = [(*r, r["gold_rows"] == r["published_rows"]) for r in report.collect()]  # per table and year
    result = literal_table(spark, rows, "table_name string, year int, gold_rows bigint, "
                                        "published_rows bigint, ok boolean")
    ingest.ControlTables(spark, os.path.join(out, "_control")).append(
        "published", result.withColumn("run_id", F.lit(run_id)))
    wrong = [(r[0], r[1]) for r in rows if not r[-1]]
    if wrong:
        raise RuntimeError(f"published rows differ from gold in {wrong}")
    return result


def layer_steps(spark: SparkSession, path: str, out: str, run_id: str, run_time: dt.datetime,
                upto: Mapping[str, int] | None = None) -> list[tuple[str, Callable[[], str]]]:
    """One day's steps from the extracts to gold, in order; each returns what it did.

    ``upto`` limits tables to the versions that had arrived by that day.
    """
    t = Tables(spark, path)
    staging_root, bronze_root, silver_root, gold_root = (
        os.path.join(out, layer) for layer in ("staging", "bronze", "silver", "gold"))

    def ingest_step() -> str:
        loaded = ingest_tables(t, staging_root, run_id, run_time, upto)
        captured = capture_tables({n: t.get(n) for n in UNVERSIONED}, staging_root, bronze_root, run_id, run_time)
        new, changed = (sum(e[k] for e in loaded + captured) for k in ("inserted", "updated"))
        # Tables without row versions are always delivered whole; only their changes are taken in.
        read = sum(e["rows_read"] for e in loaded) + sum(
            e[k] for e in captured for k in ("inserted", "updated", "deleted"))
        return f"read {read}, inserted {new}, updated {changed}"

    def bronze_step() -> str:
        control = ingest.ControlTables(spark, os.path.join(bronze_root, "_control"))
        marks = {n: control.mark(n) for n in VERSIONED}
        res = ingest.bronze_extract(
            {n: ingest.StagingLoader(spark, staging_root, n).current() for n in VERSIONED},
            bronze_root, run_id, marks)
        total = res.agg(F.sum("rows_written")).first()[0]
        merged = [n for n in VERSIONED if control.read(os.path.join("..", n)) is not None
                  and _bronze_log(spark, bronze_root, n).compact()]
        return f"wrote {total} rows, merged old loads of {len(merged)} tables"

    def silver_step() -> str:
        all_quotes = "quotes" not in (upto or {})
        bronze = BronzeTables(spark, path, bronze_root, staging_root)
        bronze.keep("quotes")
        w = silver_build(bronze, silver_root, all_quotes)
        return f"{w.count()} tables"

    def gold_step() -> str:
        m = gold_build(spark, silver_root, gold_root, run_id, run_time)
        return f"{m.count()} tables"

    return [("ingest", ingest_step), ("bronze", bronze_step), ("silver", silver_step),
            ("gold", gold_step)]


def open_views(spark: SparkSession, path: str, out: str) -> None:
    """Opens a built warehouse to SQL: ``b_``, ``s_`` and ``g_`` views of bronze, silver and gold.

    Bronze views hold one current row per key. The functions ``date_key``, ``value_band`` and
    ``partner_key`` are opened too. All last as long as the session.
    """
    open_functions(spark)
    bronze = BronzeTables(spark, path, os.path.join(out, "bronze"), os.path.join(out, "staging"))
    for name in (*VERSIONED, *UNVERSIONED):
        bronze.get(name).createOrReplaceTempView(f"b_{name}")
    silver_root, gold_root = os.path.join(out, "silver"), os.path.join(out, "gold")
    silver, gold = SilverTables(spark, silver_root), GoldTables(spark, gold_root)
    for name in silver_tables(bronze):
        silver.conformed(name).createOrReplaceTempView(f"s_{name}")
    for name in gold_tables(spark, silver_root):
        getattr(gold, name).createOrReplaceTempView(f"g_{name}")


#: Late post-sale steps per branch and win year; a sale counts once however many steps it has.
LATE_STEPS_BY_BRANCH = """
WITH steps AS (
  SELECT quote_id, count(*) AS steps, count_if(late) AS late_steps
  FROM s_quote_steps WHERE cancelled_at IS NULL AND known_step GROUP BY quote_id
), sales AS (
  SELECT q.sk_branch, s.year, count(*) AS sales, sum(s.net) AS net,
         coalesce(sum(p.steps), 0) AS steps, coalesce(sum(p.late_steps), 0) AS late_steps
  FROM g_fact_sale s JOIN g_fact_quote q ON q.sk_quote = s.sk_quote
  LEFT JOIN steps p ON p.quote_id = s.sk_quote
  GROUP BY q.sk_branch, s.year
)
SELECT CAST(sk_branch AS smallint) AS branch_id, year, b.code AS branch_code, sales,
       CAST(net AS decimal(18,2)) AS net, steps, late_steps,
       CAST(late_steps AS double) / nullif(steps, 0) AS late_share
FROM sales LEFT JOIN g_dim_branch b ON b.sk = sk_branch
"""


#: Ticket sizes that each partner brings, and how they convert.
PARTNER_TICKETS = """
SELECT partner_key(partner_id, partner_text) AS sk_partner, value_band(gross_total) AS sk_value_band,
       count(*) AS quotes, count_if(stage_id IN (6, 7)) AS closed, count_if(stage_id = 6) AS won,
       CAST(count_if(stage_id = 6) AS double) / nullif(count_if(stage_id IN (6, 7)), 0) AS conversion,
       CAST(coalesce(sum(net_total) FILTER (WHERE stage_id = 6), 0) AS decimal(18,2)) AS net_won,
       date_key(max(created_at)) AS last_created_key
FROM {quotes} WHERE type_id = 1 AND cancelled_at IS NULL GROUP BY ALL
"""


def quote_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Quotes added to, removed from or changed between two states of the quote fact."""
    def state(fact: DataFrame, day: str) -> DataFrame:
        return fact.select("sk_quote", F.col("sk_stage").cast("smallint").alias(f"stage_{day}"),
                           F.col("gross").alias(f"gross_{day}"), F.col("net").alias(f"net_{day}"),
                           F.lit(True).alias(f"in_{day}"))

    pairs = [(f"{c}_before", f"{c}_after") for c in ("stage", "gross", "net")]
    change = (F.when(F.col("in_before").isNull(), "added").when(F.col("in_after").isNull(), "removed")
              .when(~(F.struct(*[a for a, _ in pairs]).eqNullSafe(F.struct(*[b for _, b in pairs]))),
                    "changed"))
    return (state(before, "before").join(state(after, "after"), "sk_quote", "full")
            .select("sk_quote", change.alias("change"), *[c for pair in pairs for c in pair])
            .where("change is not null"))


def daily_run(spark: SparkSession, path: str, out: str, run_id: str,
              run_time: dt.datetime, raise_on_failure: bool = False) -> DataFrame:
    """Ingest, bronze, silver, gold, gold gate and publish, in order.

    Returns one row per step ``(step, status, detail)``. The run stops at the first failing
    step: later steps are reported as skipped, or the failure is raised when
    ``raise_on_failure`` is set.
    """
    silver_root, gold_root = os.path.join(out, "silver"), os.path.join(out, "gold")

    def gate_step() -> str:
        checks = gold_gate_on(spark, silver_root, gold_root)
        gates.assert_gate(checks, "gold gate")
        return "all checks passed"

    def publish_step() -> str:
        names = list(gold_tables(spark, silver_root))
        publish_star_schema(spark, gold_root, os.path.join(out, "served"), names, run_id)
        return f"{len(names)} tables"

    steps = [*layer_steps(spark, path, out, run_id, run_time),
             ("gold_gate", gate_step), ("publish", publish_step)]
    log, failed = [], False
    for name, fn in steps:
        if failed:
            log.append((name, "skipped", None))
            continue
        try:
            log.append((name, "ok", fn()))
        except Exception as exc:
            if raise_on_failure:
                raise
            failed = True
            log.append((name, "failed", str(exc)))
    return literal_table(spark, log, "step string, status string, detail string")
