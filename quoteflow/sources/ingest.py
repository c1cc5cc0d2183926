"""Incremental ingestion: watermark deltas, keyed upserts, staging mirror and bronze loads.

Rows never pass through the driver; only marks and counts do. Without a table format the
upsert writes a new snapshot folder and never overwrites the one it reads. A mark is saved
only after the data it covers has been written, so a restart resumes from the last mark
and replays at most one delta, which the upsert makes harmless.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.functions.columns import time_literal
from quoteflow.operators import core
from quoteflow.session import literal_table
from quoteflow.sources.buckets import LAYOUT, BucketStore, Layout, span_for

LINEAGE_COLUMNS = ("loaded_at", "source_name", "source_rv")


# ------------------------------------------------------------------ marks and logs


class ControlTables:
    """Marks, load log and manifests kept as small append-only Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self._path(name))
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def read(self, name: str) -> DataFrame | None:
        return self.spark.read.parquet(self._path(name)) if self._exists(name) else None

    def append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self._path(name))

    def mark(self, table: str) -> int:
        """Current mark of a table: the highest mark saved for it, 0 before the first run."""
        marks = self.read("marks")
        if marks is None:
            return 0
        v = marks.where(F.col("table_name") == table).agg(F.max("mark")).first()[0]
        return int(v) if v is not None else 0

    def save_marks(self, marks: Mapping[str, int], run_id: str) -> None:
        rows = [(t, int(m), run_id) for t, m in marks.items()]
        df = literal_table(self.spark, rows, "table_name string, mark bigint, run_id string")
        self.append("marks", df)


# ------------------------------------------------------------------ deltas


def highest_version(df: DataFrame, version: str = "rv") -> int:
    """The highest version present (0 for an empty table), fixed before a delta is read."""
    v = df.agg(F.max(version)).first()[0]
    return int(v) if v is not None else 0


def watermark_delta(df: DataFrame, mark: int = 0, upper: int | None = None,
                    version: str = "rv") -> DataFrame:
    """Rows with ``mark < version <= upper``; both bounds are literals, pushed to the scan."""
    cond = F.col(version) > F.lit(mark)
    if upper is not None:
        cond = cond & (F.col(version) <= F.lit(upper))
    return df.where(cond)


def next_mark(delta: DataFrame, mark: int, version: str = "rv") -> int:
    """The new mark after a delta: its highest version, or the old mark if it is empty."""
    v = delta.agg(F.max(version)).first()[0]
    return max(int(v), mark) if v is not None else mark


def lineage_stamp(df: DataFrame, source_name: str, run_time: dt.datetime | Column,
                  version: str = "rv") -> DataFrame:
    """Adds load time, source name and source version."""
    t = run_time if isinstance(run_time, Column) else time_literal(run_time)
    return df.withColumns(
        {
            "loaded_at": t,
            "source_name": F.lit(source_name),
            "source_rv": F.col(version).cast("bigint"),
        }
    )


def _fail_on_duplicate_keys(df: DataFrame, key: str, message: str,
                            scope: Sequence[str] = ()) -> DataFrame:
    """Distinct rows; raises at execution when one key still has two different rows.

    ``scope`` columns (such as the load id) narrow the check to rows sharing them. The
    count window runs after ``distinct``, so on valid input each window partition holds one
    row however often a key was copied; only input that is about to fail gathers more.
    """
    d = df.distinct()
    n = F.count(F.lit(1)).over(Window.partitionBy(*scope, key))
    return d.withColumn(
        key, F.when(n > 1, F.raise_error(F.lit(message)).cast(d.schema[key].dataType)).otherwise(F.col(key))
    )


# ------------------------------------------------------------------ upsert


def merge_upsert(target: DataFrame, incoming: DataFrame, key: str = "id",
                 compare: Sequence[str] | None = None,
                 keep_on_update: Sequence[str] = (), unique: bool = False) -> DataFrame:
    """Null-safe keyed upsert; returns the new snapshot with an ``action`` column.

    New keys are inserted, keys whose compared columns differ (null equals null) are
    updated, equal rows are left alone and nothing is deleted. Exact duplicate incoming
    rows count once; two different incoming rows for one key fail the job.
    ``keep_on_update`` columns keep the target's value on update (such as a first-seen time).
    ``unique`` says that no key comes twice, which then isn't checked again.
    """
    cols = [c for c in target.columns]
    compare = [c for c in (compare or cols) if c != key]
    inc = incoming.select(*cols)
    if not unique:
        inc = _fail_on_duplicate_keys(inc, key, f"two different incoming rows for one {key}")
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    i = inc.select(*[F.col(c).alias(f"i_{c}") for c in cols])
    j = t.join(i, F.col(f"t_{key}") == F.col(f"i_{key}"), "full")
    same = F.struct(*[F.col(f"t_{c}") for c in compare]).eqNullSafe(
        F.struct(*[F.col(f"i_{c}") for c in compare])
    )
    action = (
        F.when(F.col(f"t_{key}").isNull(), F.lit("insert"))
        .when(F.col(f"i_{key}").isNull(), F.lit("none"))
        .when(~same, F.lit("update"))
        .otherwise(F.lit("none"))
    )
    j = j.withColumn("action", action)
    take_new = F.col("action").isin("insert", "update")
    out = []
    for c in cols:
        if c in keep_on_update:
            v = F.when(F.col("action") == "insert", F.col(f"i_{c}")).otherwise(F.col(f"t_{c}"))
        else:
            v = F.when(take_new, F.col(f"i_{c}")).otherwise(F.col(f"t_{c}"))
        out.append(v.alias(c))
    return j.select(*out, "action")


def merge_into(store: BucketStore, layout: Layout, incoming: DataFrame, run: str) -> tuple[Layout, DataFrame]:
    """Upserts into a stored snapshot, reading and writing only the buckets of incoming keys.

    Returns the new layout and all rows with their ``action``. The old layout stays readable.
    """
    touched = incoming.agg(F.collect_set(layout.bucket(store.key))).first()[0]  # bucket numbers
    merged = merge_upsert(store.read(layout, touched), incoming, store.key)
    after = store.write(merged, run, layout, touched=touched, extra="action")
    rest = store.read(after, after.parts.keys() - set(touched)).withColumn("action", F.lit("none"))
    return after, store.read(after, touched, extra="action").unionByName(rest)


def merge_counts(merged: DataFrame, received: DataFrame | int) -> DataFrame:
    """Rows received, inserted and updated by a merge."""
    rec = received if isinstance(received, int) else received.agg(F.count(F.lit(1))).scalar()
    return merged.agg(
        core.count_if(F.col("action") == "insert").alias("inserted"),
        core.count_if(F.col("action") == "update").alias("updated"),
    ).select(F.lit(rec).cast("bigint").alias("received"), "inserted", "updated")


def split_at_load(quotes: DataFrame, load_id: str | Column) -> tuple[DataFrame, DataFrame]:
    """Target (loads up to L) and incoming (loads after L): latest version per id, no load_id."""
    lid = F.lit(load_id) if isinstance(load_id, str) else load_id
    order = [F.col("rv").desc(), F.col("load_id").desc()]
    target = core.latest_per_key(quotes.where(F.col("load_id") <= lid), ["id"], order).drop("load_id")
    incoming_all = quotes.where(F.col("load_id") > lid).drop("load_id")
    # Keep every row holding its id's highest version, so two different rows at that version
    # are still visible to the duplicate check of the upsert.
    top = incoming_all.groupBy("id").agg(F.max("rv").alias("_top"))
    incoming = incoming_all.join(top, "id").where(F.col("rv") == F.col("_top")).drop("_top")
    return target, incoming


def median_load_id(quotes: DataFrame) -> Column:
    """The lower median of the distinct load ids, as a scalar subquery.

    Load ids are one per extraction run, so the ranked list is small and bounded by the
    number of runs, not by the data.
    """
    loads = quotes.select("load_id").distinct()
    ranked = loads.select("load_id", F.row_number().over(Window.orderBy("load_id")).alias("_r"))
    n = loads.agg(F.count(F.lit(1))).scalar()
    return ranked.where(F.col("_r") == F.floor((n - 1) / 2) + 1).select("load_id").scalar()


# ------------------------------------------------------------------ staging replay


def replay_loads(extract: DataFrame, load_time: Column | None = None,
                 source_name: str = "quotes", key: str = "id",
                 version: str = "rv", load_col: str = "load_id") -> tuple[DataFrame, DataFrame]:
    """Applies every load of a versioned extract to an empty mirror, in load order, at once.

    Equivalent to loading each load in turn (delta = rows above the running mark, upsert,
    advance the mark), but computed in one distributed pass: the mark before a load is the
    running maximum of the versions of the earlier loads, and whether a row inserts,
    updates or leaves the mirror alone depends only on the previous applied row of its key.

    Returns ``(mirror, log)``: the final mirror with lineage columns, and one log row per
    load ``(load_id, rows_read, inserted, updated, old_mark, new_mark)``.
    """
    lt = load_time if load_time is not None else F.to_timestamp_ntz(
        F.col(load_col), F.lit("yyyyMMdd'T'HHmmss")
    )
    rows = extract.distinct()
    per_load = rows.groupBy(load_col).agg(F.max(version).alias("_load_max"))
    # One row per load: the running mark is a window over the load list only.
    before = Window.orderBy(load_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_load.select(
        load_col,
        F.coalesce(F.max("_load_max").over(before), F.lit(0)).cast("bigint").alias("old_mark"),
        "_load_max",
    ).withColumn("new_mark", F.greatest("old_mark", "_load_max").cast("bigint"))
    applied = rows.join(marks.select(load_col, "old_mark"), load_col).where(
        F.col(version) > F.col("old_mark")
    ).drop("old_mark")
    applied = _fail_on_duplicate_keys(
        applied, key, f"two different rows for one {key} in one load", scope=[load_col]
    )
    compare = [c for c in extract.columns if c != load_col]
    w = Window.partitionBy(key).orderBy(load_col)
    prev = F.lag(F.struct(*compare)).over(w)
    classified = applied.withColumn(
        "action",
        F.when(prev.isNull(), F.lit("insert"))
        .when(~prev.eqNullSafe(F.struct(*compare)), F.lit("update"))
        .otherwise(F.lit("none")),
    ).withColumn("_lt", lt)
    changed = classified.where(F.col("action") != "none")
    mirror = core.latest_per_key(changed, [key], [F.col(load_col).desc()])
    mirror = lineage_stamp(mirror.drop("action", load_col), source_name, F.col("_lt"), version).drop("_lt")
    counts = classified.groupBy(load_col).agg(
        F.count(F.lit(1)).alias("rows_read"),
        core.count_if(F.col("action") == "insert").alias("inserted"),
        core.count_if(F.col("action") == "update").alias("updated"),
    )
    z = F.lit(0).cast("bigint")
    log = marks.join(counts, load_col, "left").select(
        load_col,
        F.coalesce("rows_read", z).alias("rows_read"),
        F.coalesce("inserted", z).alias("inserted"),
        F.coalesce("updated", z).alias("updated"),
        "old_mark",
        "new_mark",
    )
    return mirror, log


LOAD_LOG = ("generation bigint, seq bigint, run_id string, snapshot string, rows_read bigint, "
            "inserted bigint, updated bigint, deleted bigint, old_mark bigint, new_mark bigint, "
            f"layout {LAYOUT}")


class StagingMirror:
    """A keyed mirror of one source table below ``root``, with its load log.

    The log's last entry names the mirror's files and the mark. It is appended only after the
    files are written, so a run that stopped half-way has changed nothing and the next one
    resumes from the mark. A reload starts a new generation: earlier entries no longer count.
    """

    def __init__(self, spark: SparkSession, root: str, table: str, key: str = "id"):
        self.spark, self.root, self.table, self.key = spark, root, table, key
        self.control = ControlTables(spark, os.path.join(root, "_control"))
        self.store = BucketStore(spark, os.path.join(root, table), key)
        self._log_name = os.path.join("load_log", f"table_name={table}")

    def log(self) -> DataFrame | None:
        """Entries since the last reload."""
        entries = self.control.read(self._log_name)
        if entries is None:
            return None
        return entries.where(F.col("generation") == entries.agg(F.max("generation")).first()[0])

    def last(self) -> dict | None:
        """The latest log entry: current snapshot, mark and sequence number."""
        log = self.log()
        row = None if log is None else log.orderBy(F.desc("seq")).first()
        return None if row is None else row.asDict() | {"layout": Layout(**row["layout"].asDict())}

    def current(self) -> DataFrame | None:
        last = self.last()
        return None if last is None else self.store.read(last["layout"])

    def _commit(self, last: dict | None, layout: Layout, run_id: str, changed: bool = True,
                new_generation: bool = False, **counts: int) -> dict:
        entry = {"run_id": run_id, "snapshot": run_id if changed or not last else last["snapshot"]}
        entry |= {name: counts.get(name, 0) for name in (
            "rows_read", "inserted", "updated", "deleted", "old_mark", "new_mark")}
        generation, seq = (last["generation"], last["seq"] + 1) if last else (1, 1)
        if new_generation and last:
            generation, seq = generation + 1, 1
        row = (generation, seq, *entry.values(), (layout.columns, layout.span, layout.parts))
        self.control.append(self._log_name, literal_table(self.spark, [row], LOAD_LOG))
        return {"table_name": self.table} | entry

    @staticmethod
    def _folder(last: dict | None, run_id: str) -> str:
        """A folder that no committed snapshot uses, and that a retry of the same run reuses."""
        return f"{run_id}-{last['generation']}-{last['seq']}" if last else run_id


class StagingLoader(StagingMirror):
    """Keeps the mirror of a versioned table, whatever way it is loaded.

    Daily loads, a replay of many loads and full reloads share one log.
    """

    def __init__(self, spark: SparkSession, root: str, table: str, key: str = "id",
                 version: str = "rv"):
        super().__init__(spark, root, table, key)
        self.version = version

    def load(self, extract: DataFrame, run_id: str, run_time: dt.datetime,
             upper: int | None = None, drop: Sequence[str] = ("load_id",), newest: bool = False) -> dict:
        """Applies the rows of ``extract`` above the saved mark; returns the log entry.

        Only buckets that hold one of these rows are read and written. With ``newest``, a key may come
        in several versions, of which the highest counts (ties: greatest load).
        """
        last = self.last()
        mark = last["new_mark"] if last else 0
        src = extract.drop(*[c for c in drop if c in extract.columns])
        # One pass over keys and versions fixes what is loaded; two different rows for a key fail the merge.
        keys = watermark_delta(src, mark, upper, self.version).groupBy(self.key).agg(
            F.max(self.version).alias("_top"), F.count(F.lit(1)).alias("_copies"))
        buckets = F.collect_set(last["layout"].bucket(self.key)) if last else F.lit(None)
        received, top, low, high, copies, touched = keys.agg(
            F.count(F.lit(1)), F.max("_top"), F.min(self.key), F.max(self.key), F.max("_copies"), buckets).first()
        counts = {"rows_read": int(received), "old_mark": int(mark), "new_mark": max(int(top or 0), int(mark))}
        if last and not received:
            return self._commit(last, last["layout"], run_id, changed=False, **counts)
        if newest and copies > 1:  # otherwise no row needs to be compared with another
            order = [F.col(c).desc() for c in (self.version, "load_id") if c in extract.columns]
            delta = core.latest_per_key(
                watermark_delta(extract, mark, counts["new_mark"], self.version), [self.key], order).select(src.columns)
        else:
            delta = watermark_delta(src, mark, counts["new_mark"], self.version)
        stamped = lineage_stamp(delta, self.table, run_time, self.version)
        return self._merge(last, stamped, src.columns, run_id, touched, span_for(low, high),
                           newest or copies == 1, **counts)

    def _touched(self, last: dict, rows: DataFrame) -> list[int]:
        """Numbers of the buckets that hold the rows' keys."""
        return rows.agg(F.collect_set(last["layout"].bucket(self.key))).first()[0]

    def _merge(self, last: dict | None, stamped: DataFrame, columns: Sequence[str], run_id: str,
               touched: Sequence[int] | None = None, span: int | None = None, unique: bool = False,
               **counts: int) -> dict:
        """Upserts stamped rows into the mirror and logs it; ``columns`` are those of the source.

        The buckets ``touched`` and the ``span`` of a first load are looked up if they are not given.
        ``unique`` says that no key comes twice.
        """
        if last and touched is None:
            touched = self._touched(last, stamped)
        target = self.store.read(last["layout"], touched) if last else self.spark.createDataFrame([], stamped.schema)
        obs = Observation(f"load_{self.table}_{run_id}")
        # Rows left alone keep their load time; inserted and updated rows take this run's.
        if last or not unique:
            merged = merge_upsert(
                target, stamped, self.key, compare=[c for c in columns if c != self.key], unique=unique)
        else:
            merged = stamped.withColumn("action", F.lit("insert"))
        merged = merged.observe(
            obs,
            core.count_if(F.col("action") == "insert").alias("inserted"),
            core.count_if(F.col("action") == "update").alias("updated"),
        )
        span = last["layout"].span if last else span or self._span(stamped)
        layout = self.store.write(merged.drop("action"), self._folder(last, run_id), last and last["layout"],
                                  span, touched)
        counts |= {name: int(obs.get[name] or 0) for name in ("inserted", "updated")}
        return self._commit(last, layout, run_id, **counts)

    def reload(self, extract: DataFrame, run_id: str, run_time: dt.datetime) -> dict:
        """Rebuilds the mirror from nothing: every current row is an insert, mark and log restart."""
        last = self.last()
        order = [F.col(c).desc() for c in (self.version, "load_id") if c in extract.columns]
        current = core.latest_per_key(extract, [self.key], order).drop("load_id")
        obs = Observation(f"reload_{self.table}_{run_id}")
        stamped = lineage_stamp(current, self.table, run_time, self.version).observe(
            obs, F.count(F.lit(1)).alias("rows"), F.max(self.version).alias("mark"))
        layout = self.store.write(stamped, self._folder(last, run_id), None, self._span(extract))
        rows = int(obs.get["rows"])
        return self._commit(last, layout, run_id, new_generation=True, rows_read=rows, inserted=rows,
                            new_mark=int(obs.get["mark"] or 0))

    def _span(self, extract: DataFrame) -> int:
        return span_for(*extract.agg(F.min(self.key), F.max(self.key)).first())

    def replay(self, extract: DataFrame) -> DataFrame:
        """Applies every load of a versioned extract in load order; one log row per load.

        An empty mirror takes all loads in one distributed pass. A mirror that already holds
        some takes the rest one by one, from its mark on.
        """
        last = self.last()
        if last is None:
            mirror, log = replay_loads(extract, source_name=self.table, key=self.key, version=self.version)
            layout = self.store.write(mirror, "replay", None, self._span(extract))
            parts = F.map_from_entries(F.lit([]).cast("array<struct<b: bigint, r: string>>"))
            if layout.parts:
                parts = F.create_map(*(F.lit(v) for pair in layout.parts.items() for v in pair))
            seq = F.row_number().over(Window.orderBy("load_id")).cast("bigint")  # one row per load
            self.control.append(self._log_name, log.select(
                F.lit(1).cast("bigint").alias("generation"), seq.alias("seq"), F.col("load_id").alias("run_id"),
                F.lit("replay").alias("snapshot"), "rows_read", "inserted", "updated",
                F.lit(0).cast("bigint").alias("deleted"), "old_mark", "new_mark",
                F.struct(F.lit(layout.columns).alias("columns"), F.lit(layout.span).cast("bigint").alias("span"),
                         parts.cast("map<bigint, string>").alias("parts")).alias("layout")))
        else:
            for (load,) in extract.where(F.col("load_id") > last["run_id"]).select(
                    "load_id").distinct().orderBy("load_id").toLocalIterator():
                self.load(extract.where(F.col("load_id") == load), load,
                          dt.datetime.strptime(load, "%Y%m%dT%H%M%S"))
        names = ("rows_read", "inserted", "updated", "old_mark", "new_mark")
        log = self.log()
        if log is None:  # no load at all
            return self.spark.createDataFrame([], "load_id string, " + ", ".join(f"{n} bigint" for n in names))
        return log.select(F.col("run_id").alias("load_id"), *names)


# ------------------------------------------------------------------ bronze


def bronze_append(delta: DataFrame, root: str, table: str, load_id: str,
                  version: str = "rv", expected: int | None = None) -> tuple[int, int]:
    """Writes a delta as load ``load_id`` of ``table``; returns (rows read, rows written).

    The load is one partition folder; a retry of the same load id replaces it (dynamic
    partition overwrite) instead of adding a second copy. An empty delta writes nothing.
    Rows read are counted while writing and compared with the Parquet row counts of the
    written load; a mismatch fails the load.
    """
    spark = delta.sparkSession
    if expected == 0:
        return 0, 0
    obs = Observation(f"bronze_{table}_{load_id}")
    data = delta.drop(version).withColumn("load_id", F.lit(load_id)).observe(
        obs, F.count(F.lit(1)).alias("rows")
    )
    path = os.path.join(root, table)
    (
        data.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("load_id")
        .parquet(path)
    )
    read = int(obs.get["rows"])
    if read == 0:
        return 0, 0
    written = spark.read.parquet(os.path.join(path, f"load_id={load_id}")).count()
    if written != read or (expected is not None and read != expected):
        raise RuntimeError(f"bronze {table}: read {read} rows but wrote {written}")
    return read, int(written)


def bronze_extract(tables: Mapping[str, DataFrame], root: str, load_id: str,
                   marks: Mapping[str, int] | None = None, version: str = "rv",
                   parallelism: int = 4) -> DataFrame:
    """Appends each table's rows above its mark as load ``load_id``; marks saved last.

    Tables are extracted concurrently; the upper version and the delta size of a table
    come from one aggregate before its write.
    """
    marks = dict(marks or {})
    spark = next(iter(tables.values())).sparkSession

    def one(item):
        name, df = item
        old = int(marks.get(name, 0))
        stats = df.where(F.col(version) > F.lit(old)).agg(
            F.max(version).alias("top"), F.count(F.lit(1)).alias("n")
        ).first()
        upper = int(stats["top"]) if stats["top"] is not None else old
        delta = watermark_delta(df, old, upper, version)
        read, written = bronze_append(delta, root, name, load_id, version, expected=int(stats["n"]))
        return name, read, written, old, (upper if read > 0 else old)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(one, tables.items()))
    ControlTables(spark, os.path.join(root, "_control")).save_marks(
        {r[0]: r[4] for r in rows}, load_id
    )
    return literal_table(
        spark, rows, "table_name string, rows_read bigint, rows_written bigint, old_mark bigint, new_mark bigint"
    )


def multi_load_scan(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All loads of a bronze table as one DataFrame, columns matched by name."""
    return spark.read.option("mergeSchema", "true").parquet(os.path.join(root, table))


def bronze_completeness(bronze: DataFrame, staging: DataFrame, key: str = "id") -> DataFrame:
    """Versions in bronze against rows in staging, with distinct keys on both sides."""
    b = bronze.agg(F.count(F.lit(1)).alias("bronze_rows"), F.count_distinct(key).alias("bronze_ids"))
    s = staging.agg(F.count_distinct(key)).scalar()
    return b.select(
        "bronze_rows", "bronze_ids", s.alias("staging_rows"),
        (F.col("bronze_rows") >= s).alias("ok"),
    )
