"""Layer writes and publishing: snapshots, year-partitioned facts, a served copy.

Counts reported by a sink are read back from what was written (Parquet footers and
partition folders), so a report never claims rows that are not on storage.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.functions.columns import time_literal
from quoteflow.operators import core
from quoteflow.session import literal_table
from quoteflow.sources.ingest import ControlTables


def snapshot_write(df: DataFrame, path: str, table_name: str) -> DataFrame:
    """Replaces the table at ``path`` with ``df``; returns ``table_name, rows_written``.

    The row count is observed while writing, so the table is not scanned a second time.
    """
    spark = df.sparkSession
    obs = Observation(f"write_{table_name}_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option(
        "compression", "zstd"
    ).parquet(path)
    n = int(obs.get["rows"])
    return literal_table(spark, [(table_name, n)], "table_name string, rows_written bigint")


def write_all(jobs: Mapping[str, Callable[[], DataFrame]], parallelism: int = 8) -> DataFrame:
    """Runs independent write jobs concurrently and unions their reports.

    Each job is a Spark action on its own; submitting them from a few threads lets the
    scheduler interleave their tasks instead of running many small jobs one by one.
    """
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(lambda f: f(), jobs.values()))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def fact_partition_write(fact: DataFrame, path: str, partition: str = "year") -> DataFrame:
    """Rebuilds a fact with one partition per year; returns rows written per year.

    The per-year counts are read back from the written folders (row counts only).
    """
    fact.write.mode("overwrite").option("compression", "zstd").partitionBy(partition).parquet(path)
    written = fact.sparkSession.read.parquet(path)
    return written.groupBy(F.col(partition).cast("int").alias(partition)).agg(
        F.count(F.lit(1)).alias("rows")
    )


def publish_dimension(dim: DataFrame, path: str, table_name: str) -> DataFrame:
    """Replaces a published dimension; declares its key only if the first column is a
    non-null, unique ``sk_*`` column."""
    dim.write.mode("overwrite").option("compression", "zstd").parquet(path)
    spark = dim.sparkSession
    pub = spark.read.parquet(path)
    first = pub.columns[0]
    agg = pub.agg(
        F.count(F.lit(1)).alias("rows_published"),
        F.count_distinct(first).alias("_distinct"),
        F.count(first).alias("_non_null"),
    )
    unique = (F.col("_distinct") == F.col("rows_published")) & (F.col("_non_null") == F.col("rows_published"))
    declared = unique if first.startswith("sk_") else F.lit(False)
    return agg.select(
        F.lit(table_name).alias("table_name"), "rows_published", declared.alias("key_declared")
    )


def year_digests(fact: DataFrame, partition: str = "year") -> DataFrame:
    """Rows and a digest of the content per year; the order of rows doesn't matter."""
    columns = sorted(c for c in fact.columns if c != partition)
    rows = fact.select(F.col(partition).cast("int").alias(partition), core.fingerprint(columns).alias("f"))
    # Exact sums of 22 bits at a time fit a long for 2^41 rows and cost far less than decimal ones.
    sums = (F.sum(F.shiftrightunsigned(F.col("f")[part], at).bitwiseAND(F.lit((1 << 22) - 1))).cast("string")
            for part in "ab" for at in (0, 22, 44))
    return rows.groupBy(partition).agg(F.count(F.lit(1)).alias("rows"), F.concat_ws(":", *sums).alias("digest"))


def _in_years(partition: str, years: Collection[int | None]) -> Column:
    """Whether a row is of one of the years, the null year included."""
    known = F.col(partition).isin([y for y in years if y is not None])
    return F.coalesce(known, F.lit(True)) if None in years else known


def publish_partitions(fact: DataFrame, path: str, years: Iterable[int | None] | None = None,
                       partition: str = "year") -> DataFrame:
    """Makes the chosen years of a published fact equal to ``fact`` and keeps the others.

    ``fact`` is read several times, so it should come from storage. A year whose published rows
    are the same already is not written again. Other years are written with dynamic partition
    overwrite; a chosen year without fact rows is overwritten with an empty one. Afterwards the
    content of every year written must equal the fact's. The null year counts as a year. Returns ``year, rows_published`` for the chosen years.
    """
    spark = fact.sparkSession

    def content(df: DataFrame | None) -> dict[int | None, tuple[int, str]]:
        # One row per year reaches the driver.
        return {} if df is None else {r[0]: (r[1], r[2]) for r in year_digests(df, partition).collect()}

    def published() -> DataFrame | None:
        if ControlTables(spark, path).read("") is None:
            return None
        rows = spark.read.schema(fact.schema).parquet(path)
        return rows if years is None else rows.where(_in_years(partition, years))

    if years is not None:
        years = set(years)
        fact = fact.where(_in_years(partition, years))
    expected, before = content(fact), content(published())
    chosen = sorted(expected if years is None else set(years), key=lambda y: (y is not None, y))
    stale = [y for y in chosen if expected.get(y) != before.get(y)]
    present = [y for y in stale if y in expected]
    if present:
        (
            fact.where(_in_years(partition, present))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(partition)
            .parquet(path)
        )
    for year in stale:
        if year not in expected:
            folder = f"{partition}={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"
            fact.drop(partition).limit(0).write.mode("overwrite").parquet(os.path.join(path, folder))
    after = content(published()) if stale else before
    wrong = [y for y in chosen if after.get(y) != expected.get(y)]
    if wrong:
        raise RuntimeError(f"published rows differ from the fact in {wrong}")
    rows = [(y, expected.get(y, (0,))[0]) for y in chosen]
    return literal_table(spark, rows, f"{partition} int, rows_published bigint")


def partition_reconcile(gold: DataFrame, published: DataFrame, partition: str = "year") -> DataFrame:
    """Rows per year on both sides; fails if a year's rows differ in number or content.

    A year missing on one side counts 0 there.
    """
    sides = [year_digests(df, partition).select(
        F.col(partition).alias(f"{n}_year"), F.col("rows").alias(f"{n}_rows"), F.col("digest").alias(n))
        for n, df in (("gold", gold), ("published", published))]
    both = sides[0].join(sides[1], F.col("gold_year").eqNullSafe(F.col("published_year")), "full").select(
        F.coalesce("gold_year", "published_year"), *(F.coalesce(f"{n}_rows", F.lit(0)) for n in ("gold", "published")),
        F.col("gold").eqNullSafe(F.col("published")))
    rows = [tuple(r) for r in both.collect()]  # one per year
    wrong = [r for r in rows if not r[-1]]
    if wrong:
        raise RuntimeError(f"published years differ from gold (year, gold rows, published rows): {wrong}")
    return literal_table(gold.sparkSession, rows,
                         f"{partition} int, gold_rows bigint, published_rows bigint, ok boolean")


MANIFEST_SCHEMA = (
    "layer string, run_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "table_name string, rows bigint, new_mark bigint"
)


def run_manifest(counts: DataFrame, layer: str, run_id: str, started_at: dt.datetime,
                 ended_at: dt.datetime, control_root: str) -> DataFrame:
    """Appends a lineage manifest (one row per table) to the control folder.

    ``counts`` holds ``table_name, rows, new_mark``. Earlier manifests are kept.
    """
    rows = counts.select(
        F.lit(layer).alias("layer"),
        F.lit(run_id).alias("run_id"),
        time_literal(started_at).alias("started_at"),
        time_literal(ended_at).alias("ended_at"),
        "table_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("new_mark").cast("bigint").alias("new_mark"),
    )
    control = ControlTables(counts.sparkSession, control_root)
    control.append("manifest", rows)
    return control.read("manifest").where(F.col("run_id") == run_id)


def _target_type(dt_: T.DataType, longest: int | None) -> str:
    if isinstance(dt_, T.LongType):
        return "bigint"
    if isinstance(dt_, T.IntegerType):
        return "int"
    if isinstance(dt_, (T.ShortType, T.ByteType)):
        return "smallint"
    if isinstance(dt_, T.BooleanType):
        return "bit"
    if isinstance(dt_, T.DecimalType):
        return f"decimal({min(dt_.precision, 38)},{dt_.scale})"
    if isinstance(dt_, (T.DoubleType, T.FloatType)):
        return "float"
    if isinstance(dt_, (T.TimestampType, T.TimestampNTZType)):
        return "datetime2(0)"
    if isinstance(dt_, T.DateType):
        return "date"
    if isinstance(dt_, T.StringType):
        return f"varchar({min(4000, max(50, 2 * (longest or 0)))})"
    raise TypeError(f"no serving type for {dt_.simpleString()}")


def column_type_profile(df: DataFrame) -> DataFrame:
    """Serving-database column types; text columns sized from their longest value.

    One aggregate computes the longest value of every text column (in characters).
    """
    fields = df.schema.fields
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    longest = {}
    if text:
        row = df.agg(*[F.max(F.char_length(F.col(c))).alias(c) for c in text]).first()
        longest = row.asDict()
    rows = [
        (i, f.name, _target_type(f.dataType, longest.get(f.name)))
        for i, f in enumerate(fields, start=1)
    ]
    return literal_table(df.sparkSession, rows, "position int, column_name string, target_type string")
