"""Exact set-similarity join of documents through a matrix of tokens by document groups.

A document's set is its distinct five-word shingles. Documents with equal sets are one class.
Shingles have one global order, frequent ones last; two sets as similar as asked must share a
shingle among the first ones of each (the prefix), so only prefixes are matched:

1. Every shared prefix shingle names a leader, the document most of whose own prefix is shared
   (the original of a family of edited copies). Documents similar to a leader form its group.
2. The matrix holds each group's union of prefix shingles. What two unions share bounds what any
   of their members share; only groups that the bound lets through are opened to each other.
3. Opened members are bounded one by one, and what remains is compared over whole sets. Members of
   a large group are not listed for this: a document outside is held against the shingles that many
   of them share, and meets only members with which it has others in common.

No step lists the pairs inside a group, and no document or shingle is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import text as tx
from quoteflow.llm.graph import components, stored

FREQUENT_SHINGLES = 1 << 19
COUNTED_AT_ONCE = 2_000_000
FREQUENT_IN_BATCH = 2
SENT_IDS = 1_000_000
#: Groups with more members are large; a shingle held by more members of one is common there.
FEW_MEMBERS = 16
FREQUENT_BIT = np.uint64(1 << 62)


def _sets(column: pa.Array, frequent: np.ndarray | None, rank: np.ndarray | None, words: int
          ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows' distinct shingles in the global order, a piece of the column at a time."""
    for row, end, data, offsets in tx.pieces(*tx.utf8(column)):
        hashes, starts = tx.shingle_hashes(*tx.word_hashes(data, offsets), words)
        values = hashes >> np.uint64(2)
        if frequent is not None and len(frequent):
            at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
            known = frequent[at] == values
            values[known] = FREQUENT_BIT | rank[at[known]]
        yield row, end, *tx.distinct_sorted(values, starts)


def frequent_shingles(documents: DataFrame, words: int = 5, keep: int = FREQUENT_SHINGLES
                      ) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``keep`` of the most frequent shingles, sorted, with their ranks by frequency.

    They only set the order in which shingles are matched; results do not depend on them, so
    the bound on their number costs no links.
    """
    def count(batches):
        for batch in batches:
            values, size = [], 0
            for _, end, found, _ in _sets(batch.column(0), None, None, words):
                values.append(found)
                size += len(found)
                if size >= COUNTED_AT_ONCE or end == batch.num_rows:
                    found, times = np.unique(np.concatenate(values), return_counts=True)
                    often = times >= FREQUENT_IN_BATCH
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[often].view(np.int64)), pa.array(times[often])], ["s", "n"])
                    values, size = [], 0

    top = (tx.bounded_batches(documents, "text").mapInArrow(count, "s long, n long").groupBy("s")
           .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "s").limit(keep).toPandas())
    shingles = top["s"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    rank = np.arange(len(top), 0, -1).astype(np.uint64)
    return shingles[order], rank[order]


def _prefixes(documents: DataFrame, order, words: int, percent: int) -> DataFrame:
    schema = "doc_id long, n long, set_key binary, prefix array<long>"
    frequent, rank = order

    def build(batches):
        for batch in batches:
            for row, end, values, starts in _sets(batch.column(1), frequent.value, rank.value, words):
                sizes = np.diff(starts)
                lengths = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                inside = np.arange(ends[-1]) + np.repeat(starts[:-1] - ends[:-1], lengths)
                mixed = [np.concatenate([[0], np.cumsum(tx.mix(values * np.uint64(k)), dtype=np.uint64)])
                         for k in (3, 0x5851F42D4C957F2D)]
                keys = np.stack([m[starts[1:]] - m[starts[:-1]] for m in mixed], 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), pa.array(sizes),
                    pa.array([k.tobytes() for k in keys], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                             pa.array(values[inside].view(np.int64)))],
                    ["doc_id", "n", "set_key", "prefix"])

    return tx.bounded_batches(documents, "doc_id", "text").mapInArrow(build, schema)


def _among(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents, ``doc_id`` and ``text``, whose ``doc_id`` is in ``ids``."""
    wanted = stored(ids.distinct(), "compared")
    if wanted.count() <= SENT_IDS:  # else both sides are shuffled
        wanted = F.broadcast(wanted)
    return documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi")


def _similar(pairs: DataFrame, documents: DataFrame, order, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets are similar enough."""
    frequent, rank = order

    def build(batches):
        for batch in batches:
            for row, end, values, starts in _sets(batch.column(1), frequent.value, rank.value, words):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row),
                    pa.array([values[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])],
                             pa.binary())], ["id", "shingles"])

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = stored(_among(documents, ids).mapInArrow(build, "id long, shingles binary"), "compared-sets")
    return (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def _possible(n, m, common, percent: int):
    """Whether sets of ``n`` and ``m`` shingles can be similar when at most ``common`` are shared."""
    return F.expr(f"({100 + percent}) * ({common}) >= {percent} * ({n} + {m})")


def _near_large_groups(asked: DataFrame, members: DataFrame, documents: DataFrame, order, words: int,
                       percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of documents and members of large groups that may be similar.

    ``asked`` names documents with their set size and the group to hold them against, ``a, n, h``;
    ``members`` lists these groups, ``h, b, m``. Common shingles of a group count as shared with all
    its members. Where they are too few, only a member that shares others too can be similar.
    """
    frequent, rank = order

    def build(batches):
        for batch in batches:
            for row, end, values, starts in _sets(batch.column(1), frequent.value, rank.value, words):
                ids = np.repeat(batch.column(0).slice(row, end - row).to_numpy(), np.diff(starts))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(values.view(np.int64))], ["id", "s"])

    ids = asked.select(F.col("a").alias("doc_id")).union(members.select("b"))
    whole = stored(_among(documents, ids).mapInArrow(build, "id long, s long"), "whole-sets")
    inside = stored(whole.withColumnRenamed("id", "b").join(members, "b"), "member-shingles")
    held = inside.groupBy("s", "h").agg(F.count("*").alias("held"))
    met = stored(whole.withColumnRenamed("id", "a").join(asked, "a").join(held, ["s", "h"]), "met-shingles")
    common = met.groupBy("a", "n", "h").agg(F.count_if(F.col("held") > FEW_MEMBERS).alias("common"))
    others = (met.where(F.col("held") <= FEW_MEMBERS).select("a", "h", "s").join(inside, ["s", "h"])
              .groupBy("a", "h", "b", "m").agg(F.count("*").alias("others")))
    least = members.groupBy("h").agg(F.min("m").alias("least"))
    enough = common.join(least, "h").where(_possible("n", "least", "common", percent)).drop("least")
    return (others.join(common, ["a", "h"]).where(_possible("n", "m", "common + others", percent))
            .select("a", "b")
            .union(enough.join(members, "h").where(_possible("n", "m", "common", percent)).select("a", "b"))
            .distinct())


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``percent`` / 100.

    Takes ``doc_id`` (unique long) and ``text``; other columns are ignored. Returns one row per
    document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable
    over links. A text with fewer than ``words`` words has its whole sequence as one shingle;
    a null, empty or blank text has none and links with nothing. An empty table gives none.
    """
    spark = documents.sparkSession
    order = tuple(spark.sparkContext.broadcast(x) for x in frequent_shingles(documents, words))
    rows = stored(_prefixes(documents, order, words, percent), "prefixes")
    classes = stored(rows.where("n > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("prefix").alias("prefix")),
        "classes")
    entries = classes.select("id", "n", F.size("prefix").alias("p"),
                             F.element_at("prefix", -1).alias("last"), F.explode("prefix").alias("s"))
    shared = entries.groupBy("s").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    cells = stored(entries.join(shared.select("s"), "s", "left_semi"), "shared-shingles")

    central = cells.groupBy("id").agg((F.count("*") / F.first("p")).alias("share"))
    leaders = (cells.select("s", "id").join(central, "id").groupBy("s")
               .agg(F.max(F.struct("share", (-F.col("id")).alias("k"))).alias("top"))
               .select("s", (-F.col("top.k")).alias("leader")))
    facts = cells.select("id", "n", "p", "last").distinct()
    other = facts.toDF("b", "m", "q", "last_b")

    def bounded(met: DataFrame) -> DataFrame:
        """Pairs ``(a, b, common)`` that their shared prefix shingles don't rule out."""
        rest = "if(last <= last_b, n - p, m - q)"
        return (met.join(facts.withColumnRenamed("id", "a"), "a").join(other, "b")
                .where(f"100 * least(n, m) >= {percent} * greatest(n, m)")
                .where(_possible("n", "m", f"least(common + {rest}, n, m)", percent))
                .select("a", "b"))

    near = (cells.select("s", F.col("id").alias("a")).join(leaders.withColumnRenamed("leader", "b"), "s")
            .where("a <> b").groupBy("a", "b").agg(F.count("*").alias("common")))
    first = stored(_similar(stored(bounded(near), "leader-pairs"), documents, order, words, percent),
                   "leader-links")

    groups = components(first)
    grouped = stored(cells.join(groups, "id", "left").withColumn(
        "g", F.coalesce("component", "id")).drop("component"), "grouped-shingles")
    open_shingles = (grouped.groupBy("s").agg(F.min("g").alias("lo"), F.max("g").alias("hi"))
                     .where("lo < hi").select("s"))
    matrix = stored(grouped.join(open_shingles, "s", "left_semi"), "token-groups")
    unions = stored(matrix.groupBy("s", "g").agg(F.lit(1).alias("one")).drop("one"), "token-unions")
    placed = stored(grouped.select("g", "id", "n", "p").distinct(), "placed")
    spans = placed.groupBy("g").agg(F.min("n").alias("least"), F.max("n").alias("most"),
                                    F.max(F.expr("n - p")).alias("rest"), F.count("*").alias("size"))
    overlap = (unions.join(unions.toDF("s", "h"), "s").where("g < h")
               .groupBy("g", "h").agg(F.count("*").alias("common")))
    met = (overlap.join(spans, "g").join(spans.toDF("h", "least_h", "most_h", "rest_h", "size_h"), "h")
           .where(f"100 * most >= {percent} * least_h and 100 * most_h >= {percent} * least")
           .where(_possible("least", "least_h", "common + greatest(rest, rest_h)", percent)))
    qualifying = stored(met.select(  # the smaller group first
        F.expr("if(size <= size_h, g, h)").alias("g"), F.expr("if(size <= size_h, h, g)").alias("h"),
        F.greatest("size", "size_h").alias("size")), "open-groups")
    members = matrix.select("s", F.col("id").alias("b"), F.col("g").alias("h"))
    few = qualifying.where(F.col("size") <= FEW_MEMBERS).select("g", "h")
    opened = (matrix.select("s", "id", "g").join(few, "g")
              .join(members, ["s", "h"]).groupBy(F.col("id").alias("a"), "b")
              .agg(F.count("*").alias("common")))
    open_pairs = bounded(opened)
    many = qualifying.where(F.col("size") > FEW_MEMBERS).select("g", "h")
    if not many.isEmpty():
        asked = many.join(placed, "g").select(F.col("id").alias("a"), "n", "h")
        large = many.select("h").distinct().join(placed.select(
            F.col("g").alias("h"), F.col("id").alias("b"), F.col("n").alias("m")), "h")
        open_pairs = open_pairs.union(_near_large_groups(
            stored(asked, "asked"), stored(large, "large-groups"), documents, order, words, percent))
    rest = _similar(stored(open_pairs, "member-pairs"), documents, order, words, percent)

    linked = components(first.union(rest))
    named = classes.select("set_key", "id").join(linked, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id"))
    return (rows.select("doc_id", "n", "set_key").join(named, "set_key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def shingle_components(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{path}/documents.parquet"))
