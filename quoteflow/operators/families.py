"""Families of revised quotes: every revision traced back to the quote it started from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.session import checkpoint_dir


def trace_revisions(quotes: DataFrame) -> DataFrame:
    """Where the parents of every revision lead: ``id, original_id, depth``; originals are absent.

    Each pass doubles the number of parents followed, so a chain of a million revisions takes
    twenty joins. A pass that reaches no further end leaves only revisions that run into a loop;
    once the steps outnumber those, each has seen its whole loop and takes the lowest id on it.
    """
    checkpoint_dir(quotes.sparkSession)
    parents = quotes.select(F.col("id").alias("parent_quote_id"))
    paths = quotes.join(parents, "parent_quote_id", "left_semi").select(
        "id", F.col("parent_quote_id").alias("reached"), F.lit(1).cast("bigint").alias("steps"),
        F.col("id").alias("lowest"), F.lit(True).alias("unfinished")).checkpoint()
    followed, left = 1, paths.count()
    while left:
        ahead = paths.select(F.col("id").alias("reached"), F.col("reached").alias("next"),
                             F.col("steps").alias("more"), F.col("lowest").alias("lowest_ahead"))
        paths = paths.join(ahead, "reached", "left").select(
            "id", F.coalesce("next", "reached").alias("reached"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.least("lowest", "lowest_ahead").alias("lowest"),
            F.col("next").isNotNull().alias("unfinished")).checkpoint()
        followed *= 2
        before, left = left, paths.where("unfinished").count()
        if left == before and followed >= left:
            break
    loops = paths.where("unfinished").select(F.col("id").alias("reached"), F.col("lowest").alias("loop_id"))
    return paths.join(loops, "reached", "left").select(
        "id", F.coalesce("loop_id", "reached").alias("original_id"),
        F.when(~F.col("unfinished"), F.col("steps")).cast("int").alias("depth"))


def quote_families(current: DataFrame) -> DataFrame:
    """One row per current quote with its original, its depth below it and its family's size.

    A parent that is missing from the quotes ends the chain. In a loop nobody is the original:
    the lowest id names the family and ``depth`` is null. ``is_latest`` marks one quote per
    family, the newest, so revisions of one quote can be counted once.
    """
    quotes = current.select("id", "parent_quote_id", "created_at")
    traced = trace_revisions(quotes)
    placed = quotes.join(traced, "id", "left").select(
        "id", "created_at", F.coalesce("original_id", "id").alias("original_id"),
        F.when(F.col("original_id").isNull(), 0).otherwise(F.col("depth")).alias("depth"))
    families = placed.groupBy("original_id").agg(
        F.count(F.lit(1)).alias("family_size"),
        F.max(F.struct("created_at", "id"))["id"].alias("latest_id"))
    return placed.join(families, "original_id").select(
        "id", "original_id", "depth", "family_size", (F.col("id") == F.col("latest_id")).alias("is_latest"))
