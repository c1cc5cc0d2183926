"""Connected components over a table of links, and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table written once to the shared work folder and read back.

    Later steps read files that outlive any executor instead of recomputing the plan above.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked node: ``(id, component)``.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self-links do not
    matter, nulls are ignored. Nodes without a link to another node are absent. Alternates
    large-star and small-star steps, each a partial aggregate and a join, so neither a huge
    component nor a node with very many links is ever gathered in one task.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
        .distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("u", "v"))
        smallest = both.groupBy("v").agg(F.min("u").alias("m")).select(
            "v", F.least("v", "m").alias("m"))
        large = (both.join(smallest, "v").where("u > v").select(F.col("u").alias("v"),
                                                               F.col("m").alias("u")))
        large = stored(large.where("u <> v").distinct(), "large-star")
        root = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(root, "v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = stored(small.union(root.select("v", F.col("m").alias("u")))
                       .where("u <> v").distinct(), "small-star")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("v").alias("id"), F.col("u").alias("component"))
        seen = now
