"""URL filtering by path templates learned per host.

Paths become templates in a tree per host, grown from the root one level at a time: a segment that
varies (digits, or too many different values below one node) turns into a wildcard, and sibling
branches whose labelled shares of bad pages do not differ statistically are merged, with all that
lies below them. A branch with a single path left keeps its segments. A template is rejected when the share of good pages
among its labelled ones, smoothed towards its host and the whole table, is too low. Curated rules
supply the labels and have the last word where one fits. Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.graph import stored

#: (host suffix, path prefix, verdict); the longest that fits a url wins.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
MOST_BRANCHES = 50
SAME_BELOW_Z = 1.96
PRIOR_WEIGHT = 10.0
LEAST_PURITY = 0.4


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as ``struct(size, rule, verdict)``, or null."""
    fits = [
        F.when(((host == suffix) | host.endswith("." + suffix)) & path.startswith(prefix),
               F.struct(F.lit(len(suffix + prefix)).alias("size"),
                        F.lit(suffix + prefix).alias("rule"), F.lit(verdict).alias("verdict")))
        for suffix, prefix, verdict in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast(
        "struct<size:int,rule:string,verdict:string>")


def _apart(share: Column, n: Column, other: Column, m: Column) -> Column:
    """Whether two smoothed shares of bad pages, of ``n`` and ``m`` labelled ones, clearly differ."""
    pooled = (share * (n + 1) + other * (m + 1)) / (n + m + 2)
    return F.abs(share - other) > SAME_BELOW_Z * F.sqrt(pooled * (1 - pooled) * (1 / (n + 1) + 1 / (m + 1)))


def _merged(branches: DataFrame) -> DataFrame:
    """Names of the branches below nodes with few of them: ``host, node, segment, name``.

    In order of their shares, branches join the first one of a run until one clearly differs from
    it; that one begins the next run. Branches without labels are one run: nothing tells them apart.
    """
    known = F.col("n") > 0
    run = "array<struct<share:double,segment:string,n:bigint,head:string>>"

    def place(runs: Column, x: Column) -> Column:
        head = F.try_element_at(runs, F.lit(-1))
        new = F.coalesce(_apart(x["share"], x["n"], head["share"], head["n"]), F.lit(True))
        return F.concat(runs, F.array(F.struct(
            F.when(new, x["share"]).otherwise(head["share"]).alias("share"), x["segment"].alias("segment"),
            F.when(new, x["n"]).otherwise(head["n"]).alias("n"),
            F.when(new, x["segment"]).otherwise(head["head"]).alias("head"))))

    share = F.when(known, (F.col("bad") + 0.5) / (F.col("n") + 1)).otherwise(0.5)
    runs = branches.groupBy("host", "node", known.alias("known")).agg(F.aggregate(
        F.array_sort(F.collect_list(F.struct(share.alias("share"), "segment", "n"))),
        F.array().cast(run), place).alias("runs"))
    named = F.transform("runs", lambda x: F.struct(x["segment"].alias("segment"), F.array_join(F.array_sort(
        F.transform(F.filter("runs", lambda y: y["head"] == x["head"]), lambda y: y["segment"])), "|")
        .alias("name")))
    return runs.select("host", "node", F.inline(named))


def path_templates(shapes: DataFrame) -> DataFrame:
    """The template of every path shape: ``host, shape, n, bad, template``.

    Takes distinct ``host`` and ``shape`` (array of segments) with their numbers of labelled and of
    bad pages. Each level of the trees is one pass over the shapes that still share a branch.
    """
    columns = ["host", "shape", "n", "bad", "template"]
    live = shapes.select("host", "shape", "n", "bad", F.lit(0).cast("long").alias("node"),
                         F.lit(None).cast("string").alias("template"))
    ended, depth = [], 0
    while True:
        depth += 1
        live = live.withColumn("segment", F.get("shape", F.lit(depth - 1)))
        branches = live.groupBy("host", "node", "segment").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        sizes = branches.groupBy("host", "node").agg((F.count("*") > MOST_BRANCHES).alias("varies"))
        branches = branches.join(sizes, ["host", "node"])
        names = _merged(branches.where("not varies")).union(
            branches.where("varies").select("host", "node", "segment", F.lit("*")))
        grown = live.join(names, ["host", "node", "segment"]).select(
            "host", "shape", "n", "bad", F.xxhash64("node", "name").alias("node"),
            F.concat_ws("/", "template", "name").alias("template"))
        longer = grown.where(F.size("shape") > depth).groupBy("host", "node").agg((F.count("*") > 1).alias("shared"))
        level = stored(grown.join(longer, ["host", "node"], "left").withColumn(
            "open", (F.size("shape") > depth) & F.coalesce("shared", F.lit(False))), "path-tree")
        rest = F.slice("shape", F.lit(depth + 1), F.greatest(F.size("shape") - depth, F.lit(0)))
        ended.append(level.where("not open").withColumn("template", F.concat_ws("/", "template", rest))
                     .select(columns))
        live = level.where("open").drop("open", "shared")
        if live.isEmpty():
            return reduce(DataFrame.union, ended)


def judge_urls(pages: DataFrame, rules=RULES, least_purity: float = LEAST_PURITY) -> DataFrame:
    """A verdict for every url: ``page_id, host, path, rule, verdict, template, purity``.

    Takes ``page_id`` and ``url``; other columns are ignored and repeated rows are judged alike.
    A null url, or one without ``://``, has an empty host and path. ``rule`` is null where none
    fits; the verdict is then ``block`` if the template's purity is below ``least_purity``, else
    ``allow``. Without any label every template has purity 1. An empty table gives no rows.
    """
    parts = F.split(F.regexp_replace("path", "^/", ""), "/")
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = (urls.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
            .withColumn("shape", F.transform(parts, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))))
    labelled = stored(path_templates(urls.groupBy("host", "shape").agg(
        F.count("found").alias("n"), F.count_if(F.col("found.verdict") == "block").alias("bad"))), "templates")

    everywhere = labelled.agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    hosts = labelled.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    overall = 1 - F.coalesce(F.col("all_bad") / F.nullif("all_n", F.lit(0)), F.lit(0.0))
    of_host = (F.col("host_n") - F.col("host_bad") + PRIOR_WEIGHT * overall) / (F.col("host_n") + PRIOR_WEIGHT)
    purity = (F.col("n") - F.col("bad") + PRIOR_WEIGHT * of_host) / (F.col("n") + PRIOR_WEIGHT)
    judged = (labelled.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
              .join(hosts, "host").crossJoin(F.broadcast(everywhere))  # one row
              .select("host", "template", purity.alias("purity")))
    judged = labelled.select("host", "shape", "template").join(judged, ["host", "template"])
    return urls.join(judged, ["host", "shape"]).select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("purity") < least_purity, "block").otherwise("allow"))
        .alias("verdict"), "template", "purity")


def page_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Verdicts on the whole ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{path}/pages.parquet"))
