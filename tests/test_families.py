"""Revision chains, loops and missing parents, against following parents one by one."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from quoteflow.operators.families import quote_families

START = dt.datetime(2024, 1, 1)


def follow(parents: dict[int, int | None], quote: int) -> tuple[int, int | None]:
    path = [quote]
    while parents[path[-1]] in parents:
        following = parents[path[-1]]
        if following in path:
            return min(path[path.index(following):]), None
        path.append(following)
    return path[-1], len(path) - 1


def check(spark, parents: dict[int, int | None]) -> None:
    rows = [(i, p, START + dt.timedelta(days=i % 7)) for i, p in parents.items()]
    table = spark.createDataFrame(rows, "id long, parent_quote_id long, created_at timestamp_ntz")
    found = {r["id"]: r for r in quote_families(table).collect()}
    expected = {i: follow(parents, i) for i in parents}
    assert {i: (r["original_id"], r["depth"]) for i, r in found.items()} == expected
    sizes = Counter(original for original, _ in expected.values())
    latest = {}
    for i, (original, _) in expected.items():
        latest[original] = max(latest.get(original, (-1, -1)), (i % 7, i))
    for i, r in found.items():
        assert r["family_size"] == sizes[r["original_id"]]
        assert r["is_latest"] == (latest[r["original_id"]][1] == i)


def test_chains_loops_and_missing_parents(spark):
    chain = {i: i - 1 for i in range(2, 40)}
    loop = {50: 52, 51: 50, 52: 51, 53: 51, 54: 53, 10**6: 54}
    check(spark, {1: None, **chain, **loop, 60: 60, 61: 999, 62: 61})


def test_random_parents(spark):
    draw = random.Random(5)
    check(spark, {i: draw.choice([None, draw.randrange(70), draw.randrange(70)]) for i in range(60)})


def test_no_quotes(spark):
    empty = spark.createDataFrame([], "id long, parent_quote_id long, created_at timestamp_ntz")
    assert quote_families(empty).collect() == []
