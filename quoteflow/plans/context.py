"""Shared inputs of the jobs: typed scans, current quotes, scope and the as-of instant."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from quoteflow.operators import conform, core
from quoteflow.sources.tables import Tables


class Context:
    """Lazily derived inputs over one data folder.

    Nothing is computed until a job asks for it, and every property is a DataFrame (or a
    scalar column), so a job's whole plan is still optimised as one query.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.t = Tables(spark, path)

    @cached_property
    def current(self) -> DataFrame:
        return core.current_quotes(self.t.quotes)

    @cached_property
    def scoped(self) -> DataFrame:
        return core.in_scope(self.current)

    @property
    def t_instant(self) -> Column:
        return core.as_of(self.current)

    @property
    def t_date(self) -> Column:
        return core.as_of_date(self.current)

    @cached_property
    def scoped_won(self) -> DataFrame:
        """In-scope quotes with ``win_date`` (first closing of won quotes)."""
        return core.with_win_date(self.scoped, self.t.stage_trail)

    @cached_property
    def scoped_won_margin(self) -> DataFrame:
        return conform.with_item_rollup(self.scoped_won, self.t.quote_lines)
