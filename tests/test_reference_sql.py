"""Every job with reference SQL returns the same rows as DuckDB on that SQL."""

from __future__ import annotations

import pytest
from quoteflow.plans import jobs
from tests.compare import duck, same_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_kpi_slices_equal_each_single_slice(spark, dataset):
    import os

    from pyspark.sql import functions as F

    from quoteflow.operators import kpis
    from tests.conftest import data_root

    path = os.path.join(data_root(), dataset)
    stacked = jobs.kpi_slices(spark, path).cache()
    for cut in kpis.CUTS:
        for period in kpis.PERIODS:
            one = jobs.kpi_slice(spark, path, cut, period)
            part = stacked.where((F.col("cut") == cut) & (F.col("period_kind") == period)).drop(
                "cut", "period_kind"
            )
            ok, msg = same_rows(part.collect(), one.collect())
            assert ok, f"{cut}/{period}: {msg}"
    stacked.unpersist()
