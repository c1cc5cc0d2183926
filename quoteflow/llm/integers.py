"""Vectors of whole numbers from vectors of fractions, for arithmetic that is exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Squared distances of vectors up to this size fit into 64 bits.
LARGEST = 1 << 27


def finite(column: str) -> Column:
    """Whether a vector is there and holds neither nulls nor infinite or undefined components."""
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def largest_integer(vectors: DataFrame, column: str, scale: int) -> int:
    """A bound on the size of all scaled components; an error beyond what distances can hold."""
    low, high = F.min(F.array_min(column)), F.max(F.array_max(column))
    row = vectors.agg(low.cast("double"), high.cast("double")).first()
    bound = max((abs(x) for x in row if x is not None), default=0.0) * scale
    if bound > LARGEST:
        raise ValueError(f"components times {scale} reach {bound:g}, beyond {LARGEST}")
    return int(bound) + 1


def scaled(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, one row per vector of ``width`` components."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64).reshape(-1, width)
