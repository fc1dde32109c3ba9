"""Vectors as whole numbers, so that sums over them are exact in any order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers up to here are exact as doubles too.
LARGEST = 1 << 52


def fixed_point(vector: Column, scale: int, shift: int = 0) -> Column:
    """``floor(scale * x) + shift`` of every entry, as array<long>.

    Null for a null vector and for one with a null, infinite or NaN entry. Results beyond
    2^52 in size are held at that bound.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))) + shift)
    return F.when(~bad, whole)


def matrix(column, size: int) -> np.ndarray:
    """An Arrow list column, each list of ``size`` entries without nulls, as a matrix."""
    return np.asarray(column.flatten()).reshape(len(column), size)
