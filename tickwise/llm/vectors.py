"""Embeddings as whole numbers, so that results don't depend on rounding or order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Squared distances of vectors up to 64 numbers below this size fit 64 bits.
LARGEST = 2**27


def whole_numbers(vectors: DataFrame, scale: int, *others: Column | str) -> DataFrame:
    """``others`` and the embedding times ``scale``, rounded down, as x.

    Vectors are left out if they are null, hold a null or non-finite number, or
    one whose scaled value reaches LARGEST.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda v: v * scale)
    # a NaN is greater than any number
    usable = F.forall(scaled, lambda v: v.isNotNull() & (v < LARGEST) & (v > -LARGEST))
    return vectors.where(usable).select(*others, F.transform(scaled, lambda v: F.floor(v).cast("int")).alias("x"))


def exact(*tables: np.ndarray) -> list[np.ndarray]:
    """The tables as floats where these hold all products exactly, or else as integers, which are slower."""
    largest = max((int(np.abs(t).max()) for t in tables if t.size), default=0)
    fits = 4 * largest**2 * max(t.shape[1] for t in tables) < 2**53
    return [t.astype(np.float64 if fits else np.int64) for t in tables]
