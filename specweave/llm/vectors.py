"""Vector columns as equally long rows that numpy can take without copying."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """True for vectors that are not NULL and hold neither NULL nor non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def padded(vectors: DataFrame, vector: str, multiple: int = 1) -> tuple[DataFrame, int]:
    """``vectors`` with zeros added to the shorter ones, and the common length: that of the
    longest one, rounded up to ``multiple``."""
    longest = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(1, -(-longest // multiple)) * multiple
    zero = F.lit(0.0).cast(vectors.schema[vector].dataType.elementType)
    return vectors.withColumn(vector, F.concat(vector, F.array_repeat(zero, F.lit(width) - F.size(vector)))), width


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a padded vector column as a matrix of doubles."""
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, width)
