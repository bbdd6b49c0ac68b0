"""Embedding vectors as whole numbers, so that sums and products of them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf"))),
                      F.lit(False))


def whole(vector: str, scale: int) -> Column:
    """Every component times ``scale``, rounded down."""
    return F.transform(vector, lambda v: F.floor(v.cast("double") * scale))


def matrix(column: pa.ListArray) -> np.ndarray:
    """An Arrow column of equally long lists as one row each."""
    lengths = np.diff(column.offsets.to_numpy())
    if (lengths != lengths[:1]).any():
        raise ValueError("all vectors must have the same number of components")
    return column.flatten().to_numpy().reshape(len(column), lengths[0] if len(lengths) else 0)


__all__ = ["finite", "matrix", "whole"]
