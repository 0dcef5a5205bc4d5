"""Vectors as whole numbers, so that sums over them are exact in any order."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str, scale: int, limit: int) -> Column:
    """Whether a vector has only finite components, each below `limit` once multiplied by `scale`."""
    fits = lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < limit)  # NaN is above every number
    return F.coalesce(F.forall(vector, fits), F.lit(False))


def whole(vectors: pd.Series, scale: int, width: int) -> np.ndarray:
    """floor(scale * x) of each component as a row of `width` integers; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    sizes = vectors.map(len).to_numpy(np.int64)
    if len(vectors):
        given = np.concatenate([np.asarray(v, np.float64) for v in vectors])
        out[np.arange(width) < sizes[:, None]] = np.floor(given * scale)
    return out
