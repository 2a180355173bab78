"""Small result tables built on the Spark driver from computed statistics."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession


def _plain(v):
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    return v


def local_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame from a few rows of statistics; NumPy scalars become
    Python values and NaN becomes NULL."""
    return spark.createDataFrame([tuple(_plain(v) for v in r) for r in rows], schema)
