"""Seeded, partition-independent train/test splits and folds.

Rows are ordered by the md5 hex of ``'{seed}:' || id`` (ties by id) and the
first rows in that order form the test part; a fold is a row's position in
the ``'{seed}:fold:' || id`` order modulo k. Positions come from the global
ordering helper, so a split is the same whatever the partitioning and
never needs a single-partition window.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import c
from statloom.functions.ordering import md5_key, with_position


def test_size(n: int, fraction: float, rounding: str = "round", clamp: bool = True) -> int:
    """Test rows for n rows: round or ceil of f * n (exact arithmetic), kept
    in 1..n-1 when ``clamp``. ``round`` clamps f to [0.1, 0.9] first."""
    f = Fraction(str(fraction))
    if rounding == "round":
        f = min(max(f, Fraction(1, 10)), Fraction(9, 10))
        k = math.floor(f * n + Fraction(1, 2))
    else:
        k = math.ceil(f * n)
    if clamp and n >= 2:
        k = min(max(k, 1), n - 1)
    return int(k)


def hash_split(df: DataFrame, id_col: str, seed: int = 42, fraction: float = 0.2, rounding: str = "round",
               strata: str | None = None, out_col: str = "split", clamp: bool = True) -> DataFrame:
    """Append ``split`` (train or test). With ``strata`` each stratum is
    split on its own with its own test size."""
    key = md5_key(f"{seed}:", c(id_col))
    work = df.withColumn("__key", key).withColumn("__id", c(id_col).cast("string"))
    order = ["__key", "__id"]
    if strata is not None:
        work = work.withColumn("__stratum", c(strata).cast("string"))
        order = ["__stratum"] + order
        sizes = {r[0]: int(r[1]) for r in work.groupBy("__stratum").count().collect()}
    else:
        sizes = {None: work.count()}
    pos = with_position(work, order, out_col="__pos")
    if strata is None:
        k = test_size(sizes[None], fraction, rounding, clamp)
        split = F.when(F.col("__pos") < F.lit(k), F.lit("test")).otherwise(F.lit("train"))
        return pos.withColumn(out_col, split).drop("__key", "__id", "__pos")
    offsets, run = {}, 0
    for s in sorted(sizes):
        offsets[s] = (run, test_size(sizes[s], fraction, rounding, clamp))
        run += sizes[s]
    rows = [(s, o, k) for s, (o, k) in offsets.items()]
    small = df.sparkSession.createDataFrame(rows, "__stratum STRING, __off LONG, __k LONG")
    out = pos.join(F.broadcast(small), "__stratum")
    split = F.when(F.col("__pos") - F.col("__off") < F.col("__k"), F.lit("test")).otherwise(F.lit("train"))
    return out.withColumn(out_col, split).drop("__key", "__id", "__pos", "__stratum", "__off", "__k")


def fold_column(df: DataFrame, id_col: str, k: int = 5, seed: int = 42, out_col: str = "fold",
                one_based: bool = True) -> DataFrame:
    """Fold = position in the ``'{seed}:fold:' || id`` order modulo k."""
    work = df.withColumn("__key", md5_key(f"{seed}:fold:", c(id_col))).withColumn("__id", c(id_col).cast("string"))
    pos = with_position(work, ["__key", "__id"], out_col="__pos")
    fold = (F.col("__pos") % F.lit(k)) + (1 if one_based else 0)
    return pos.withColumn(out_col, fold.cast("int")).drop("__key", "__id", "__pos")


def split_warnings(df: DataFrame, label: str, split_col: str = "split", minority: float = 0.1) -> list[str]:
    """Warn when a split holds one class or a class share under ``minority``."""
    rows = df.groupBy(split_col, label).count().collect()
    out = []
    for part in sorted({r[0] for r in rows}):
        counts = {r[1]: r[2] for r in rows if r[0] == part}
        total = sum(counts.values())
        if len(counts) < 2:
            out.append(f"{part} split holds one class")
        elif min(counts.values()) / total < minority:
            out.append(f"{part} split has a class below {minority:.0%}")
    return out
