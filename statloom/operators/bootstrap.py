"""Bootstrap fits of a linear model, all replicates in a few passes over the rows.

A replicate is not a copy of rows but a count for each row: how often it was
drawn. The rows stand in one order and are cut into blocks. How many draws fall
into each block is settled first, then each task draws the counts of its
blocks, by a seed of their own. So nothing but sums is shuffled, and a replicate
is the same on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.ordering import with_position
from statloom.operators import ml
from statloom.session import materialize, ship_package

BLOCK = 10_000


class Draws:
    """``replicates`` samples of ``n`` rows, each of size n, with replacement."""

    def __init__(self, n: int, replicates: int, seed: int) -> None:
        self.n, self.seed, self.last = n, seed, (-1, None)
        sizes = np.diff(np.r_[np.arange(0, n, BLOCK), n])
        self.in_block = np.random.default_rng(seed).multinomial(n, sizes / n, replicates)

    def counts(self, places: np.ndarray) -> np.ndarray:
        """How often each replicate drew the rows at ``places``: a row for each place."""
        out = np.zeros((len(places), len(self.in_block)))
        blocks = places // BLOCK
        for block in np.unique(blocks):
            if self.last[0] != block:
                size = min(BLOCK, self.n - block * BLOCK)
                rng = np.random.default_rng([self.seed, int(block)])
                self.last = block, np.stack([np.bincount(rng.integers(0, size, k), minlength=size) for k in self.in_block[:, block]], 1)
            own = blocks == block
            out[own] = self.last[1][places[own] - block * BLOCK]
        return out


def placed(rows: DataFrame, order_cols: list[str]) -> DataFrame:
    """``rows`` with their place ``__at`` in the order, for :class:`Draws`."""
    return materialize(with_position(rows, order_cols, "__at").sortWithinPartitions("__at"))


def _numbers(column: pa.Array) -> np.ndarray:
    return column.cast(pa.float64()).to_numpy(zero_copy_only=False)


def sample_medians(rows: DataFrame, column: Column, draws: Draws) -> np.ndarray:
    """The interpolated median of ``column`` in each replicate; nulls don't count, NaN where there is no value.

    Only values near the median of all rows are told apart. If a replicate's median lies beyond them, more are.
    """
    ship_package(rows.sparkSession)
    sent = rows.sparkSession.sparkContext.broadcast(draws)
    values = rows.select("__at", column.cast("double").alias("x")).where("x is not null")
    reach = 2.5 / math.sqrt(draws.n) + 1e-4
    while True:
        low, high = -np.inf, np.inf
        if reach < 0.5:
            ends = values.agg(F.percentile_approx("x", [0.5 - reach, 0.5 + reach], 100_000)).first()[0]
            low, high = ends or (low, high)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found, total = np.zeros(0), np.zeros((0, len(sent.value.in_block)))
            for b in batches:
                x = _numbers(b.column(1))
                x = np.r_[found, np.where(x < low, -np.inf, np.where(x > high, np.inf, x))]
                counts = np.r_[total, sent.value.counts(b.column(0).to_numpy())]
                found, at = np.unique(x, return_inverse=True)
                order = np.argsort(at, kind="stable")
                total = np.add.reduceat(counts[order], np.searchsorted(at[order], np.arange(len(found)))) if len(x) else counts
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(list(total), pa.list_(pa.float64()))], names=["x", "counts"])

        parts = values.mapInArrow(run, "x double, counts array<double>").collect()
        if not parts:
            return np.full(len(draws.in_block), np.nan)
        x = np.array([r["x"] for r in parts])
        order = np.argsort(x, kind="stable")
        x, so_far = x[order], np.cumsum(np.array([r["counts"] for r in parts])[order], 0)
        n = so_far[-1]
        middle = [x[np.minimum((so_far <= np.maximum(at, 0)).sum(0), len(x) - 1)] for at in (np.floor((n - 1) / 2), np.ceil((n - 1) / 2))]
        if reach >= 0.5 or np.isfinite(middle).all():
            return np.where(n > 0, (middle[0] + middle[1]) / 2, np.nan)
        reach *= 4


def sample_grams(rows: DataFrame, columns: list[Column], draws: Draws) -> np.ndarray:
    """For each replicate the sums of the products of every two ``columns``."""
    ship_package(rows.sparkSession)
    sent, width = rows.sparkSession.sparkContext.broadcast(draws), len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sent.value.in_block), width, width))
        for b in batches:
            z = np.stack([_numbers(b.column(i + 1)) for i in range(width)], 1)
            for i, drawn in enumerate(sent.value.counts(b.column(0).to_numpy()).T):
                total[i] += (z * drawn[:, None]).T @ z
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.reshape(-1)[slots])], names=["slot", "total"])

    out = np.zeros(len(draws.in_block) * width * width)
    table = rows.select("__at", *[x.cast("double").alias(f"z{i}") for i, x in enumerate(columns)])
    for r in table.mapInArrow(run, "slot long, total double").groupBy("slot").agg(F.sum("total")).collect():
        out[r[0]] = r[1]
    return out.reshape(-1, width, width)


def linear_fit(gram: np.ndarray) -> ml.LinearModel:
    """Least squares from the sums of products of a one, the target and the features."""
    n, my, mx = gram[0, 0], gram[0, 1] / gram[0, 0], gram[0, 2:] / gram[0, 0]
    return ml.solve_linear(n, mx, my, gram[2:, 2:] - n * np.outer(mx, mx), gram[2:, 1] - n * mx * my)


def predictions(rows: DataFrame, id_col: str, columns: list[Column], weights: np.ndarray) -> DataFrame:
    """The ``id_col`` of each row and ``p``, what each replicate predicts: the ``columns`` times its column of ``weights``."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            said = np.stack([_numbers(b.column(i + 1)) for i in range(len(weights))], 1) @ weights
            ends = np.arange(len(said) + 1, dtype=np.int32) * weights.shape[1]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(said.reshape(-1)))], names=[id_col, "p"])

    table = rows.select(id_col, *[x.cast("double").alias(f"z{i}") for i, x in enumerate(columns)])
    return table.mapInArrow(run, f"`{id_col}` {table.schema[id_col].dataType.simpleString()}, p array<double>")
