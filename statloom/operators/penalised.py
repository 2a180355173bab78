"""Penalised linear and logistic fits for many penalties and folds at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators import ml
from statloom.session import ship_package

MAX_STEPS = 100


def lasso_path(rows: DataFrame, features: list[Column], y: Column, penalties: list[float]) -> list[ml.LinearModel]:
    """The lasso for each penalty, all from one pair of aggregates.

    Penalties go from the largest, each starting from the fit before it.
    """
    gram = ml.centred_gram(rows, features, y)
    found: dict[float, ml.LinearModel] = {}
    start = None
    for penalty in sorted(penalties, reverse=True):
        found[penalty] = ml.solve_linear(*gram, kind="lasso", alpha=penalty, start=start)
        start = found[penalty].coef
    return [found[p] for p in penalties]


def logistic_grid(rows: DataFrame, features: list[list[Column]], member: list[Column], y: Column, penalties: list[float],
                  weight: Column | None = None) -> list[list[ml.LinearModel]]:
    """A logistic fit for each sample and penalty, by sample.

    Sample i is the rows where ``member[i]`` holds, with its own ``features[i]``. A row counts ``weight`` times.
    A fit minimises penalty * summed log loss + half the summed squared
    coefficients; the intercept is free. All fits take their Newton steps
    together, so a step is one pass over ``rows`` that returns a few sums. A
    step that makes a fit worse is halved. Fits that don't settle are an error.
    """
    ship_package(rows.sparkSession)
    widths = [len(f) + 1 for f in features]
    table = rows.select(y.cast("double").alias("y"), (F.lit(1.0) if weight is None else weight.cast("double")).alias("n"), *[F.when(m, F.array(F.lit(1.0), *f)).alias(f"x{i}") for i, (m, f) in enumerate(zip(member, features))])
    fits = [(i, c) for i in range(len(features)) for c in range(len(penalties))]
    sizes = [1 + widths[i] + widths[i] ** 2 for i, _ in fits]
    starts = np.concatenate([[0], np.cumsum(sizes)])

    def sums(weights: dict[tuple[int, int], np.ndarray]) -> np.ndarray:
        """Log loss, gradient and curvature of each fit in ``weights``, one after the other."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(starts[-1])
            for b in batches:
                truth, count = (b.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                for i, width in enumerate(widths):
                    column = b.column(i + 2)
                    own = column.is_valid().to_numpy(zero_copy_only=False)
                    x, t = column.drop_null().flatten().to_numpy(zero_copy_only=False).reshape(-1, width), truth[own]
                    n = count[own]
                    for c in range(len(penalties)):
                        if (i, c) in weights:
                            eta = x @ weights[i, c]
                            p = 1 / (1 + np.exp(-np.clip(eta, -700, 700)))
                            at = starts[i * len(penalties) + c]
                            total[at] += (n * (np.logaddexp(0, eta) - t * eta)).sum()
                            total[at + 1:at + 1 + width] += x.T @ (n * (p - t))
                            total[at + 1 + width:at + 1 + width + width ** 2] += ((x * (n * p * (1 - p))[:, None]).T @ x).reshape(-1)
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "total"])

        out = np.zeros(starts[-1])
        for r in table.mapInArrow(run, "slot long, total double").groupBy("slot").agg(F.sum("total")).collect():
            out[r[0]] = r[1]
        return out

    weights = {(i, c): np.zeros(widths[i]) for i, c in fits}
    steps = dict.fromkeys(fits, None)
    best = dict.fromkeys(fits, np.inf)
    moving = set(fits)
    for _ in range(MAX_STEPS):
        tried = {f: weights[f] if steps[f] is None else weights[f] + steps[f] for f in moving}
        total = sums(tried)
        for f in sorted(moving):
            i, c = f
            width, at, w = widths[i], starts[i * len(penalties) + c], tried[f]
            free = np.r_[0.0, np.ones(width - 1)]
            value = penalties[c] * total[at] + (free * w ** 2).sum() / 2
            if value > best[f] + 1e-12 * abs(best[f]):
                steps[f] = steps[f] / 2
                continue
            slope = penalties[c] * total[at + 1:at + 1 + width] + free * w
            curve = penalties[c] * total[at + 1 + width:at + 1 + width + width ** 2].reshape(width, width) + np.diag(free)
            weights[f], best[f], steps[f] = w, value, -np.linalg.lstsq(curve, slope, rcond=None)[0]
            if np.abs(steps[f]).max() <= 1e-9 * (1 + np.abs(w).max()):
                moving.discard(f)
        if not moving:
            return [[ml.LinearModel(float(weights[i, c][0]), weights[i, c][1:]) for c in range(len(penalties))] for i in range(len(features))]
    raise ArithmeticError(f"{len(moving)} logistic fits did not settle in {MAX_STEPS} steps")
