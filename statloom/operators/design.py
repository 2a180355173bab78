"""Design matrices as column expressions, and distributed Gram sums.

A design is a list of named DOUBLE expressions over the input columns:
an optional intercept ``const``, numeric columns, then indicator columns
``{column}_{level}`` for the levels learned on the training rows (the first
sorted level dropped for inference designs, all levels kept for ML
designs). Scoring rows are encoded with the training levels, so a batch
that lacks a level still gets the right columns.

``gram`` computes X'WX, X'Wy, y'Wy and the weight total in one aggregate:
only p(p + 1)/2 + p + 2 numbers per partition leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import as_double, c

LEVEL_LIMIT = 10_000


@dataclass
class Design:
    terms: list[str]
    numeric: list[str]
    categorical: list[str]
    levels: dict[str, list[str]] = field(default_factory=dict)
    intercept: bool = True
    drop_first: bool = True
    fill: dict[str, object] = field(default_factory=dict)

    def exprs(self, df: DataFrame) -> list[Column]:
        out = []
        if self.intercept:
            out.append(F.lit(1.0))
        for n in self.numeric:
            v = as_double(df, n)
            if n in self.fill and self.fill[n] is not None:
                v = F.coalesce(v, F.lit(float(self.fill[n])))
            out.append(v)
        for n in self.categorical:
            v = c(n).cast("string")
            if n in self.fill and self.fill[n] is not None:
                v = F.coalesce(v, F.lit(str(self.fill[n])))
            for lv in self.kept_levels(n):
                out.append(F.when(v.isNull(), F.lit(None).cast("double"))
                           .otherwise((v == F.lit(lv)).cast("double")))
        return out

    def kept_levels(self, n: str) -> list[str]:
        lv = self.levels[n]
        return lv[1:] if self.drop_first else lv

    def with_columns(self, df: DataFrame, prefix: str = "__x") -> tuple[DataFrame, list[str]]:
        names = [f"{prefix}{i}" for i in range(len(self.terms))]
        return df.select("*", *[e.alias(n) for e, n in zip(self.exprs(df), names)]), names


def learn_levels(train: DataFrame, categorical: list[str], fill: dict | None = None) -> dict[str, list[str]]:
    """Sorted distinct non-missing values of each categorical column on train."""
    fill = fill or {}
    levels = {}
    for n in categorical:
        v = c(n).cast("string")
        if fill.get(n) is not None:
            v = F.coalesce(v, F.lit(str(fill[n])))
        vals = [r[0] for r in train.select(v.alias("v")).where(F.col("v").isNotNull()).distinct()
                .limit(LEVEL_LIMIT + 1).collect()]
        if len(vals) > LEVEL_LIMIT:
            raise ValueError(f"{n} has more than {LEVEL_LIMIT} levels")
        levels[n] = sorted(vals)
    return levels


def build_design(train: DataFrame, numeric: list[str], categorical: list[str], intercept: bool = True,
                 drop_first: bool = True, fill: dict | None = None) -> Design:
    levels = learn_levels(train, categorical, fill)
    d = Design([], list(numeric), list(categorical), levels, intercept, drop_first, dict(fill or {}))
    terms = (["const"] if intercept else []) + list(numeric)
    for n in categorical:
        terms += [f"{n}_{lv}" for lv in d.kept_levels(n)]
    d.terms = terms
    return d


def gram(df: DataFrame, xcols: list[Column], y: Column | None = None,
         weight: Column | None = None) -> tuple[np.ndarray, np.ndarray, float, float]:
    """X'WX, X'Wy, y'Wy and sum(W) from one aggregate."""
    w = weight if weight is not None else F.lit(1.0)
    p = len(xcols)
    aggs = [F.sum(w).alias("sw")]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(w * xcols[i] * xcols[j]).alias(f"g{i}_{j}"))
        if y is not None:
            aggs.append(F.sum(w * xcols[i] * y).alias(f"b{i}"))
    if y is not None:
        aggs.append(F.sum(w * y * y).alias("yy"))
    r = df.agg(*aggs).collect()[0]
    G = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            G[i, j] = G[j, i] = r[f"g{i}_{j}"] or 0.0
    b = np.array([r[f"b{i}"] or 0.0 for i in range(p)]) if y is not None else np.zeros(p)
    yy = float(r["yy"] or 0.0) if y is not None else 0.0
    return G, b, yy, float(r["sw"] or 0.0)


def solve_min_norm(G: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Minimum-norm solution of G beta = b and the pseudo-inverse of G, with
    the columns equilibrated first for conditioning. Returns (beta, G+, rank)."""
    d = np.sqrt(np.clip(np.diag(G), 0, None))
    d[d == 0] = 1.0
    Gs = G / np.outer(d, d)
    Ginv_s = np.linalg.pinv(Gs, rcond=1e-12, hermitian=True)
    Ginv = Ginv_s / np.outer(d, d)
    beta = Ginv @ b
    rank = int(np.linalg.matrix_rank(Gs, tol=1e-10 * max(1.0, np.abs(Gs).max())))
    return beta, Ginv, rank


def linear_predictor(xcols: list[Column], beta) -> Column:
    out = F.lit(0.0)
    for x, b in zip(xcols, beta):
        if b != 0:
            out = out + x * F.lit(float(b))
    return out


def quadratic_form(xcols: list[Column], M: np.ndarray) -> Column:
    """x' M x for a small symmetric literal matrix M."""
    p = len(xcols)
    total = F.lit(0.0)
    for i in range(p):
        if M[i, i] != 0:
            total = total + F.lit(float(M[i, i])) * xcols[i] * xcols[i]
        for j in range(i + 1, p):
            if M[i, j] != 0:
                total = total + F.lit(float(2 * M[i, j])) * xcols[i] * xcols[j]
    return total
