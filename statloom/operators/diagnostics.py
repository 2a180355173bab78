"""Multicollinearity diagnostics from one Gram aggregate.

The predictors are median-filled (numeric) or mode-filled (categorical),
encoded with drop-first indicators, and constant columns are removed.
VIF uses the raw (uncentred, no-intercept) Gram matrix G:
VIF_j = G_jj (G^-1)_jj, infinite when G is singular. The condition number
is sqrt(largest / smallest eigenvalue) of the correlation matrix.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import as_double
from statloom.functions.frames import local_frame
from statloom.functions.quantiles import medians
from statloom.operators.clean import mode_value
from statloom.operators.design import build_design, gram


def _filled_design(df: DataFrame, numeric: list[str], categorical: list[str]):
    fill = dict(medians(df, numeric))
    for n in categorical:
        fill[n] = mode_value(df, n)
    design = build_design(df, numeric, categorical, intercept=False, drop_first=True, fill=fill)
    xs = design.exprs(df)
    r = df.agg(*[F.min(x).alias(f"lo{i}") for i, x in enumerate(xs)],
               *[F.max(x).alias(f"hi{i}") for i, x in enumerate(xs)]).collect()[0]
    keep = [i for i in range(len(xs)) if r[f"lo{i}"] is not None and r[f"lo{i}"] != r[f"hi{i}"]]
    return [design.terms[i] for i in keep], [xs[i] for i in keep]


def vif(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    terms, xs = _filled_design(df, numeric, categorical)
    if len(terms) < 2:
        raise ValueError("variance inflation needs at least two columns")
    G, _, _, _ = gram(df, xs)
    rows = []
    try:
        inv = np.linalg.inv(G)
        singular = np.linalg.matrix_rank(G) < len(terms)
    except np.linalg.LinAlgError:
        inv, singular = None, True
    for j, t in enumerate(terms):
        v = math.inf if singular else float(G[j, j] * inv[j, j])
        level = "strong" if v > 10 else "warning" if v > 5 else "none"
        rows.append((t, v, level))
    return local_frame(df.sparkSession, rows, "term STRING, vif DOUBLE, level STRING")


def _correlations(df: DataFrame, xs: list) -> np.ndarray:
    """The Pearson correlation matrix of non-constant columns, from one aggregate."""
    k = len(xs)
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
    R = np.eye(k)
    if pairs:
        r = df.agg(*[F.corr(xs[i], xs[j]) for i, j in pairs]).collect()[0]
        for (i, j), v in zip(pairs, r):
            R[i, j] = R[j, i] = v
    return R


def predictor_correlations(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Every pair of encoded predictors with its correlation, strongest first:
    the pairs behind a high variance inflation. Fewer than two columns that
    vary give no rows."""
    terms, xs = _filled_design(df, numeric, categorical)
    R = _correlations(df, xs)
    pairs = [(a, terms[j], float(R[i, j]), abs(float(R[i, j]))) for i, a in enumerate(terms)
             for j in range(i + 1, len(terms))]
    pairs.sort(key=lambda p: (-p[3], p[0], p[1]))
    return local_frame(df.sparkSession, [(*p, rank) for rank, p in enumerate(pairs, start=1)],
                       "feature_1 STRING, feature_2 STRING, correlation DOUBLE, abs_correlation DOUBLE, rank INT")


def condition_number(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    terms, xs = _filled_design(df, numeric, categorical)
    ev = np.linalg.eigvalsh(_correlations(df, xs))
    lo, hi = float(ev.min()), float(ev.max())
    cn = math.inf if lo <= 1e-15 * max(1.0, hi) else math.sqrt(hi / lo)
    return local_frame(df.sparkSession, [(len(xs), cn, cn > 30)], "columns_used INT, condition_number DOUBLE, "
                                                               "warning BOOLEAN")
