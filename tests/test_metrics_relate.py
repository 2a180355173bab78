"""Metrics, curves and association statistics against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.operators import metrics, relate


def test_regression_metrics_known_values(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "y DOUBLE, p DOUBLE")
    r = metrics.regression_metrics(df, F.col("y"), F.col("p")).collect()[0]
    assert r["rmse"] == pytest.approx(math.sqrt(4 / 3))
    assert r["mae"] == pytest.approx(2 / 3)
    assert r["r2"] == pytest.approx(-1.0)


def _brute_auc(y, s):
    pos, neg = s[y == 1], s[y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_and_average_precision(spark):
    rng = np.random.default_rng(11)
    s = np.round(rng.random(300), 2)  # ties on purpose
    y = (rng.random(300) < s).astype(int)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "y INT, s DOUBLE")
    auc = metrics.roc_auc(df, F.col("y"), F.col("s"))
    assert auc == pytest.approx(_brute_auc(y, s), rel=1e-12)
    pr = metrics.pr_curve(df, F.col("y"), F.col("s")).collect()
    ap = pr[0]["average_precision"]
    # step-wise average precision by brute force over distinct thresholds
    total, prev_r = 0.0, 0.0
    for t in sorted(set(s), reverse=True):
        pred = s >= t
        tp = int((pred & (y == 1)).sum())
        r = tp / y.sum()
        total += (r - prev_r) * tp / pred.sum()
        prev_r = r
    assert ap == pytest.approx(total, rel=1e-12)


def test_best_f1_threshold_lowest_wins_ties(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.8), (0, 0.3), (0, 0.1)], "y INT, s DOUBLE")
    t, f1 = metrics.best_f1_threshold(df, F.col("y"), F.col("s"))
    assert f1 == pytest.approx(1.0)
    assert t == pytest.approx(0.8)


def test_spearman_with_ties(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 5, 200).astype(float)
    y = x + rng.integers(0, 3, 200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "a DOUBLE, b DOUBLE")
    rho = {(r["column_a"], r["column_b"]): r["rho"] for r in relate.spearman_matrix(df, ["a", "b"]).collect()}

    def avg_rank(v):
        order = np.argsort(v, kind="stable")
        ranks = np.empty(len(v))
        ranks[order] = np.arange(1, len(v) + 1)
        for val in np.unique(v):
            ranks[v == val] = ranks[v == val].mean()
        return ranks
    expected = np.corrcoef(avg_rank(x), avg_rank(y))[0, 1]
    assert rho[("a", "b")] == pytest.approx(expected, rel=1e-10)
    assert rho[("a", "a")] == 1.0


def test_chi_square_two_by_two_uses_yates(spark):
    rows = [("a", "x")] * 10 + [("a", "y")] * 20 + [("b", "x")] * 30 + [("b", "y")] * 15
    df = spark.createDataFrame(rows, "r STRING, c STRING")
    stat, dof, p = relate.chi_square_test(df, "r", "c")
    obs = np.array([[10, 20], [30, 15]], dtype=float)
    e = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    expected = (((np.abs(obs - e) - 0.5) ** 2) / e).sum()
    assert dof == 1 and stat == pytest.approx(expected)
    assert p == pytest.approx(math.erfc(math.sqrt(expected / 2)), rel=1e-9)


def test_pearson_constant_and_short_pairs(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, 1.0), (3.0, 5.0, float("nan"))],
                               "a DOUBLE, b DOUBLE, c DOUBLE")
    m = {(r["column_a"], r["column_b"]): (r["n"], r["r"]) for r in relate.pearson_matrix(df, ["a", "b", "c"]).collect()}
    assert m[("a", "b")] == (3, None)  # constant side
    assert m[("a", "c")] == (1, None)  # NaN counts as missing


@pytest.mark.parametrize("shape", ["ties", "coarse x", "coarse y", "fine", "one value"])
def test_kendall_tau_b_brute_force(spark, shape):
    rng = np.random.default_rng(8)
    coarse, fine = rng.integers(0, 3, 150).astype(float), rng.normal(size=150).round(2)
    x, y = {"ties": (coarse, coarse + rng.integers(0, 4, 150)), "coarse x": (coarse, fine + coarse),
            "coarse y": (fine - coarse, coarse), "fine": (fine, fine ** 2 + rng.normal(size=150)),
            "one value": (np.where(fine > 1, fine, 0.0), fine)}[shape]
    df = spark.createDataFrame([*((float(a), float(b)) for a, b in zip(x, y)), (None, 1.0), (2.0, float("nan"))],
                               "a DOUBLE, b DOUBLE")
    n, tau = relate.kendall_tau_b(df, "a", "b")
    s = sum(np.sign(x[i] - x[j]) * np.sign(y[i] - y[j]) for i in range(150) for j in range(i + 1, 150))
    P = 150 * 149 / 2
    tx = sum(c * (c - 1) / 2 for c in np.unique(x, return_counts=True)[1])
    ty = sum(c * (c - 1) / 2 for c in np.unique(y, return_counts=True)[1])
    assert n == 150
    assert tau == pytest.approx(s / np.sqrt((P - tx) * (P - ty)), rel=1e-12)


def test_kendall_tau_b_without_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0, None), (1.0, 3.0, 4.0)], "a DOUBLE, b DOUBLE, c DOUBLE")
    assert relate.kendall_tau_b(df, "a", "b") == (2, None)  # a constant side
    assert relate.kendall_tau_b(df, "b", "c") == (1, None)
    assert relate.kendall_tau_b(df.limit(0), "a", "b") == (0, None)


def test_chi_square_of_many_levels(spark):
    rng = np.random.default_rng(8)
    pairs = [(int(a), int(b)) for a, b in zip(rng.integers(0, 40, 900), rng.integers(0, 30, 900))]
    df = spark.createDataFrame(pairs + [(None, 1)], "r int, c int").repartition(4)
    table = np.zeros((40, 30))
    for a, b in pairs:
        table[a, b] += 1
    assert (table == 0).any() and table.sum(0).all() and table.sum(1).all()
    expected = table.sum(1, keepdims=True) * table.sum(0) / 900
    stat, dof, _ = relate.chi_square_test(df, "r", "c")
    assert dof == 39 * 29 and stat == pytest.approx(((table - expected) ** 2 / expected).sum())
    cells = {(r["r"], r["c"]): r["count"] for r in relate.crosstab(df, "r", "c").collect()}
    assert cells == {(i, j): table[i, j] for i in range(40) for j in range(30)}


def test_negative_binomial_deviance_is_twice_the_lost_likelihood(spark):
    alpha, rows = 0.7, [(0.0, 0.5), (1.0, 2.0), (4.0, 1.5), (2.0, 2.0)]
    got = metrics.negative_binomial_fit(spark.createDataFrame(rows, "y double, m double"), F.col("y"), F.col("m"), alpha)

    def loglik(y, m):  # without the terms that only depend on y
        return (y * math.log(alpha * m) if y else 0.0) - (y + 1 / alpha) * math.log(1 + alpha * m)

    assert got["deviance"] == pytest.approx(2 * sum(loglik(y, y) - loglik(y, m) for y, m in rows))
    assert got["pearson_chi2"] == pytest.approx(sum((y - m) ** 2 / (m + alpha * m * m) for y, m in rows))
