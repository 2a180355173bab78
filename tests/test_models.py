"""Likelihood fits against independent NumPy Newton and least squares."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.operators import glm, ml


@pytest.fixture()
def data():
    rng = np.random.default_rng(1)
    n = 400
    x1, x2 = rng.normal(size=n), rng.normal(size=n)
    return rng, n, x1, x2


def test_ols_matches_lstsq(spark, data):
    rng, n, x1, x2 = data
    y = 1 + 2 * x1 - x2 + rng.normal(size=n)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)], "x1 DOUBLE, x2 DOUBLE, y DOUBLE")
    fit = glm.fit_ols(df, [F.lit(1.0), F.col("x1"), F.col("x2")], F.col("y"), ["const", "x1", "x2"])
    X = np.column_stack([np.ones(n), x1, x2])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    res = y - X @ beta
    se = np.sqrt(np.diag(res @ res / (n - 3) * np.linalg.inv(X.T @ X)))
    assert np.allclose(fit.beta, beta, rtol=1e-10)
    assert np.allclose(fit.std_error, se, rtol=1e-8)


def _newton(X, y, family):
    b = np.zeros(X.shape[1])
    for _ in range(100):
        eta = X @ b
        mu = 1 / (1 + np.exp(-eta)) if family == "logit" else np.exp(eta)
        w = mu * (1 - mu) if family == "logit" else mu
        H = (X * w[:, None]).T @ X
        b = b + np.linalg.solve(H, X.T @ (y - mu))
    return b, np.sqrt(np.diag(np.linalg.inv(H)))


@pytest.mark.parametrize("family", ["logit", "poisson"])
def test_glm_matches_newton(spark, data, family):
    rng, n, x1, x2 = data
    eta = 0.3 + 0.8 * x1 - 0.5 * x2
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float) if family == "logit" else rng.poisson(np.exp(eta)).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)], "x1 DOUBLE, x2 DOUBLE, y DOUBLE")
    xs = [F.lit(1.0), F.col("x1"), F.col("x2")]
    fit = (glm.fit_logistic if family == "logit" else glm.fit_poisson)(df, xs, F.col("y"), ["const", "x1", "x2"])
    X = np.column_stack([np.ones(n), x1, x2])
    b, se = _newton(X, y, family)
    assert np.allclose(fit.beta, b, rtol=1e-8)
    assert np.allclose(fit.std_error, se, rtol=1e-6)


def test_multinomial_and_ordinal_probabilities(spark, data):
    rng, n, x1, x2 = data
    lab = np.where(x1 + rng.normal(size=n) > 0.5, 2, np.where(x1 + rng.normal(size=n) > -0.5, 1, 0))
    df = spark.createDataFrame([(float(a), float(b), int(c)) for a, b, c in zip(x1, x2, lab)], "x1 DOUBLE, x2 DOUBLE, y INT")
    mn = glm.fit_multinomial(df, [F.lit(1.0), F.col("x1"), F.col("x2")], F.col("y"), ["const", "x1", "x2"], 3)
    assert mn.converged and mn.beta[1] > 0
    od = glm.fit_ordinal(df, [F.col("x1"), F.col("x2")], F.col("y"), ["x1", "x2"], 3)
    assert od.converged and od.beta[0] > 0
    cuts = od.extra["cutpoints"]
    assert cuts[0] < cuts[1]


def test_negative_binomial_detects_overdispersion(spark, data):
    rng, n, x1, _ = data
    mu = np.exp(0.5 + 0.4 * x1)
    y = rng.negative_binomial(2.0, 2.0 / (2.0 + mu))  # variance mu + mu^2 / 2
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x1, y)], "x1 DOUBLE, y DOUBLE")
    fit = glm.fit_negative_binomial(df, [F.lit(1.0), F.col("x1")], F.col("y"), ["const", "x1"])
    assert fit.converged
    assert 0.2 < fit.extra["alpha"] < 1.0
    assert abs(fit.beta[1] - 0.4) < 0.2


def test_lasso_and_ridge_from_gram(spark, data):
    rng, n, x1, x2 = data
    y = 3 * x1 + rng.normal(size=n)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)], "x1 DOUBLE, x2 DOUBLE, y DOUBLE")
    xs = [F.col("x1"), F.col("x2")]
    ridge = ml.fit_linear(df, xs, F.col("y"), "ridge", 1.0)
    X = np.column_stack([x1 - x1.mean(), x2 - x2.mean()])
    w = np.linalg.solve(X.T @ X + np.eye(2), X.T @ (y - y.mean()))
    assert np.allclose(ridge.coef, w, rtol=1e-10)
    lasso = ml.fit_linear(df, xs, F.col("y"), "lasso", 100.0)
    assert np.allclose(lasso.coef, 0.0)
