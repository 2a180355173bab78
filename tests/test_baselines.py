"""Baselines that are kept, validated, tuned and compared, against NumPy and their own records."""

import dataclasses
import hashlib
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.operators import metrics, penalised
from statloom.operators.runs import table_digest


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """A folder for what jobs keep."""
    folder = tmp_path_factory.mktemp("kept")
    spark.conf.set("spark.statloom.output.dir", f"file:{folder}")
    yield folder
    spark.conf.unset("spark.statloom.output.dir")


def raw_rows(spark, n=60):
    rng = np.random.default_rng(3)
    rows = [(i, None if i % 9 == 0 else float(rng.normal()), None if i % 11 == 0 else "abc"[i % 3], i % 3) for i in range(n)]
    return spark.createDataFrame(rows, "id long, x double, level string, kind int")


def test_penalised_fits_match_separate_ones(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(300, 2)) * [1, 3]
    y = (X @ [1.0, -0.3] + rng.logistic(size=300) > 0.4).astype(float)
    rows = spark.createDataFrame([(*map(float, x), float(t), i % 3) for i, (x, t) in enumerate(zip(X, y))], "a double, b double, y double, fold int").repartition(4)
    members = [F.col("fold") != f for f in range(3)]
    got = penalised.logistic_grid(rows, [[F.col("a"), F.col("b")]] * 3, members, F.col("y"), [0.1, 1.0, 10.0])
    for f in range(3):
        own = np.arange(300) % 3 != f
        D = np.c_[np.ones(own.sum()), X[own]]
        for model, penalty in zip(got[f], [0.1, 1.0, 10.0]):
            w = np.r_[model.intercept, model.coef]
            slope = penalty * D.T @ (1 / (1 + np.exp(-D @ w)) - y[own]) + np.r_[0, w[1:]]
            assert np.abs(slope).max() < 1e-6  # the fit is convex, so this is its only minimum
    path = penalised.lasso_path(rows, [F.col("a"), F.col("b")], F.col("y"), [0.001, 0.1])
    for model, penalty in zip(path, [0.001, 0.1]):
        slope = (X - X.mean(0)).T @ (y - model.intercept - X @ model.coef) / 300
        assert all(abs(s - penalty * np.sign(w)) < 1e-9 if w else abs(s) <= penalty + 1e-9 for s, w in zip(slope, model.coef))


def test_grouped_binary_scores(spark):
    rng = np.random.default_rng(6)
    data = [(g, int(rng.random() < 0.4), round(float(rng.random()), 1)) for g in ("a", "b") for _ in range(80)] + [("one class", 1, 0.7)]
    got = metrics.grouped_binary(spark.createDataFrame(data, "g string, y int, p double").repartition(4), ["g"])
    for g in ("a", "b"):
        pos, neg = ([p for h, y, p in data if h == g and y == k] for k in (1, 0))
        want = np.mean([(a > b) + (a == b) / 2 for a in pos for b in neg])
        assert got[g,]["roc_auc"] == pytest.approx(want) and got[g,]["recall"] == pytest.approx(np.mean([p >= 0.5 for p in pos]))
    assert got["one class",]["roc_auc"] is None


def test_a_table_is_known_by_its_content(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "x int, `group` string")
    assert table_digest(rows) == table_digest(rows.repartition(3)) != table_digest(rows.distinct())


def test_a_weight_counts_as_that_many_rows(spark):
    rows = spark.createDataFrame([(float(i % 7), float(i * 5 % 11 > 4), i % 3 + 1) for i in range(40)], "x double, y double, n int")
    copies = rows.select("*", F.explode(F.sequence(F.lit(1), "n")))
    fits = [penalised.logistic_grid(df, [[F.col("x")]], [F.lit(True)], F.col("y"), [1.0], weight)[0][0] for df, weight in ((rows, F.col("n")), (copies, None))]
    assert fits[0].intercept == pytest.approx(fits[1].intercept) and fits[0].coef == pytest.approx(fits[1].coef)
    scored = [df.select(F.lit("a").alias("g"), "y", (F.col("x") / 6).alias("p"), "n") for df in (rows, copies)]
    assert metrics.grouped_binary(scored[0], ["g"], weight="n") == metrics.grouped_binary(scored[1], ["g"])
