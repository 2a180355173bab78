"""Exact quantiles and global ordering against NumPy and Python sorting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import statloom.functions.quantiles as Q
from statloom.functions.ordering import with_position, with_running_sums
from statloom.operators.distributions import rolling_mean


@pytest.fixture()
def values(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in ("a", "b", "c"):
        n = {"a": 500, "b": 37, "c": 1}[g]
        x = np.round(rng.exponential(3.0, n), 1)  # heavy ties
        rows += [(g, float(v)) for v in x]
    rows += [("a", None), ("b", float("nan")), ("d", None)]
    return spark.createDataFrame(rows, "g STRING, x DOUBLE")


@pytest.mark.parametrize("limit", [0, 10**9])
def test_grouped_quantiles_match_numpy(spark, values, limit, monkeypatch):
    monkeypatch.setattr(Q, "DIRECT_LIMIT", limit)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {(r["g"], r["p_index"]): r["value"] for r in Q.grouped_quantiles(values, ["g"], ["x"], probs).collect()}
    pdf = values.toPandas()
    for g, sub in pdf.groupby("g"):
        x = sub["x"].dropna().to_numpy()
        for i, p in enumerate(probs):
            if len(x) == 0:
                assert got[(g, i)] is None
            else:
                assert got[(g, i)] == pytest.approx(np.percentile(x, p * 100), rel=1e-12, abs=1e-12)


def test_position_matches_sort_across_buckets(spark):
    rng = np.random.default_rng(3)
    rows = [(int(v), f"id{i:05d}") for i, v in enumerate(rng.integers(0, 50, 3000))]
    df = spark.createDataFrame(rows, "k INT, id STRING")
    got = {r["id"]: r["position"] for r in with_position(df, ["k", "id"], ranges=15).collect()}
    expected = {rid: i for i, (_, rid) in enumerate(sorted(rows))}
    assert got == expected


def test_running_sums(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(100)], "k INT, w INT")
    out = {r["k"]: r["before"] for r in with_running_sums(df, ["k"], {"before": F.col("w")}, ranges=15)
           .collect()}
    run = 0
    for k in range(100):
        assert out[k] == run
        run += k % 3


def test_rolling_mean_across_blocks(spark):
    rng = np.random.default_rng(5)
    vals = rng.normal(size=400)
    rows = [(f"r{i:04d}", int(i // 3), float(v)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "id STRING, t INT, v DOUBLE")
    out = {r["id"]: r["rolling_mean"] for r in
           rolling_mean(df, "v", ["t", "id"], ["id"], 7, block_rows=50).collect()}
    for i in range(400):
        assert out[f"r{i:04d}"] == pytest.approx(np.mean(vals[max(0, i - 6): i + 1]), rel=1e-12)
