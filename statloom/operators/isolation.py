"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Each tree's sample is the rows with the smallest seeded hashes for that
tree, so samples are reproducible and independent of partitioning; a cheap
hash filter keeps only about eight times the needed rows per tree before
the exact top-``sample`` pick. Trees (at most 2 * sample - 1 nodes each) are
grown one per task with ``applyInPandas``, collected as a small node table
and shipped to the scoring tasks, where NumPy walks every tree for a batch
of rows at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.session import materialize

EULER = 0.5772156649015329


def average_path(n: float) -> float:
    """Average unsuccessful-search path length in a binary search tree of n keys."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def _uniform(seed: str, key) -> "F.Column":
    h = F.conv(F.substring(F.md5(F.concat(F.lit(seed), key.cast("string"))), 1, 13), 16, 10).cast("double")
    return (h + 0.5) / float(16 ** 13)


def grow_forest(points: DataFrame, id_col: str, features: list[str], trees: int = 100, sample: int = 256,
                seed: int = 42) -> pd.DataFrame:
    n = points.count()
    keep = min(1.0, 8.0 * sample / max(n, 1))
    draws = points.select(id_col, *features, F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    draws = draws.withColumn("u", _uniform(f"{seed}:iforest:", F.concat_ws(":", F.col("tree").cast("string"),
                                                                            F.col(id_col).cast("string"))))
    draws = draws.where(F.col("u") < F.lit(keep)) if keep < 1.0 else draws
    w = Window.partitionBy("tree").orderBy("u", id_col)
    picked = draws.withColumn("r", F.row_number().over(w)).where(F.col("r") <= sample)
    limit = int(math.ceil(math.log2(max(2, min(sample, n)))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, t])
        X = pdf[features].to_numpy(float)
        rows = []

        def build(idx, depth):
            node = len(rows)
            rows.append(None)
            sub = X[idx]
            if depth >= limit or len(idx) <= 1:
                rows[node] = (t, node, -1, 0.0, -1, -1, len(idx))
                return node
            spans = sub.max(axis=0) - sub.min(axis=0)
            usable = np.flatnonzero(spans > 0)
            if len(usable) == 0:
                rows[node] = (t, node, -1, 0.0, -1, -1, len(idx))
                return node
            f = int(rng.choice(usable))
            lo, hi = sub[:, f].min(), sub[:, f].max()
            thr = float(rng.uniform(lo, hi))
            left = idx[sub[:, f] < thr]
            right = idx[sub[:, f] >= thr]
            lid = build(left, depth + 1)
            rid = build(right, depth + 1)
            rows[node] = (t, node, f, thr, lid, rid, len(idx))
            return node

        build(np.arange(len(X)), 0)
        return pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "left", "right", "size"])

    schema = "tree LONG, node LONG, feature LONG, threshold DOUBLE, left LONG, right LONG, size LONG"
    forest = picked.groupBy("tree").applyInPandas(grow, schema).toPandas()
    forest.attrs["sample"] = min(sample, n)
    return forest


def score(points: DataFrame, id_col: str, features: list[str], forest: pd.DataFrame) -> DataFrame:
    """Anomaly score 2^(-E[h(x)] / c(sample)) of every row (higher is more anomalous)."""
    trees = {}
    for t, g in forest.groupby("tree"):
        g = g.sort_values("node")
        trees[int(t)] = (g["feature"].to_numpy(), g["threshold"].to_numpy(), g["left"].to_numpy(),
                         g["right"].to_numpy(), np.array([average_path(s) for s in g["size"].to_numpy()]))
    norm = average_path(forest.attrs.get("sample", 256))

    def run(batches):
        for pdf in batches:
            X = pdf[features].to_numpy(float)
            total = np.zeros(len(X))
            for feat, thr, left, right, leaf_c in trees.values():
                node = np.zeros(len(X), dtype=np.int64)
                depth = np.zeros(len(X))
                active = feat[node] >= 0
                while active.any():
                    f = feat[node[active]]
                    go_left = X[np.flatnonzero(active), f] < thr[node[active]]
                    nxt = np.where(go_left, left[node[active]], right[node[active]])
                    node[active] = nxt
                    depth[active] += 1
                    active = feat[node] >= 0
                total += depth + leaf_c[node]
            s = np.power(2.0, -(total / len(trees)) / norm)
            yield pd.DataFrame({id_col: pdf[id_col].to_numpy(), "score": s})

    return points.select(id_col, *features).mapInPandas(run, f"{id_col} STRING, score DOUBLE")
