"""Candidates of the randomised search."""

import pytest
from pyspark.ml.linalg import Vectors

from statloom.plans import learning


def test_trees_without_a_limit_grow_deep(spark):
    free = {"max_depth": None, "min_samples_split": 2, "n_estimators": 3}
    assert learning._mllib_regressor("decision_tree", free).getMaxDepth() == 30
    assert learning._mllib_regressor("random_forest", free).getMaxDepth() == 16


def test_part_of_a_forest_is_scored(spark):
    rows = [(Vectors.dense(i % 7, i % 5), float(i % 7 * (i % 5))) for i in range(60)]
    table = spark.createDataFrame(rows, ["features", "y"])
    forest = learning._mllib_regressor("random_forest", {"max_depth": 4, "n_estimators": 4}).setLabelCol("y").fit(table)
    trees = forest.trees
    want = [(sum((y - sum(t.predict(x) for t in trees[:n]) / n) ** 2 for x, y in rows) / 60) ** 0.5 for n in (2, 4)]
    assert learning._forest_errors(forest, table, [2, 4]) == pytest.approx(want)


def test_one_search_serves_all_neighbour_candidates(spark):
    known = [(f"r{i:02d}", float(i % 10), float(i * i % 13)) for i in range(30)]
    asked = [("q0", 3.0, 5.0), ("q1", 4.4, 1.0), ("q2", 20.0, 2.0)]
    frames = [spark.createDataFrame(rows, "record_id string, f0 double, y double") for rows in (known, asked)]
    candidates = [{"n_neighbors": k, "weights": w} for k in (1, 5) for w in ("uniform", "distance")]
    want = []
    for c in candidates:
        squares = 0.0
        for _, x, y in asked:
            near = sorted((abs(a - x), i, b) for i, a, b in known)[:c["n_neighbors"]]
            if c["weights"] == "distance" and near[0][0] == 0:
                near = [n for n in near if n[0] == 0]
            weights = [1 / n[0] if c["weights"] == "distance" and n[0] else 1.0 for n in near]
            squares += (y - sum(w * n[2] for w, n in zip(weights, near)) / sum(weights)) ** 2
        want.append((squares / 3) ** 0.5)
    assert learning._knn_errors(*frames, ["f0"], candidates) == pytest.approx(want)
