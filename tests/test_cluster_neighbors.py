"""Clustering, density and neighbour operators against brute force on made-up points."""

import numpy as np
import pytest

from statloom.operators import isolation


@pytest.fixture()
def points(spark):
    rng = np.random.default_rng(12)
    blobs = [rng.normal(c, 0.15, size=(60, 3)) for c in ((0, 0, 0), (2, 2, 0), (0, 3, 3))]
    Z = np.round(np.vstack(blobs + [rng.uniform(-2, 5, size=(15, 3))]), 2)
    Z = np.vstack([Z, Z[:5]])  # repeated points
    ids = [f"p{i:04d}" for i in range(len(Z))]
    labels = ["a" if i % 3 == 0 else "b" if i % 3 == 1 else "c" for i in range(len(Z))]
    df = spark.createDataFrame([(i, lab, *map(float, z)) for i, lab, z in zip(ids, labels, Z)],
                               "id STRING, lab STRING, z0 DOUBLE, z1 DOUBLE, z2 DOUBLE")
    return df, Z, np.array(ids), np.array(labels)


def test_isolation_forest_is_seeded(points):
    df, Z, ids, _ = points
    f1 = isolation.grow_forest(df, "id", ["z0", "z1", "z2"], trees=20, sample=64, seed=3)
    f2 = isolation.grow_forest(df.repartition(5), "id", ["z0", "z1", "z2"], trees=20, sample=64, seed=3)
    assert f1.sort_values(["tree", "node"]).reset_index(drop=True).equals(
        f2.sort_values(["tree", "node"]).reset_index(drop=True))
    s = {r["id"]: r["score"] for r in isolation.score(df, "id", ["z0", "z1", "z2"], f1).collect()}
    outliers = [ids[i] for i in range(180, 195)]
    assert np.mean([s[i] for i in outliers]) > np.mean([s[i] for i in ids[:180]])
