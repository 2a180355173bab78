"""Bootstrap counts, medians and sums against the rows written out."""

import numpy as np
from pyspark.sql import functions as F

from statloom.operators import bootstrap


def test_replicates_equal_samples_written_out(spark, monkeypatch):
    n, rng = 25_000, np.random.default_rng(1)
    x, y = np.where(rng.random(n) < 0.1, np.nan, rng.normal(size=n).round(3)), rng.normal(size=n)
    table = spark.createDataFrame([(i, None if np.isnan(a) else float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "id long, x double, y double")
    draws = bootstrap.Draws(n, 8, 42)
    counts = draws.counts(np.arange(n)).astype(int)
    assert (counts.sum(0) == n).all() and 0.62 < (counts > 0).mean() < 0.645  # 1 - 1/e of the rows are drawn
    want = [np.nanmedian(np.repeat(x, c)) for c in counts.T]
    for parts in (1, 7):
        rows = bootstrap.placed(table.repartition(parts), ["id"])
        assert np.allclose(bootstrap.sample_medians(rows, F.col("x"), draws), want, atol=1e-12)
        grams = bootstrap.sample_grams(rows, [F.lit(1.0), F.col("y")], draws)
        assert np.allclose(grams[:, 1, 1], counts.T @ y ** 2) and np.allclose(grams[:, 0, 1], counts.T @ y)


def test_no_row_is_copied(spark, sf0001, monkeypatch):
    from statloom.plans import learning
    monkeypatch.setattr(learning, "resample", None)
    found = learning.bootstrap_intervals(spark, sf0001).toPandas()
    assert found.record_id.is_unique and (found.low <= found.mean_prediction).all() and (found.mean_prediction <= found.high).all()
