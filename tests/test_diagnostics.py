"""Diagnostics and scoring against NumPy and their own laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.operators import diagnostics
from statloom.operators.profile import column_profile
from statloom.plans import inference, scoring


def test_predictor_correlations(spark):
    rows = [(1.0, 2.0, "x"), (2.0, None, "y"), (3.0, 5.0, "x"), (4.0, 9.0, None), (4.0, 9.0, "y"), (None, 1.0, "x")]
    df = spark.createDataFrame(rows, "a double, b double, g string").withColumn("same", F.lit(1.0))
    got = {(r[0], r[1]): r[2] for r in diagnostics.predictor_correlations(df, ["a", "b", "same"], ["g"]).collect()}
    a, b, y = [1, 2, 3, 4, 4, 3], [2, 5, 5, 9, 9, 1], [0, 1, 0, 0, 1, 0]
    want = {("a", "b"): np.corrcoef(a, b)[0, 1], ("a", "g_y"): np.corrcoef(a, y)[0, 1], ("b", "g_y"): np.corrcoef(b, y)[0, 1]}
    assert got == pytest.approx(want)
    assert diagnostics.predictor_correlations(df, ["a", "same"], []).count() == 0


def test_influence_filters_list_the_influential_rows(spark, sf0001):
    ctx = inference.ols_context(spark, sf0001)
    marked = {r[0] for r in inference.influence_table(ctx).where("influential").select("record_id").collect()}
    rows = inference.influence_filters(spark, sf0001).collect()
    assert {r["record_id"] for r in rows} == marked
    strict = inference.influence_filters(spark, sf0001, leverage=3.0).collect()
    others = lambda found: {(r["rule"], r["record_id"]) for r in found if r["rule"] != "leverage"}
    high = lambda found: {r["record_id"] for r in found if r["rule"] == "leverage"}
    assert others(strict) == others(rows) and high(strict) < high(rows)


def test_scoring_steps_are_named_by_their_rows(spark):
    rows = [(1, 10, 0.5), (1, 11, None), (2, 10, 0.7), (3, 12, 0.1)]
    steps = lambda kept, start="model": scoring._steps(
        spark.createDataFrame(kept, "batch_id long, quote_id long, exposure double").repartition(3), start)
    names = steps(rows)
    assert [batch for batch, _ in names] == [1, 2, 3] and steps(rows[::-1]) == names
    assert steps(rows[:3]) == names[:2]  # later batches leave what is finished as it is
    changed = steps([*rows[:2], (2, 10, 0.8), rows[3]])
    assert changed[0] == names[0] and changed[1] != names[1] and changed[2] != names[2]
    assert not set(steps(rows, "another model")) & set(names)


def test_timestamps_differ_below_the_second(spark):
    df = spark.sql("SELECT CAST(t AS TIMESTAMP_NTZ) AS at FROM VALUES ('2025-01-01 00:00:00.1'), ('2025-01-01 00:00:00.2'), "
                   "('2025-01-01 00:00:00.2'), ('2025-01-02 00:00:00'), (NULL) AS v(t)")
    row = column_profile(df).first()
    assert (row["unique_count"], row["top_value"], row["top_count"]) == (3, "2025-01-01 00:00:00", 2)
