"""Jobs that join several steps, against NumPy."""

import numpy as np
import pytest

from statloom.plans import cleaning, inference, learning, profiling


def test_clean_transform_model_is_least_squares_on_the_cleaned_rows(spark, sf0001, tmp_path):
    spark.conf.set("spark.statloom.output.dir", f"file:{tmp_path}")
    try:
        got = {r["term"]: r for r in inference.clean_transform_model(spark, sf0001).collect()}
    finally:
        spark.conf.unset("spark.statloom.output.dir")
    raw = spark.read.parquet(f"{sf0001}/lab_readings.parquet").toPandas()
    df = raw[raw["target_value"].notna()].copy()
    for column in ("predictor_b", "predictor_c"):
        df[column] = df[column].fillna(df[column].median())
    split = {r["record_id"]: r["split"] for r in inference.hash_split(spark.createDataFrame(df[["record_id"]]), "record_id").collect()}
    train = df[df["record_id"].map(split) == "train"]
    a, b = train["predictor_a"].to_numpy(float), train["predictor_b"].to_numpy(float)
    X = np.column_stack([np.ones(len(train)), a, b, np.log(train["predictor_c"]), a * b, train["group"] == "B", train["group"] == "C"]).astype(float)
    y = train["target_value"].to_numpy(float)
    beta, rss = np.linalg.lstsq(X, y, rcond=None)[:2]
    errors = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * rss[0] / (len(y) - X.shape[1]))
    terms = ["const", "predictor_a", "predictor_b", "predictor_c_log", "predictor_a_x_predictor_b_interaction", "group_B", "group_C"]
    assert list(got) == terms
    assert [got[t]["estimate"] for t in terms] == pytest.approx(list(beta), rel=1e-6)
    assert [got[t]["std_error"] for t in terms] == pytest.approx(list(errors), rel=1e-6)
    steps = spark.read.parquet(f"{tmp_path}/clean_transform_model/steps").collect()
    assert len(steps) == 5 and min(r["rows_before"] for r in steps) == len(df)
    assert spark.read.parquet(f"{tmp_path}/clean_transform_model/cleaned").count() == len(df)


def test_side_tables_are_kept(spark, sf0001, tmp_path):
    spark.conf.set("spark.statloom.output.dir", f"file:{tmp_path}")
    try:
        profiling.data_readiness(spark, sf0001)
        rated = cleaning.target_transform_candidates(spark, sf0001).where("eligible").collect()
        scores = inference.score_quote_batches(spark, sf0001)
    finally:
        spark.conf.unset("spark.statloom.output.dir")
    assert spark.read.parquet(f"{tmp_path}/data_readiness/repeated").first()[0] == 0
    best = min(rated, key=lambda r: abs(r["skew_after"]))
    assert tuple(spark.read.parquet(f"{tmp_path}/target_transform_candidates/chosen").first()) == (best["method"], best["new_column"], best["lambda"])
    kept = spark.read.parquet(f"{tmp_path}/score_quote_batches/scores")
    assert kept.count() == scores.count() and "reason" not in scores.columns
    assert kept.where("(status = 'unscorable') != (reason is not null)").count() == 0 < kept.where("reason is not null").count()


def test_samples_are_as_large_as_the_table(spark):
    rows = spark.createDataFrame([(f"r{i:03d}",) for i in range(150)], "id string")
    drawn = [learning.resample(rows.repartition(parts), ["id"], 20).groupBy("b", "id").count().collect() for parts in (1, 6)]
    assert sorted(map(tuple, drawn[0])) == sorted(map(tuple, drawn[1]))
    sizes, different = {}, {}
    for b, _, n in drawn[0]:
        sizes[b], different[b] = sizes.get(b, 0) + n, different.get(b, 0) + 1
    assert sizes == dict.fromkeys(range(1, 21), 150)
    assert 0.58 < np.mean(list(different.values())) / 150 < 0.69  # 1 - 1/e of the rows are drawn at least once


def test_copies_of_a_respondent_share_a_split(spark):
    rows = spark.createDataFrame([(f"r{i % 60:03d}", float(i % 60), "ab"[i % 2]) for i in range(200)], "id string, x double, g string")
    split, _, _ = inference._prepare(rows, "id", "round", ["x"], ["g"], whole_ids=True)
    assert split.select("id", "split").distinct().count() == 60 and split.count() == 200
