"""Outlier and anomaly jobs, and seeded splits."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import c
from statloom.functions.distributions import chi2_ppf
from statloom.functions.ordering import with_position
from statloom.operators import outliers as out
from statloom.operators.splits import hash_split, split_warnings
from statloom.session import output_dir
from statloom.sources.tables import read_table

LAB_PREDICTORS = ["predictor_a", "predictor_b", "predictor_c"]
SAAS_FEATURES = ["monthly_usage", "support_tickets", "team_size"]


def zscore_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "purchase_leads")
    score, flag = out.zscore_scores(df, ["age", "income_score", "visits"], 3.0)
    return out.score_table(df, ["customer_id"], score, flag).dropDuplicates(["customer_id"])


def modified_zscore_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "saas_accounts")
    score, flag = out.modified_zscore_scores(df, SAAS_FEATURES, 3.5)
    return out.score_table(df, ["account_id"], score, flag)


def iqr_outliers_imputed(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "lab_readings")
    score, flag = out.iqr_scores(df, LAB_PREDICTORS, 1.5, impute=True)
    return out.score_table(df, ["record_id"], score, flag)


def mahalanobis_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "lab_readings")
    score, flag = out.mahalanobis_scores(df, LAB_PREDICTORS, chi2_ppf(0.975, len(LAB_PREDICTORS)))
    return out.score_table(df, ["record_id"], score, flag)


def anomaly_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw IQR rule over the lab predictors; the flag is appended to the
    table, flagged rows and the flagged count are written aside."""
    df = read_table(spark, base_dir, "lab_readings")
    score, flag = out.iqr_scores(df, LAB_PREDICTORS, 1.5, impute=False)
    result = df.select(c("record_id"), flag.alias("outlier_flag"), score.alias("outlier_score"))
    target = output_dir(spark, "anomaly_scan")
    if target:
        flagged = out.append_flag(df, flag)
        flagged.write.mode("overwrite").parquet(os.path.join(target, "table_with_flag"))
        scored = df.withColumn("outlier_score", score).where(flag)
        scored.orderBy(F.desc("outlier_score"), "record_id").write.mode("overwrite") \
            .parquet(os.path.join(target, "flagged_rows"))
        summary = result.agg(F.count_if("outlier_flag").alias("flagged"),
                             F.avg(F.col("outlier_flag").cast("double")).alias("fraction"))
        summary.write.mode("overwrite").parquet(os.path.join(target, "summary"))
    return result


def top_anomalies(spark: SparkSession, base_dir: str, top_n: int = 20) -> DataFrame:
    """The highest-scoring flagged rows with their source values; the long
    (anomaly_status, feature, value) table is written aside."""
    df = read_table(spark, base_dir, "lab_readings")
    score, flag = out.iqr_scores(df, LAB_PREDICTORS, 1.5, impute=False)
    scored = df.select("record_id", *LAB_PREDICTORS, score.alias("outlier_score"), flag.alias("flag"))
    flagged = scored.where(F.col("flag")).drop("flag")
    top = flagged.orderBy(F.desc("outlier_score"), F.asc("record_id")).limit(top_n)
    top = with_position(top.withColumn("__neg", -F.col("outlier_score")), ["__neg", "record_id"], "__pos")
    result = top.select((F.col("__pos") + 1).cast("int").alias("rank"), "record_id", "outlier_score",
                        *LAB_PREDICTORS)
    target = output_dir(spark, "top_anomalies")
    if target:
        status = F.when(F.col("flag"), F.lit("anomaly")).otherwise(F.lit("normal"))
        long = scored.select(status.alias("anomaly_status"), "record_id", *[F.col(p).cast("double") for p in LAB_PREDICTORS]) \
            .unpivot(["anomaly_status", "record_id"], LAB_PREDICTORS, "feature", "value")
        long.write.mode("overwrite").parquet(os.path.join(target, "features_by_status"))
    return result


def shuffled_split(spark: SparkSession, base_dir: str) -> DataFrame:
    df = read_table(spark, base_dir, "sales_performance")
    return hash_split(df.select("record_id"), "record_id", 42, 0.2, "round")


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customers per purchased class, each class split on its own."""
    df = read_table(spark, base_dir, "purchase_leads").where(c("purchased").isNotNull())
    units = df.select("customer_id", "purchased").dropDuplicates()
    out_df = hash_split(units, "customer_id", 42, 0.2, "ceil", strata="purchased")
    for doubt in split_warnings(out_df, "purchased"):
        warnings.warn(doubt, stacklevel=2)
    return out_df


SHUFFLED_SPLIT_SQL = """
WITH o AS (SELECT record_id, row_number() OVER (ORDER BY md5('42:' || record_id), record_id) - 1 AS pos,
                  count(*) OVER () AS n FROM sales_performance)
SELECT record_id, CASE WHEN pos < least(greatest(round(0.2 * n), 1), n - 1) THEN 'test' ELSE 'train' END AS split
FROM o
"""

STRATIFIED_SPLIT_SQL = """
WITH u AS (SELECT DISTINCT customer_id, purchased FROM purchase_leads WHERE purchased IS NOT NULL),
o AS (SELECT customer_id, purchased,
             row_number() OVER (PARTITION BY purchased ORDER BY md5('42:' || customer_id), customer_id) - 1 AS pos,
             count(*) OVER (PARTITION BY purchased) AS m FROM u)
SELECT customer_id, purchased, CASE WHEN pos < ceil(m / 5) THEN 'test' ELSE 'train' END AS split FROM o
"""

IQR_OUTLIERS_IMPUTED_SQL = """
WITH m AS (SELECT quantile_cont(predictor_a::DOUBLE, 0.5) AS ma,
                  quantile_cont(CASE WHEN isnan(predictor_b) THEN NULL ELSE predictor_b END, 0.5) AS mb,
                  quantile_cont(CASE WHEN isnan(predictor_c) THEN NULL ELSE predictor_c END, 0.5) AS mc
           FROM lab_readings),
f AS (SELECT record_id, coalesce(predictor_a::DOUBLE, ma) AS a,
             coalesce(CASE WHEN isnan(predictor_b) THEN NULL ELSE predictor_b END, mb) AS b,
             coalesce(CASE WHEN isnan(predictor_c) THEN NULL ELSE predictor_c END, mc) AS c
      FROM lab_readings, m),
q AS (SELECT quantile_cont(a, 0.25) a1, quantile_cont(a, 0.75) a3, quantile_cont(b, 0.25) b1,
             quantile_cont(b, 0.75) b3, quantile_cont(c, 0.25) c1, quantile_cont(c, 0.75) c3 FROM f),
k AS (SELECT *, CASE WHEN a3 - a1 = 0 THEN 1 ELSE a3 - a1 END AS ia, CASE WHEN b3 - b1 = 0 THEN 1 ELSE b3 - b1 END AS ib,
             CASE WHEN c3 - c1 = 0 THEN 1 ELSE c3 - c1 END AS ic FROM q)
SELECT record_id,
  greatest(
    CASE WHEN a < a1 - 1.5 * (a3 - a1) THEN (a1 - 1.5 * (a3 - a1) - a) / ia
         WHEN a > a3 + 1.5 * (a3 - a1) THEN (a - a3 - 1.5 * (a3 - a1)) / ia ELSE 0 END,
    CASE WHEN b < b1 - 1.5 * (b3 - b1) THEN (b1 - 1.5 * (b3 - b1) - b) / ib
         WHEN b > b3 + 1.5 * (b3 - b1) THEN (b - b3 - 1.5 * (b3 - b1)) / ib ELSE 0 END,
    CASE WHEN c < c1 - 1.5 * (c3 - c1) THEN (c1 - 1.5 * (c3 - c1) - c) / ic
         WHEN c > c3 + 1.5 * (c3 - c1) THEN (c - c3 - 1.5 * (c3 - c1)) / ic ELSE 0 END) AS outlier_score,
  (a < a1 - 1.5 * (a3 - a1) OR a > a3 + 1.5 * (a3 - a1) OR b < b1 - 1.5 * (b3 - b1) OR b > b3 + 1.5 * (b3 - b1)
   OR c < c1 - 1.5 * (c3 - c1) OR c > c3 + 1.5 * (c3 - c1)) AS outlier_flag
FROM f, k
"""


def isolation_forest_scores(spark: SparkSession, base_dir: str, contamination: float = 0.1) -> DataFrame:
    """Isolation-forest scores over the scaled lab predictors; rows above the
    (1 - contamination) quantile of the forest score are flagged."""
    from statloom.functions.quantiles import quantiles
    from statloom.operators import isolation
    from statloom.operators.cluster import processed
    from statloom.session import materialize
    df = read_table(spark, base_dir, "lab_readings")
    pts = materialize(processed(df, LAB_PREDICTORS, ["record_id"]))
    feats = [f"z{i}" for i in range(len(LAB_PREDICTORS))]
    forest = isolation.grow_forest(pts, "record_id", feats, trees=100, sample=256, seed=42)
    scored = materialize(isolation.score(pts, "record_id", feats, forest))
    cut = quantiles(scored, ["score"], [1 - contamination])["score"][0]
    result = scored.select("record_id", (F.col("score") - F.lit(cut)).alias("outlier_score"))
    return result.withColumn("outlier_flag", F.col("outlier_score") > 0)
