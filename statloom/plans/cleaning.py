"""Cleaning and transformation jobs with their audit logs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.columns import as_double, c
from statloom.operators import clean as cl
from statloom.operators import transform as tr
from statloom.operators.profile import corrected_skewness
from statloom.session import keep_table, output_dir
from statloom.sources.tables import read_table


def _write(spark: SparkSession, job: str, name: str, df: DataFrame, append: bool = False) -> None:
    out = output_dir(spark, job)
    if out is None:
        return
    path = os.path.join(out, name)
    (cl.append_table if append else cl.write_table)(df, path)


def drop_rows_any_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """policy_claims rows with no NULL or NaN cell; the audit row is written aside."""
    df = read_table(spark, base_dir, "policy_claims")
    kept, audit = cl.drop_rows_with_any_missing(df)
    _write(spark, "drop_rows_any_missing", "audit", spark.createDataFrame(
        [(audit.rows_before, audit.rows_after, audit.missing_before, audit.missing_after)],
        "rows_before BIGINT, rows_after BIGINT, missing_before BIGINT, missing_after BIGINT"), append=True)
    return kept


def fill_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill service_channel (survey_responses) and industry (saas_accounts)
    with their most frequent values; one summary row per fill."""
    rows, audits = [], []
    for table, column in [("survey_responses", "service_channel"), ("saas_accounts", "industry")]:
        df = read_table(spark, base_dir, table)
        filled, audit, mode = cl.fill_mode(df, column)
        rows.append((table, column, None if mode is None else str(mode),
                     audit.missing_before - audit.missing_after))
        audits.append(audit)
        _write(spark, "fill_mode", table, filled)
    _write(spark, "fill_mode", "audit", cl.audit_frame(spark, audits), append=True)
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, mode_value STRING, filled BIGINT")


def clean_with_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop rows missing target_value, fill predictor_b with its median,
    predictor_c with its mean and notes with a label; return the audit log."""
    df = read_table(spark, base_dir, "lab_readings")
    audits = []
    df, a = cl.drop_missing_rows(df, "target_value")
    audits.append(a)
    df, a = cl.fill_median(df, "predictor_b")
    audits.append(a)
    df, a = cl.fill_mean(df, "predictor_c")
    audits.append(a)
    df, a = cl.fill_missing_label(df, "notes")
    audits.append(a)
    log = cl.audit_frame(spark, audits)
    _write(spark, "clean_with_audit", "cleaned", df)
    _write(spark, "clean_with_audit", "audit", log, append=True)
    return log


# The fixed derivation sequence over policy_claims: (method, source columns).
POLICY_DERIVATIONS = [("log1p", ["claims_count"]), ("log", ["vehicle_age"]),
                      ("ratio", ["claims_count", "exposure"]), ("square", ["risk_score"]),
                      ("interaction", ["risk_score", "vehicle_age"])]


def transform_with_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the derived policy_claims columns step by step; return the log."""
    df = read_table(spark, base_dir, "policy_claims")
    logs = []
    for method, cols in POLICY_DERIVATIONS:
        df, lg = tr.apply_transform(df, method, cols)
        logs.append(lg)
    log = tr.transform_log_frame(spark, logs)
    _write(spark, "transform_with_audit", "derived", df)
    _write(spark, "transform_with_audit", "audit", log, append=True)
    return log


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, std, min, quartiles and max of each column (exact quartiles)."""
    from statloom.functions.quantiles import quantiles
    spark = df.sparkSession
    qs = quantiles(df, columns, [0.25, 0.5, 0.75])
    aggs = []
    for i, n in enumerate(columns):
        v = as_double(df, n)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    r = df.agg(*aggs).collect()[0]
    rows = [(n, int(r[f"n{i}"]), r[f"a{i}"], r[f"s{i}"], r[f"lo{i}"], *qs[n], r[f"hi{i}"])
            for i, n in enumerate(columns)]
    return spark.createDataFrame(rows, "column_name STRING, count BIGINT, mean DOUBLE, std DOUBLE, min DOUBLE, "
                                       "q1 DOUBLE, median DOUBLE, q3 DOUBLE, max DOUBLE")


# The math steps over survey_responses: (method, source column, power).
SURVEY_MATH_STEPS = [("sqrt", "response_time_minutes", None), ("cube_root", "agent_experience", None),
                     ("reciprocal", "agent_experience", None), ("power", "response_time_minutes", 3)]


def math_transforms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append square-root, cube-root, reciprocal and cubic columns, each
    step rejected as a whole on any out-of-domain value."""
    df = read_table(spark, base_dir, "survey_responses")
    logs = []
    for method, col, power in SURVEY_MATH_STEPS:
        df, lg = tr.apply_transform(df, method, [col], power=power)
        logs.append(lg)
    out_cols = []
    for lg in logs:
        if lg.status == "applied":
            out_cols.append(c(lg.new_column))
        else:
            out_cols.append(F.lit(None).cast("double").alias(lg.new_column))
    _write(spark, "math_transforms", "log", tr.transform_log_frame(spark, logs), append=True)
    applied = [lg for lg in logs if lg.status == "applied"]
    if applied and output_dir(spark, "math_transforms"):
        cols = sorted({lg.source_columns[0] for lg in applied} | {lg.new_column for lg in applied})
        _write(spark, "math_transforms", "statistics", describe(df, cols))
    return df.select(c("respondent_id"), *out_cols)


def _skew(df: DataFrame, col) -> float | None:
    r = df.agg(F.count(col).alias("n"), F.skewness(col).alias("g"), F.var_pop(col).alias("v")).collect()[0]
    return corrected_skewness(int(r["n"]), r["g"], r["v"])


def power_transform_lambda(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-Cox and Yeo-Johnson lambdas by maximum likelihood, with the
    transformed columns appended and their skewness."""
    rows = []
    for table, column in [("survey_responses", "response_time_minutes"), ("lab_readings", "predictor_c")]:
        df = read_table(spark, base_dir, table)
        for method in ("boxcox", "yeojohnson"):
            out, lg = tr.apply_transform(df, method, [column])
            if lg.status == "applied":
                rows.append((table, column, method, lg.parameters["lambda"], _skew(out, c(lg.new_column)),
                             "applied"))
                df = out
            else:
                rows.append((table, column, method, None, None, "rejected"))
        _write(spark, "power_transform_lambda", table, df)
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, method STRING, lambda DOUBLE, "
                                       "skew_after DOUBLE, status STRING")


def transform_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggested transformation family for every numeric column of
    policy_claims and lab_readings."""
    from statloom.functions.frames import local_frame
    rows = []
    for table in ("policy_claims", "lab_readings"):
        rows += tr.suggest_transformations(read_table(spark, base_dir, table), table)
    return local_frame(spark, rows, "table_name STRING, column_name STRING, non_missing BIGINT, skewness DOUBLE, "
                                    "outlier_rate DOUBLE, rule STRING")


TARGET_METHODS = ["log", "log1p", "sqrt", "boxcox", "yeojohnson"]


def target_transform_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate each target transformation of response_time_minutes by
    eligibility and skewness before and after. The parameters of the one that
    leaves the least skewness are kept, to restore predictions by."""
    df = read_table(spark, base_dir, "survey_responses")
    col = "response_time_minutes"
    x = as_double(df, col)
    sub = df.select(x.alias(col)).where(c(col).isNotNull())
    before = _skew(sub, c(col))
    rows, chosen = [], {}
    for method in TARGET_METHODS:
        out, lg = tr.apply_transform(sub, method, [col], new_column=f"{method}_{col}")
        if lg.status == "applied":
            rows.append((method, True, before, _skew(out, c(lg.new_column)), lg.parameters.get("lambda"),
                         lg.new_column))
            chosen[method] = (abs(rows[-1][3]), method, lg.new_column, lg.parameters.get("lambda"))
        else:
            rows.append((method, False, before, None, None, f"{method}_{col}"))
    best = min(chosen.values(), default=None, key=lambda r: r[:2])
    if best:
        keep_table(spark.createDataFrame([best[1:]], "method STRING, new_column STRING, lambda DOUBLE"), "target_transform_candidates", "chosen")
    return spark.createDataFrame(rows, "method STRING, eligible BOOLEAN, skew_before DOUBLE, skew_after DOUBLE, "
                                       "lambda DOUBLE, new_column STRING")


DROP_ROWS_ANY_MISSING_SQL = """
SELECT * FROM policy_claims
WHERE policy_id IS NOT NULL AND claims_count IS NOT NULL AND exposure IS NOT NULL AND NOT isnan(exposure)
  AND risk_score IS NOT NULL AND vehicle_age IS NOT NULL AND region IS NOT NULL AND policy_start IS NOT NULL
"""

FILL_MODE_SQL = """
WITH s AS (SELECT service_channel AS v, count(*) AS n FROM survey_responses
           WHERE service_channel IS NOT NULL GROUP BY 1),
     i AS (SELECT industry AS v, count(*) AS n FROM saas_accounts WHERE industry IS NOT NULL GROUP BY 1)
SELECT 'survey_responses' AS table_name, 'service_channel' AS column_name,
       (SELECT v FROM s ORDER BY n DESC, v LIMIT 1) AS mode_value,
       (SELECT count(*) FROM survey_responses WHERE service_channel IS NULL)::BIGINT AS filled
UNION ALL
SELECT 'saas_accounts', 'industry', (SELECT v FROM i ORDER BY n DESC, v LIMIT 1),
       (SELECT count(*) FROM saas_accounts WHERE industry IS NULL)::BIGINT
"""
