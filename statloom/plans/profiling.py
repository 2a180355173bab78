"""Profiling jobs over the input tables: column profiles, whole-table
facts, missingness, target classification and readiness checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from statloom.operators import profile as prof
from statloom.session import in_threads, keep_table
from statloom.sources.tables import read_table, table_path


def profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per column of survey_responses: semantic type, missingness,
    distinct count and numeric statistics or the most frequent value."""
    return prof.column_profile(read_table(spark, base_dir, "survey_responses"))


TABLES = ["support_agents", "survey_responses", "policy_claims", "policy_quotes", "purchase_leads", "saas_accounts",
          "sales_performance", "lab_readings", "upload_lines", "upload_resends", "quote_arrivals"]


def data_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column of all tables: types, missing and distinct values, examples."""
    def describe(table: str) -> DataFrame:
        return prof.data_dictionary(read_table(spark, base_dir, table), table, stored=spark.read.parquet(table_path(base_dir, table)))

    return reduce(DataFrame.unionByName, in_threads(spark, describe, TABLES))


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, repeated rows and missing cells of purchase_leads."""
    return prof.overview(read_table(spark, base_dir, "purchase_leads"))


def missing_by_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells of every lab_readings row, across all of its columns."""
    return prof.missing_by_row(read_table(spark, base_dir, "lab_readings"), ["record_id"])


# Candidate targets of the project tables: (table, target column).
TARGET_CANDIDATES = [("policy_claims", "claims_count"), ("survey_responses", "satisfaction_level"),
                     ("purchase_leads", "purchased"), ("saas_accounts", "plan_type")]


def target_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify each candidate target and name the model families that fit it."""
    rows = [prof.target_profile(read_table(spark, base_dir, t), col, t) for t, col in TARGET_CANDIDATES]
    return spark.createDataFrame(rows, prof.TARGET_PROFILE_SCHEMA)


def data_readiness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of lab_readings that need attention before modelling; the number of repeated rows is written aside."""
    flags, repeated = prof.data_readiness(read_table(spark, base_dir, "lab_readings"))
    keep_table(spark.createDataFrame([(repeated,)], "repeated_rows BIGINT"), "data_readiness", "repeated")
    return flags


def model_readiness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pre-fit warnings for modelling purchased in purchase_leads."""
    df = read_table(spark, base_dir, "purchase_leads")
    return prof.model_readiness(df, "purchased", ["age", "income_score", "visits", "channel",
                                                  "customer_segment", "first_visit"])


DATASET_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS row_count, 8 AS column_count,
       (SELECT sum(n - 1) FROM (SELECT count(*) AS n FROM purchase_leads
            GROUP BY ALL_COLUMNS_PLACEHOLDER))::BIGINT AS duplicated_rows,
       sum((customer_id IS NULL)::INT + (purchased IS NULL)::INT + (age IS NULL)::INT
           + (income_score IS NULL)::INT + (visits IS NULL)::INT + (channel IS NULL)::INT
           + (customer_segment IS NULL)::INT + (first_visit IS NULL)::INT)::BIGINT AS missing_values
FROM purchase_leads
""".replace("ALL_COLUMNS_PLACEHOLDER",
            "customer_id, purchased, age, income_score, visits, channel, customer_segment, first_visit")

MISSING_BY_ROW_SQL = """
SELECT record_id,
       ((target_value IS NULL OR isnan(target_value))::INT + (predictor_a IS NULL)::INT
        + (predictor_b IS NULL OR isnan(predictor_b))::INT + (predictor_c IS NULL OR isnan(predictor_c))::INT
        + ("group" IS NULL)::INT + (measured_on IS NULL)::INT + (batch_code IS NULL)::INT
        + (unit IS NULL)::INT + (calibration_offset IS NULL OR isnan(calibration_offset))::INT
        + (notes IS NULL)::INT + (record_id IS NULL)::INT)::INT AS missing_count,
       100.0 * ((target_value IS NULL OR isnan(target_value))::INT + (predictor_a IS NULL)::INT
        + (predictor_b IS NULL OR isnan(predictor_b))::INT + (predictor_c IS NULL OR isnan(predictor_c))::INT
        + ("group" IS NULL)::INT + (measured_on IS NULL)::INT + (batch_code IS NULL)::INT
        + (unit IS NULL)::INT + (calibration_offset IS NULL OR isnan(calibration_offset))::INT
        + (notes IS NULL)::INT + (record_id IS NULL)::INT) / 11 AS missing_pct
FROM lab_readings
"""
