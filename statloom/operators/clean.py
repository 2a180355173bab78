"""Missing-value cleaning with an audit log.

Each step returns the new table and one audit row: operation, column,
rows and missing cells before and after. Statistics come from one
aggregate; a fill whose statistic is undefined leaves the table unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statloom.functions.columns import as_number, c, clean_value, dtype_of, is_missing, is_numeric_type, missing_cells
from statloom.functions.quantiles import medians

AUDIT_SCHEMA = ("step INT, operation STRING, column_name STRING, rows_before BIGINT, rows_after BIGINT, "
                "missing_before BIGINT, missing_after BIGINT")


@dataclass
class AuditRow:
    operation: str
    column: str | None
    rows_before: int
    rows_after: int
    missing_before: int
    missing_after: int
    details: str = ""


def _counts(df: DataFrame, column: str | None) -> tuple[int, int]:
    if column is None:
        r = df.agg(F.count(F.lit(1)), F.sum(missing_cells(df))).collect()[0]
    else:
        r = df.agg(F.count(F.lit(1)), F.count_if(is_missing(df, column))).collect()[0]
    return int(r[0]), int(r[1] or 0)


def missing_counts(df: DataFrame) -> tuple[int, int]:
    """Rows and missing cells of a table."""
    return _counts(df, None)


def drop_missing_rows(df: DataFrame, column: str) -> tuple[DataFrame, AuditRow]:
    rb, mb = _counts(df, column)
    out = df.where(~is_missing(df, column))
    ra, ma = _counts(out, column)
    return out, AuditRow("drop_missing_rows", column, rb, ra, mb, ma)


def drop_rows_with_any_missing(df: DataFrame) -> tuple[DataFrame, AuditRow]:
    """Remove rows with a NULL or NaN in any column; audit counts span all columns."""
    rb, mb = _counts(df, None)
    cond = F.lit(True)
    for n in df.columns:
        cond = cond & ~is_missing(df, n)
    out = df.where(cond)
    ra, ma = _counts(out, None)
    return out, AuditRow("drop_rows_any_missing", None, rb, ra, mb, ma)


def _fill(df: DataFrame, column: str, value, operation: str) -> tuple[DataFrame, AuditRow]:
    rb, mb = _counts(df, column)
    if value is None:
        return df, AuditRow(operation, column, rb, rb, mb, mb, "statistic undefined")
    dt = dtype_of(df, column)
    target_type = dt
    if is_numeric_type(dt) and isinstance(value, float) and not isinstance(dt, (T.FloatType, T.DoubleType)):
        target_type = T.DoubleType()
    filled = F.when(is_missing(df, column), F.lit(value).cast(target_type)) \
        .otherwise(c(column).cast(target_type))
    out = df.withColumn(column, filled)
    return out, AuditRow(operation, column, rb, rb, mb, 0 if mb >= 0 else mb)


def fill_mean(df: DataFrame, column: str) -> tuple[DataFrame, AuditRow]:
    """Fill with the mean of the values that read as numbers; integers widen to DOUBLE."""
    value = clean_value(df, column)
    mean = df.agg(F.avg(value if is_numeric_type(dtype_of(df, column)) else as_number(value))).collect()[0][0]
    return _fill(df, column, mean, "fill_mean")


def fill_median(df: DataFrame, column: str) -> tuple[DataFrame, AuditRow]:
    med = medians(df, [column])[column]
    return _fill(df, column, med, "fill_median")


def mode_value(df: DataFrame, column: str):
    """Most frequent non-missing value as stored; ties go to the smallest."""
    counts = df.where(~is_missing(df, column)).groupBy(c(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    r = counts.agg(F.min_by("v", F.struct(-F.col("n"), F.col("v")))).collect()[0][0]
    return r


def fill_mode(df: DataFrame, column: str) -> tuple[DataFrame, AuditRow, object]:
    mode = mode_value(df, column)
    out, audit = _fill(df, column, mode, "fill_mode")
    return out, audit, mode


def fill_missing_label(df: DataFrame, column: str, label: str = "Missing") -> tuple[DataFrame, AuditRow]:
    rb, mb = _counts(df, column)
    out = df.withColumn(column, F.when(is_missing(df, column), F.lit(label)).otherwise(c(column).cast("string")))
    return out, AuditRow("fill_missing_label", column, rb, rb, mb, 0)


def audit_frame(spark, rows: list[AuditRow]) -> DataFrame:
    data = [(i + 1, r.operation, r.column, r.rows_before, r.rows_after, r.missing_before, r.missing_after)
            for i, r in enumerate(rows)]
    return spark.createDataFrame(data, AUDIT_SCHEMA)


def write_table(df: DataFrame, path: str) -> None:
    """Write a result table as Parquet, replacing an earlier run's output."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)
