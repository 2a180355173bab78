"""Column references and missing-value handling.

Column names may hold spaces, dots, backticks or non-Latin letters, so every
reference goes through :func:`c`. A value is missing when it is SQL NULL or,
for floating-point columns, NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def c(name: str) -> Column:
    """Reference a column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def is_float_type(dt: T.DataType) -> bool:
    return isinstance(dt, FLOAT_TYPES)


def is_time_type(dt: T.DataType) -> bool:
    return isinstance(dt, TIME_TYPES)


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a floating-point column."""
    col = c(name)
    if is_float_type(dtype_of(df, name)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def present(df: DataFrame, name: str) -> Column:
    return ~is_missing(df, name)


def clean_value(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL (other types unchanged)."""
    col = c(name)
    if is_float_type(dtype_of(df, name)):
        return F.when(F.isnan(col), F.lit(None).cast(dtype_of(df, name))).otherwise(col)
    return col


def as_double(df: DataFrame, name: str) -> Column:
    """Numeric value as DOUBLE with NaN turned into NULL."""
    return clean_value(df, name).cast("double")


#: Texts that a cast reads as a number, apart from those with a type suffix.
_NUMBER = (r"^[\x00-\x20]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|0[xX][0-9a-fA-F.]+[pP][+-]?[0-9]+"
           r"|(?i:inf|infinity|nan))[\x00-\x20]*$")


def as_number(text: Column) -> Column:
    """The number that a text writes, else NULL. Type suffixes as in ``12D`` or ``3F`` make it a code.

    Only texts that look like a number are cast: a cast that fails costs many times one that succeeds.
    """
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def all_present(df: DataFrame, names: list[str]) -> Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & present(df, n)
    return cond


def missing_cells(df: DataFrame, names: list[str] | None = None) -> Column:
    """Number of missing cells across `names` in each row (INT)."""
    names = names if names is not None else df.columns
    total = F.lit(0)
    for n in names:
        total = total + is_missing(df, n).cast("int")
    return total.cast("int")


def display_string(df: DataFrame, name: str) -> Column:
    """Value as text; timestamps print as YYYY-MM-DD HH:MM:SS."""
    dt = dtype_of(df, name)
    col = clean_value(df, name)
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dt, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")
