"""Column profiling: semantic types, missingness and summary statistics.

For each column, one aggregate (no shuffle) gathers counts, moments and text
facts; one count of its values gives distinct counts and most frequent
values; exact quartiles come from
:mod:`statloom.functions.quantiles`. Only per-column numbers reach the
Spark driver, so the cost does not depend on the row count there.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statloom.functions.columns import (INTEGRAL_TYPES, as_number, c, clean_value, display_string, dtype_of, is_float_type,
                                        is_missing, is_numeric_type, is_time_type, missing_cells)
from statloom.functions.dates import parse_date_text
from statloom.functions.quantiles import quantiles
from statloom.session import in_threads

# Column names that suggest an identifier (substring match, any case).
ID_NAME_PATTERN = re.compile(r"(id|code|key|uuid|identifier)", re.IGNORECASE)

# Word scales recognised as ordered categories, after trimming, lower-casing
# and reading "_" and "-" as spaces.
ORDINAL_SCALES = [
    {"low", "medium", "high"},
    {"poor", "fair", "good", "excellent"},
    {"strongly disagree", "disagree", "neutral", "agree", "strongly agree"},
    {"very dissatisfied", "dissatisfied", "neutral", "satisfied", "very satisfied"},
]

# Target names that suggest a count (substring match, any case).
COUNT_NAME_PATTERN = re.compile(
    r"(count|num|number|visits|events|frequency|qty|quantity|orders|claims|clicks|cases)",
    re.IGNORECASE)

NUMERIC_TYPES = {"continuous_numeric", "discrete_numeric"}
STAT_TYPES = {"continuous_numeric", "discrete_numeric", "ordinal_categorical_candidate"}


@dataclass
class ColumnFacts:
    name: str
    position: int
    spark_type: str
    rows: int
    missing: int
    unique: int = 0
    is_numeric_col: bool = False
    is_time_col: bool = False
    numeric_values: int = 0  # values that read as numbers
    whole_values: int = 0
    rating_values: int = 0  # values in 1..5
    rating_distinct: int = 0
    date_values: int = 0
    mean_length: float | None = None
    scale_hits: list[int] = field(default_factory=list)
    scale_distinct: list[int] = field(default_factory=list)
    mean: float | None = None
    std: float | None = None
    var_pop: float | None = None
    min: float | None = None
    max: float | None = None
    g1: float | None = None
    g2: float | None = None
    top_value: str | None = None
    top_count: int | None = None
    detected_type: str = ""

    @property
    def non_missing(self) -> int:
        return self.rows - self.missing


def _normalized(col):
    s = F.lower(F.trim(col.cast("string")))
    return F.translate(s, "_-", "  ")


def _numeric_expr(df: DataFrame, name: str):
    dt = dtype_of(df, name)
    if is_numeric_type(dt):
        return clean_value(df, name).cast("double")
    if isinstance(dt, T.StringType):
        return as_number(c(name))
    if isinstance(dt, T.BooleanType):
        return None
    return None


def gather_facts(df: DataFrame, columns: list[str] | None = None) -> list[ColumnFacts]:
    """Facts of each column, from two small jobs over that column alone.

    The columns are taken side by side. One aggregate over all of them would
    be too long a method for the JVM to compile, and so run many times slower.
    """
    def facts(at: tuple[int, str]) -> ColumnFacts:
        i, name = at
        cells = _cell_facts(df, name)
        return _facts_of(df, i, name, cells, _value_facts(df, name, cells))

    return in_threads(df.sparkSession, facts, enumerate(columns if columns is not None else df.columns))


def _cell_facts(df: DataFrame, name: str) -> dict:
    """Counts, moments and text facts over all cells of a column. Text is trimmed once in a projection."""
    text = isinstance(dtype_of(df, name), T.StringType)
    base = [is_missing(df, name).alias("missing")]
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if("missing").alias("m")]
    num = F.col("x")
    if text:
        trimmed = df.select(*base, F.trim(c(name)).alias("t"), F.length(c(name)).alias("l"))
        cells = trimmed.select("missing", "l", as_number(F.col("t")).alias("x"), F.translate(F.lower("t"), "_-", "  ").alias("norm"),
                               parse_date_text(F.col("t")).alias("d"))
        aggs += [F.count("d").alias("d"), F.avg("l").alias("len"),
                 *[F.count_if(F.col("norm").isin(*sorted(scale))).alias(f"s{k}") for k, scale in enumerate(ORDINAL_SCALES)]]
    else:
        number = _numeric_expr(df, name)
        cells = df.select(*base, *([] if number is None else [number.alias("x")]))
    if "x" in cells.columns:
        aggs += [F.count(num).alias("nn"), F.count_if(num == F.floor(num)).alias("w"), F.count_if(num.isin(1.0, 2.0, 3.0, 4.0, 5.0)).alias("r"),
                 F.avg(num).alias("mean"), F.var_pop(num).alias("vp"), F.min(num).alias("min"), F.max(num).alias("max"),
                 F.skewness(num).alias("g1"), F.kurtosis(num).alias("g2")]
    return cells.agg(*aggs).first().asDict()


def _value_facts(df: DataFrame, name: str, cells: dict) -> tuple:
    """Distinct count and most frequent value of a column, from one count of its values.
    Times are told apart to the microsecond, though they print in seconds. Distinct
    ratings and levels of a scale are counted where ``cells`` holds nothing else."""
    dt = dtype_of(df, name)
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    if isinstance(dt, (T.StringType, T.BooleanType)) or is_time_type(dt) or isinstance(dt, INTEGRAL_TYPES):
        found = df.select(c(name).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        counts = found.select("n", display_string(found, "value").alias("v"), (F.col("value").cast("string") if is_time_type(dt) else no_text).alias("exact"),
                              (F.col("value").cast("double") if is_numeric_type(dt) else no_number).alias("x"))
    else:
        number = _numeric_expr(df, name) if is_numeric_type(dt) else no_number
        counts = df.select(display_string(df, name).alias("v"), number.alias("x")).groupBy("v").agg(F.count(F.lit(1)).alias("n"), F.first("x").alias("x")) \
            .withColumn("exact", no_text)
    num = F.coalesce(F.col("x"), as_number(F.col("v")))
    norm = _normalized(F.col("v"))
    levels = {"r": F.when(num.isin(1.0, 2.0, 3.0, 4.0, 5.0), num)} | {
        f"s{k}": F.when(norm.isin(*sorted(scale)), norm) for k, scale in enumerate(ORDINAL_SCALES)}
    whole = [k for k in levels if cells.get(k) == cells["rows"] - cells["m"]]
    r = counts.where(F.col("v").isNotNull()).agg(
        F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct("v", "n"), F.struct(-F.col("n"), F.col("x"), F.col("v"), F.col("exact"))).alias("top"),
        *[F.size(F.collect_set(levels[k])).alias(k) for k in whole]).first().asDict()
    top = r["top"] or (None, None)
    return r["unique"], top[0], top[1], r.get("r", 0), [r.get(f"s{k}", 0) for k in range(len(ORDINAL_SCALES))]


def _facts_of(df: DataFrame, i: int, name: str, cells: dict, values: tuple) -> ColumnFacts:
    dt = dtype_of(df, name)
    f = ColumnFacts(name=name, position=i + 1, spark_type=dt.simpleString(), rows=int(cells["rows"]), missing=int(cells["m"]))
    f.is_numeric_col = is_numeric_type(dt)
    f.is_time_col = is_time_type(dt)
    f.unique, f.top_value, f.top_count, f.rating_distinct, scale_distinct = values
    if "nn" in cells:
        f.numeric_values = n = int(cells["nn"])
        f.whole_values = int(cells["w"])
        f.rating_values = int(cells["r"])
        f.mean, f.var_pop = cells["mean"], cells["vp"]
        f.std = math.sqrt(f.var_pop * n / (n - 1)) if n > 1 and f.var_pop is not None else None
        f.min, f.max = cells["min"], cells["max"]
        f.g1, f.g2 = cells["g1"], cells["g2"]
    if "d" in cells:
        f.date_values = int(cells["d"])
        f.mean_length = cells["len"]
        f.scale_hits = [int(cells[f"s{k}"]) for k in range(len(ORDINAL_SCALES))]
        f.scale_distinct = scale_distinct
    f.detected_type = classify(f)
    return f


def _reads_numeric(f: ColumnFacts) -> bool:
    """Numeric storage, or text of which at least 95% reads as numbers."""
    if f.is_numeric_col:
        return True
    if f.is_time_col or f.non_missing == 0 or not f.scale_hits and not f.numeric_values:
        return False
    return f.numeric_values / f.non_missing >= 0.95


def classify(f: ColumnFacts) -> str:
    """Semantic type of a column; the first rule that holds wins."""
    nm = f.non_missing
    if f.unique <= 1:
        return "constant"
    if f.unique == 2:
        return "binary"
    if f.is_time_col:
        return "datetime"
    if not f.is_numeric_col and nm > 0 and f.scale_hits and f.date_values / nm >= 0.8:
        return "datetime"
    if nm > 0 and ID_NAME_PATTERN.search(f.name) and f.unique / nm >= 0.9:
        return "id_like"
    if (not f.is_numeric_col and nm > 0 and f.mean_length is not None and f.mean_length >= 30
            and f.unique / nm >= 0.5 and f.unique >= 10):
        return "text"
    if f.numeric_values == nm and nm > 0 and f.rating_values == nm and f.rating_distinct >= 3:
        return "ordinal_categorical_candidate"
    for hits, distinct in zip(f.scale_hits, f.scale_distinct):
        if nm > 0 and hits == nm and distinct >= 3:
            return "ordinal_categorical_candidate"
    if _reads_numeric(f):
        whole_ok = f.numeric_values > 0 and f.whole_values / f.numeric_values >= 0.95
        few = nm > 0 and (f.unique <= 20 or f.unique / nm <= 0.1)
        return "discrete_numeric" if whole_ok and few else "continuous_numeric"
    return "nominal_categorical"


def corrected_skewness(n: int, g1: float | None, var_pop: float | None) -> float | None:
    """Bias-corrected sample skewness G1 (0 for a constant column, NULL below 3 values)."""
    if n is None or n < 3:
        return None
    if var_pop is not None and var_pop == 0:
        return 0.0
    if g1 is None or (isinstance(g1, float) and math.isnan(g1)):
        return None
    return g1 * math.sqrt(n * (n - 1)) / (n - 2)


def corrected_kurtosis(n: int, g2: float | None, var_pop: float | None) -> float | None:
    """Bias-corrected excess kurtosis G2 (0 for a constant column, NULL below 4 values)."""
    if n is None or n < 4:
        return None
    if var_pop is not None and var_pop == 0:
        return 0.0
    if g2 is None or (isinstance(g2, float) and math.isnan(g2)):
        return None
    return ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))


PROFILE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("detected_type", T.StringType()), T.StructField("missing_count", T.LongType()),
    T.StructField("missing_pct", T.DoubleType()), T.StructField("unique_count", T.LongType()),
    T.StructField("mean", T.DoubleType()), T.StructField("std", T.DoubleType()),
    T.StructField("min", T.DoubleType()), T.StructField("q1", T.DoubleType()),
    T.StructField("median", T.DoubleType()), T.StructField("q3", T.DoubleType()),
    T.StructField("max", T.DoubleType()), T.StructField("skewness", T.DoubleType()),
    T.StructField("kurtosis", T.DoubleType()), T.StructField("top_value", T.StringType()),
    T.StructField("top_count", T.LongType()), T.StructField("top_pct", T.DoubleType()),
])


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: semantic type, missingness, distinct count and
    either numeric statistics (numeric and ordinal types) or the most
    frequent value (other types)."""
    facts = gather_facts(df, columns)
    stat_cols = [f.name for f in facts if f.detected_type in STAT_TYPES and f.numeric_values > 0]
    values = {}
    for name in stat_cols:
        expr = _numeric_expr(df, name)
        values[name] = expr
    qs = quantiles(df, stat_cols, [0.25, 0.5, 0.75], values) if stat_cols else {}
    out = []
    for f in facts:
        pct = 100.0 * f.missing / f.rows if f.rows else 0.0
        row = [f.name, f.position, f.detected_type, f.missing, pct, f.unique]
        if f.detected_type in STAT_TYPES:
            if f.numeric_values > 0:
                q = qs.get(f.name, [None, None, None])
                n = f.numeric_values
                row += [f.mean, f.std, f.min, q[0], q[1], q[2], f.max,
                        corrected_skewness(n, f.g1, f.var_pop), corrected_kurtosis(n, f.g2, f.var_pop)]
            else:
                row += [None] * 9
            row += [None, None, None]
        else:
            row += [None] * 9
            if f.top_value is not None:
                row += [f.top_value, f.top_count, 100.0 * f.top_count / f.rows if f.rows else None]
            else:
                row += [None, None, None]
        out.append(tuple(_py(v) for v in row))
    return df.sparkSession.createDataFrame(out, PROFILE_SCHEMA)


def _py(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


DICTIONARY_SCHEMA = ("table_name STRING, column_name STRING, storage_type STRING, detected_type STRING, "
                     "missing_count BIGINT, missing_pct DOUBLE, unique_count BIGINT, example_values ARRAY<STRING>")


def data_dictionary(df: DataFrame, table_name: str, examples: int = 5, stored: DataFrame | None = None) -> DataFrame:
    """One row per column: storage type, semantic type, missing and distinct
    values, and up to ``examples`` values that are present. These come from
    ``stored``, the table as it is read, if given: a few rows of it do, where
    a table that is dealt out anew has to be read whole."""
    stored = df if stored is None else stored
    some = [stored.where(~is_missing(df, n)).select(F.lit(i).alias("i"), c(n).cast("string").alias("v")).limit(examples)
            for i, n in enumerate(df.columns)]
    found: list[list[str]] = [[] for _ in df.columns]
    for r in reduce(DataFrame.union, some).collect():
        found[r["i"]].append(r["v"])
    rows = [(table_name, f.name, f.spark_type.upper(), f.detected_type, f.missing,
             100.0 * f.missing / f.rows if f.rows else 0.0, f.unique, values)
            for f, values in zip(gather_facts(df), found)]
    return df.sparkSession.createDataFrame(rows, DICTIONARY_SCHEMA)


def overview(df: DataFrame) -> DataFrame:
    """Rows, columns, repeated rows (group size minus one, summed; missing
    equals missing) and missing cells of a whole table."""
    spark = df.sparkSession
    facts = df.agg(F.count(F.lit(1)).alias("rows"),
                   F.sum(missing_cells(df)).alias("missing")).collect()[0]
    groups = df.groupBy(*[c(x) for x in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    dup = groups.agg(F.sum(F.col("n") - 1).alias("d")).collect()[0]["d"] or 0
    return spark.createDataFrame(
        [(int(facts["rows"]), len(df.columns), int(dup), int(facts["missing"] or 0))],
        "row_count BIGINT, column_count INT, duplicated_rows BIGINT, missing_values BIGINT")


def duplicate_row_count(df: DataFrame) -> int:
    groups = df.groupBy(*[c(x) for x in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    return int(groups.agg(F.sum(F.col("n") - 1)).collect()[0][0] or 0)


def missing_by_column(df: DataFrame) -> DataFrame:
    """Missing count and percent (0-100, 0 on an empty table) of every column."""
    spark = df.sparkSession
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(is_missing(df, n)).alias(f"m{i}") for i, n in enumerate(df.columns)]).collect()[0]
    rows = int(row["__rows"])
    data = [(n, int(row[f"m{i}"]), (100.0 * int(row[f"m{i}"]) / rows) if rows else 0.0)
            for i, n in enumerate(df.columns)]
    return spark.createDataFrame(data, "column_name STRING, missing_count BIGINT, missing_pct DOUBLE")


def missing_by_row(df: DataFrame, id_cols: list[str]) -> DataFrame:
    """Missing cells per row across every column, with their percentage."""
    k = len(df.columns)
    cnt = missing_cells(df)
    return df.select(*[c(x) for x in id_cols], cnt.alias("missing_count"),
                     (F.lit(100.0) * cnt / F.lit(k)).alias("missing_pct"))


# Model families recommended for each kind of target.
RECOMMENDED_MODELS = {
    "numeric": ["Linear Regression", "ML Regression"],
    "count_like_numeric": ["Poisson / Negative Binomial", "ML Regression"],
    "binary": ["Logistic Regression", "ML Binary Classification"],
    "nominal_categorical": ["Multinomial Logistic Regression", "ML Multiclass Classification"],
    "ordinal_categorical_candidate": ["Ordinal Regression"],
    "other": ["Review target type"],
}


def target_kind(f: ColumnFacts) -> str:
    """Target type: binary and ordinal win; a count-like name with whole,
    non-negative numbers and more than two values is count-like."""
    if f.detected_type in ("binary", "ordinal_categorical_candidate"):
        return f.detected_type
    if (COUNT_NAME_PATTERN.search(f.name) and f.numeric_values > 0 and f.unique > 2
            and f.min is not None and f.min >= 0 and f.whole_values / f.numeric_values >= 0.95
            and _reads_numeric(f)):
        return "count_like_numeric"
    return f.detected_type


def variable_role(detected_type: str) -> str:
    if detected_type in NUMERIC_TYPES:
        return "numeric"
    if detected_type in ("binary", "nominal_categorical", "ordinal_categorical_candidate"):
        return "categorical"
    return "other"


def recommended_models(target_type: str) -> list[str]:
    if target_type in NUMERIC_TYPES:
        return RECOMMENDED_MODELS["numeric"]
    return RECOMMENDED_MODELS.get(target_type, RECOMMENDED_MODELS["other"])


def target_profile(df: DataFrame, target: str, table_name: str = "") -> tuple:
    f = gather_facts(df, [target])[0]
    tt = target_kind(f)
    return (table_name, target, f.detected_type, tt, variable_role(f.detected_type), f.missing,
            f.unique, recommended_models(tt))


TARGET_PROFILE_SCHEMA = ("table_name STRING, target STRING, detected_type STRING, target_type STRING, "
                         "role STRING, missing_count BIGINT, unique_count BIGINT, recommended ARRAY<STRING>")


def data_readiness(df: DataFrame) -> tuple[DataFrame, int]:
    """Per-column readiness flags and the table's repeated-row count."""
    facts = gather_facts(df)
    rows = []
    for f in facts:
        pct = 100.0 * f.missing / f.rows if f.rows else 0.0
        t = f.detected_type
        high_card = t in ("nominal_categorical", "ordinal_categorical_candidate", "text") and (
            f.unique >= 20 or (f.rows > 0 and f.unique / f.rows >= 0.5))
        grouping = t in ("binary", "nominal_categorical", "ordinal_categorical_candidate") and 2 <= f.unique <= 20
        rows.append((f.name, t, pct, pct >= 40, t == "constant", t == "id_like", t == "datetime",
                     bool(high_card), bool(grouping)))
    out = df.sparkSession.createDataFrame(
        rows, "column_name STRING, detected_type STRING, missing_pct DOUBLE, high_missing BOOLEAN, "
              "is_constant BOOLEAN, is_id_like BOOLEAN, is_datetime BOOLEAN, high_cardinality BOOLEAN, "
              "grouping_candidate BOOLEAN")
    return out, duplicate_row_count(df)


# Words in a feature name that hint at leakage of the outcome.
LEAKAGE_WORDS = ["target", "outcome", "label", "response", "result"]


def model_readiness(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Pre-fit warnings: sample size against features, class balance, events
    per variable, and features that look like ids, dates, high-cardinality
    levels or leaked outcomes."""
    spark = df.sparkSession
    p = len(features)
    complete = df.where(~is_missing(df, target))
    for x in features:
        complete = complete.where(~is_missing(df, x))
    classes = complete.groupBy(c(target)).agg(F.count(F.lit(1)).alias("n"))
    n, k, smallest = (int(v or 0) for v in classes.agg(F.sum("n"), F.count("*"), F.min("n")).first())
    facts = {f.name: f for f in gather_facts(df, features)}
    id_like = sum(1 for x in features if facts[x].detected_type == "id_like")
    dates = sum(1 for x in features if facts[x].detected_type == "datetime")
    high = sum(1 for x in features if facts[x].detected_type in ("nominal_categorical", "text")
               and facts[x].unique >= 20)
    t_low = target.lower()
    leak = sum(1 for x in features if t_low in x.lower() or any(w in x.lower() for w in LEAKAGE_WORDS))
    rare = smallest / n if n else None
    epv = smallest / p if p else None
    rows = [
        ("complete_rows", float(n), p >= n),
        ("class_count", float(k), k == 1),
        ("rare_class_share", rare, rare is not None and rare <= 0.25),
        ("events_per_variable", epv, epv is not None and epv < 10),
        ("id_like_features", float(id_like), id_like > 0),
        ("high_cardinality_features", float(high), high > 0),
        ("datetime_features", float(dates), dates > 0),
        ("leakage_named_features", float(leak), leak > 0),
    ]
    return spark.createDataFrame(rows, "check STRING, value DOUBLE, warn BOOLEAN")
