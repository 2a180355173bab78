"""Variable transformations that append a column.

A step is validated with one aggregate before it is applied: a name that
already exists, or any non-missing value outside the method's domain,
rejects the whole step, because Spark itself would return NULL or NaN for
such values silently. Missing inputs give missing outputs.

Box-Cox and Yeo-Johnson lambdas are maximum-likelihood estimates found by
evaluating the profile log-likelihood for many lambdas in one aggregate
pass and narrowing the bracket pass by pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import as_double, c, is_missing

LAMBDA_RANGE = (-5.0, 5.0)


@dataclass
class TransformLog:
    method: str
    source_columns: list[str]
    new_column: str
    status: str
    parameters: dict = field(default_factory=dict)
    new_missing: int | None = None
    reason: str = ""


def default_name(method: str, columns: list[str], power: int | None = None) -> str:
    a = columns[0]
    return {
        "log": f"{a}_log", "log1p": f"{a}_log1p", "sqrt": f"{a}_sqrt", "cube_root": f"{a}_cuberoot",
        "reciprocal": f"{a}_reciprocal", "square": f"{a}_squared", "boxcox": f"{a}_boxcox",
        "yeojohnson": f"{a}_yeojohnson", "power": f"{a}_power_{power}",
        "interaction": f"{a}_x_{columns[-1]}_interaction", "ratio": f"{a}_over_{columns[-1]}_ratio",
    }[method]


def _violation(method: str, x: Column, y: Column | None) -> Column:
    if method == "log":
        return x <= 0
    if method == "log1p":
        return x <= -1
    if method == "sqrt":
        return x < 0
    if method == "reciprocal":
        return x == 0
    if method == "ratio":
        return y == 0
    if method == "boxcox":
        return x <= 0
    return F.lit(False)


def transform_expr(method: str, x: Column, y: Column | None, power: int | None, lam: float | None) -> Column:
    if method == "log":
        return F.log(x)
    if method == "log1p":
        return F.log1p(x)
    if method == "sqrt":
        return F.sqrt(x)
    if method == "cube_root":
        return F.cbrt(x)
    if method == "reciprocal":
        return F.lit(1.0) / x
    if method == "square":
        return x * x
    if method == "power":
        return F.pow(x, F.lit(float(power)))
    if method == "interaction":
        return x * y
    if method == "ratio":
        return x / y
    if method == "boxcox":
        return boxcox_expr(x, lam)
    if method == "yeojohnson":
        return yeojohnson_expr(x, lam)
    raise ValueError(f"unknown transformation {method}")


def apply_transform(df: DataFrame, method: str, columns: list[str], new_column: str | None = None,
                    power: int | None = None) -> tuple[DataFrame, TransformLog]:
    """Append one transformed column, or reject the whole step."""
    if method == "power" and (power is None or power < 2):
        raise ValueError("power must be at least 2")
    name = new_column or default_name(method, columns, power)
    log = TransformLog(method, list(columns), name, "rejected", {"power": power} if power else {})
    if name in df.columns:
        log.reason = "column exists"
        return df, log
    x = as_double(df, columns[0])
    y = as_double(df, columns[1]) if len(columns) > 1 else None
    checks = [F.count_if(x.isNotNull() & (y.isNotNull() if y is not None else F.lit(True))
                         & _violation(method, x, y)).alias("bad")]
    lam = None
    if method in ("boxcox", "yeojohnson"):
        checks += [F.min(x).alias("lo"), F.max(x).alias("hi")]
    facts = df.agg(*checks).collect()[0]
    if facts["bad"]:
        log.reason = "value outside the domain"
        return df, log
    if method in ("boxcox", "yeojohnson"):
        if facts["lo"] is None or facts["lo"] == facts["hi"]:
            log.reason = "fewer than two distinct values"
            return df, log
        lam = fit_power_lambda(df, columns[0], method)
        log.parameters = {"lambda": lam}
    missing_in = x.isNull() | (y.isNull() if y is not None else F.lit(False))
    out = df.withColumn(name, F.when(missing_in, F.lit(None).cast("double"))
                        .otherwise(transform_expr(method, x, y, power, lam)))
    log.status = "applied"
    log.new_missing = int(out.agg(F.count_if(c(name).isNull() | F.isnan(c(name)))).collect()[0][0])
    return out, log


def boxcox_expr(x: Column, lam: float) -> Column:
    if abs(lam) < 1e-12:
        return F.log(x)
    return (F.pow(x, F.lit(lam)) - F.lit(1.0)) / F.lit(lam)


def yeojohnson_expr(x: Column, lam: float) -> Column:
    pos = F.log1p(x) if abs(lam) < 1e-12 else (F.pow(x + F.lit(1.0), F.lit(lam)) - 1.0) / F.lit(lam)
    neg = -F.log1p(-x) if abs(lam - 2) < 1e-12 else \
        -(F.pow(-x + F.lit(1.0), F.lit(2.0 - lam)) - 1.0) / F.lit(2.0 - lam)
    return F.when(x >= 0, pos).otherwise(neg)


def _np_transform(method: str, x, lam: float):
    import numpy as np
    if method == "boxcox":
        return np.log(x) if abs(lam) < 1e-12 else (np.power(x, lam) - 1.0) / lam
    out = np.empty_like(x)
    pos = x >= 0
    xp, xn = x[pos], x[~pos]
    out[pos] = np.log1p(xp) if abs(lam) < 1e-12 else (np.power(xp + 1.0, lam) - 1.0) / lam
    out[~pos] = -np.log1p(-xn) if abs(lam - 2) < 1e-12 else \
        -(np.power(-xn + 1.0, 2.0 - lam) - 1.0) / (2.0 - lam)
    return out


def _grid_sums(table: DataFrame, method: str, lams: list[float], ref: float) -> tuple[list[float], list[float]]:
    """Weighted sums of y and y^2 over the distinct values for every lambda,
    with y shifted by the transformed reference value for conditioning.
    Each task scores its slice of values for the whole grid with NumPy."""
    import numpy as np
    import pandas as pd

    def score(batches):
        s1 = np.zeros(len(lams))
        s2 = np.zeros(len(lams))
        for pdf in batches:
            x = pdf["x"].to_numpy(dtype=float)
            w = pdf["w"].to_numpy(dtype=float)
            for k, lam in enumerate(lams):
                shift = _np_transform(method, np.array([ref]), lam)[0]
                y = _np_transform(method, x, lam) - shift
                s1[k] += float(np.dot(w, y))
                s2[k] += float(np.dot(w, y * y))
        yield pd.DataFrame({"k": np.arange(len(lams)), "s1": s1, "s2": s2})

    parts = table.mapInPandas(score, "k LONG, s1 DOUBLE, s2 DOUBLE")
    rows = parts.groupBy("k").agg(F.sum("s1").alias("s1"), F.sum("s2").alias("s2")).collect()
    s1 = [0.0] * len(lams)
    s2 = [0.0] * len(lams)
    for r in rows:
        s1[r["k"]], s2[r["k"]] = r["s1"], r["s2"]
    return s1, s2


def fit_power_lambda(df: DataFrame, column: str, method: str, passes: int = 5) -> float:
    """Maximum-likelihood lambda in [-5, 5] of the normal profile log-likelihood.

    Box-Cox: (lambda - 1) sum(ln x) - (n / 2) ln var_pop(y).
    Yeo-Johnson: (lambda - 1) sum(sign(x) ln(|x| + 1)) - (n / 2) ln var_pop(y).

    The likelihood depends only on the distinct values and their counts, so
    the values are counted once; every pass scores a grid of lambdas over
    that table in one job and narrows the bracket around the best one, and a
    parabola through the last three points gives the final estimate.
    """
    from statloom.session import materialize
    x = as_double(df, column)
    distinct = df.select(x.alias("x")).where(F.col("x").isNotNull()) \
        .groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    distinct = materialize(distinct)
    xc = F.col("x")
    jac = F.log(xc) if method == "boxcox" else F.signum(xc) * F.log1p(F.abs(xc))
    base = distinct.agg(F.sum("w").alias("n"), F.sum(F.col("w") * jac).alias("j"),
                        F.min("x").alias("ref")).collect()[0]
    n, j, ref = int(base["n"]), float(base["j"]), float(base["ref"])

    def loglik(lams):
        s1, s2 = _grid_sums(distinct, method, lams, ref)
        out = []
        for lam, a, b in zip(lams, s1, s2):
            v = b / n - (a / n) ** 2
            out.append(-math.inf if not v > 0 or math.isinf(v) else (lam - 1) * j - n / 2 * math.log(v))
        return out

    lo, hi = LAMBDA_RANGE
    points = 101
    best, step, scores, lams = 0.0, 0.0, [], []
    for _ in range(passes):
        step = (hi - lo) / (points - 1)
        lams = [lo + k * step for k in range(points)]
        scores = loglik(lams)
        kbest = max(range(points), key=lambda k: (scores[k], -abs(lams[k])))
        best = lams[kbest]
        if 0 < kbest < points - 1:
            y0, y1, y2 = scores[kbest - 1], scores[kbest], scores[kbest + 1]
            denom = y0 - 2 * y1 + y2
            if denom < 0 and all(math.isfinite(v) for v in (y0, y1, y2)):
                best = best + 0.5 * step * (y0 - y2) / denom
        lo, hi = max(LAMBDA_RANGE[0], lams[kbest] - step), min(LAMBDA_RANGE[1], lams[kbest] + step)
        points = 21
    distinct.unpersist()
    return min(max(best, LAMBDA_RANGE[0]), LAMBDA_RANGE[1])


def inverse_expr(method: str, y: Column, parameters: dict | None = None) -> Column:
    """Original-scale values from transformed ones; only invertible methods."""
    parameters = parameters or {}
    if method == "log":
        return F.exp(y)
    if method == "log1p":
        return F.expm1(y)
    if method == "sqrt":
        return y * y
    if method == "cube_root":
        return y * y * y
    if method == "boxcox":
        lam = float(parameters["lambda"])
        if abs(lam) < 1e-12:
            return F.exp(y)
        return F.pow(F.lit(lam) * y + F.lit(1.0), F.lit(1.0 / lam))
    if method == "yeojohnson":
        lam = float(parameters["lambda"])
        pos = F.expm1(y) if abs(lam) < 1e-12 else F.pow(F.lit(lam) * y + 1.0, F.lit(1.0 / lam)) - 1.0
        neg = -F.expm1(-y) if abs(lam - 2) < 1e-12 else \
            F.lit(1.0) - F.pow(F.lit(-(2.0 - lam)) * y + 1.0, F.lit(1.0 / (2.0 - lam)))
        return F.when(y >= 0, pos).otherwise(neg)
    raise ValueError(f"no inverse for transformation {method}")


INVERTIBLE = ("log", "log1p", "sqrt", "cube_root", "boxcox", "yeojohnson")


def inverse_available(method: str) -> bool:
    return method in INVERTIBLE


def transform_log_frame(spark, logs: list[TransformLog]) -> DataFrame:
    data = [(i + 1, lg.method, lg.new_column, lg.status, lg.new_missing) for i, lg in enumerate(logs)]
    return spark.createDataFrame(data, "step INT, method STRING, new_column STRING, status STRING, new_missing BIGINT")


def restore_original(df: DataFrame, method_col: str, value_col: str, parameters: dict[str, dict],
                     out_col: str = "restored") -> DataFrame:
    """Invert each row's transformation, chosen by its method column."""
    restored = None
    for method, params in parameters.items():
        inv = inverse_expr(method, c(value_col), params)
        cond = c(method_col) == F.lit(method)
        restored = F.when(cond, inv) if restored is None else restored.when(cond, inv)
    return df.withColumn(out_col, restored)


def suggest_transformations(df: DataFrame, table_name: str) -> list[tuple]:
    """A transformation family for every numeric column, from missingness,
    distinct values, sign, bias-corrected skewness and the IQR outlier share
    (strictly outside q1 - 1.5 IQR, q3 + 1.5 IQR). First rule that holds."""
    from statloom.functions.columns import is_numeric_type
    from statloom.functions.quantiles import quantiles
    from statloom.operators.profile import corrected_skewness, gather_facts
    numeric = [n for n in df.columns if is_numeric_type(df.schema[n].dataType)]
    facts = {f.name: f for f in gather_facts(df, numeric)}
    qs = quantiles(df, numeric, [0.25, 0.75])
    checks = []
    for i, n in enumerate(numeric):
        q1, q3 = qs[n]
        x = as_double(df, n)
        if q1 is None:
            checks.append(F.lit(0).alias(f"o{i}"))
        else:
            iqr = q3 - q1
            checks.append(F.count_if((x < q1 - 1.5 * iqr) | (x > q3 + 1.5 * iqr)).alias(f"o{i}"))
        checks += [F.count_if(x < 0).alias(f"neg{i}"), F.count_if(x == 0).alias(f"zero{i}")]
    r = df.agg(*checks).collect()[0]
    rows = []
    for i, n in enumerate(numeric):
        f = facts[n]
        nn = f.numeric_values
        skew = corrected_skewness(nn, f.g1, f.var_pop) if nn >= 3 else 0.0
        skew = 0.0 if skew is None else skew
        rate = r[f"o{i}"] / nn if nn else None
        neg, zero = r[f"neg{i}"], r[f"zero{i}"]
        if nn == 0:
            rule = "all_missing"
        elif f.unique <= 5:
            rule = "few_values"
        elif neg == 0 and f.whole_values / nn >= 0.95 and f.max is not None and f.max <= 100 and skew >= 1:
            rule = "count_like"
        elif neg > 0 and abs(skew) >= 1:
            rule = "negative_skewed"
        elif zero > 0 and skew >= 1:
            rule = "zero_skewed"
        elif neg == 0 and zero == 0 and abs(skew) >= 1:
            rule = "positive_skewed"
        elif rate is not None and rate >= 0.05:
            rule = "outlier_heavy"
        elif abs(skew) <= 0.5:
            rule = "near_symmetric"
        else:
            rule = "mild"
        rows.append((table_name, n, nn, skew, rate, rule))
    return rows
