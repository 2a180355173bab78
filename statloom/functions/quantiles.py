"""Exact interpolated quantiles that stay bounded at any scale.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task's memory, which breaks on a large continuous column. Here the exact
answer is found in two passes instead:

1. ``percentile_approx`` brackets the two ranks that the linear
   interpolation needs (ranks ``floor(p (n - 1))`` and the next one, the
   same rule as pandas and DuckDB ``quantile_cont``);
2. one scan counts the values below each bracket and the multiplicity of
   each distinct value inside it, with map-side partial aggregation, and a
   small window per bracket picks the exact ranks.

Only values inside a bracket (a ~1/accuracy share of a group) are ever
sorted together. A bracket the sketch missed (its guarantee failing) falls
back to Spark's exact ``percentile`` for that group and column only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.columns import as_double

ACCURACY = 10000
MARGIN = 4.0 / ACCURACY
# Groups up to this many values use Spark's exact ``percentile`` directly:
# its per-group value map stays small enough for one task.
DIRECT_LIMIT = 2_000_000


def _bracket_probs(p: float) -> tuple[float, float]:
    return max(0.0, p - MARGIN), min(1.0, p + MARGIN)


def grouped_quantiles(df: DataFrame, group_cols: list[str], value_cols: list[str],
                      probs: list[float], values: dict[str, Column] | None = None) -> DataFrame:
    """Exact linear-interpolated quantiles per group, column and probability.

    Returns a DataFrame with the group columns plus ``column``, ``p_index``,
    ``prob``, ``n`` (non-missing count) and ``value`` (NULL when n = 0).
    NaN counts as missing. ``values`` may map a column name to a custom
    DOUBLE expression (for example a filled or derived value).
    """
    values = values or {}
    g = [F.col(x) for x in group_cols]
    vexpr = {name: (values[name] if name in values else as_double(df, name)).alias(f"__v{i}")
             for i, name in enumerate(value_cols)}
    base = df.select(*g, *vexpr.values())
    vnames = {name: f"__v{i}" for i, name in enumerate(value_cols)}

    counts = [F.count(F.col(v)).alias(f"{v}_n") for v in vnames.values()]
    sizes = (base.groupBy(*g).agg(*counts) if group_cols else base.agg(*counts))
    largest = sizes.agg(*[F.max(f"{v}_n") for v in vnames.values()]).collect()[0]
    if max((x or 0) for x in largest) <= DIRECT_LIMIT:
        return _direct(base, group_cols, vnames, probs)

    # Pass 1: counts and sketch brackets.
    aggs = []
    for name, v in vnames.items():
        aggs.append(F.count(F.col(v)).alias(f"{v}_n"))
        flat = []
        for p in probs:
            flat.extend(_bracket_probs(p))
        aggs.append(F.percentile_approx(F.col(v), flat, ACCURACY).alias(f"{v}_b"))
    if group_cols:
        sketch = base.groupBy(*g).agg(*aggs)
    else:
        sketch = base.agg(*aggs)
    rows = []
    for name, v in vnames.items():
        for i, p in enumerate(probs):
            rows.append(F.struct(
                F.lit(name).alias("column"), F.lit(i).alias("p_index"), F.lit(float(p)).alias("prob"),
                F.col(f"{v}_n").alias("n"),
                F.col(f"{v}_b")[2 * i].cast("double").alias("lo"),
                F.col(f"{v}_b")[2 * i + 1].cast("double").alias("hi")))
    brackets = sketch.select(*g, F.explode(F.array(*rows)).alias("b")).select(*g, "b.*")
    brackets = brackets.withColumn("pos", F.col("prob") * (F.col("n") - 1)) \
        .withColumn("k0", F.floor(F.col("pos")).cast("long")) \
        .withColumn("k1", F.least(F.col("k0") + 1, F.col("n") - 1))
    brackets = brackets.cache()

    # Pass 2: below-bracket counts and in-bracket multiplicities.
    elems = []
    for name, v in vnames.items():
        for i, _ in enumerate(probs):
            elems.append(F.struct(F.lit(name).alias("column"), F.lit(i).alias("p_index"),
                                  F.col(v).alias("x")))
    long = base.select(*g, F.explode(F.array(*elems)).alias("e")).select(*g, "e.*") \
        .where(F.col("x").isNotNull())
    keys = group_cols + ["column", "p_index"]
    joined = long.join(_small(brackets.select(*keys, "lo", "hi")), on=keys, how="inner") \
        .where(F.col("x") <= F.col("hi"))
    counted = joined.groupBy(*keys, F.when(F.col("x") < F.col("lo"), F.lit(None))
                             .otherwise(F.col("x")).alias("x")).agg(F.count(F.lit(1)).alias("cnt"))
    below = counted.where(F.col("x").isNull()).select(*keys, F.col("cnt").alias("below"))
    inside = counted.where(F.col("x").isNotNull())
    w = Window.partitionBy(*keys).orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("cum", F.sum("cnt").over(w))
    info = brackets.join(below, on=keys, how="left").fillna(0, subset=["below"])
    ranked = inside.join(info.select(*keys, "below", "k0", "k1", "pos", "n", "prob"), on=keys)
    ranked = ranked.withColumn("start", F.col("below") + F.col("cum") - F.col("cnt")) \
        .withColumn("end", F.col("below") + F.col("cum"))  # ranks [start, end)
    picked = ranked.groupBy(*keys).agg(
        F.min(F.when((F.col("k0") >= F.col("start")) & (F.col("k0") < F.col("end")), F.col("x"))).alias("v0"),
        F.min(F.when((F.col("k1") >= F.col("start")) & (F.col("k1") < F.col("end")), F.col("x"))).alias("v1"))
    out = info.join(picked, on=keys, how="left")
    out = out.withColumn("value", F.when(F.col("n") > 0, F.col("v0") + (F.col("pos") - F.col("k0")) *
                                         (F.col("v1") - F.col("v0"))))
    out = out.select(*g, "column", "p_index", "prob", "n", "value").cache()
    failed = out.where((F.col("n") > 0) & (F.col("value").isNull()))
    if failed.limit(1).count() == 0:
        brackets.unpersist()
        return out
    # Rare: the sketch missed a rank. Recompute those groups and columns exactly.
    fixes = _exact_fallback(base, group_cols, vnames, probs, failed.select(*g, "column").distinct())
    good = out.join(failed.select(*keys), on=keys, how="left_anti")
    return good.unionByName(fixes)


def _direct(base: DataFrame, group_cols: list[str], vnames: dict, probs: list[float]) -> DataFrame:
    """Exact percentiles in one aggregate, for groups of bounded size."""
    g = [F.col(x) for x in group_cols]
    aggs = []
    for name, v in vnames.items():
        aggs += [F.count(F.col(v)).alias(f"{v}_n"),
                 F.percentile(F.col(v), [float(p) for p in probs]).alias(f"{v}_q")]
    res = base.groupBy(*g).agg(*aggs) if group_cols else base.agg(*aggs)
    elems = []
    for name, v in vnames.items():
        for i, p in enumerate(probs):
            elems.append(F.struct(F.lit(name).alias("column"), F.lit(i).alias("p_index"),
                                  F.lit(float(p)).alias("prob"), F.col(f"{v}_n").alias("n"),
                                  F.when(F.col(f"{v}_n") > 0, F.col(f"{v}_q")[i]).alias("value")))
    return res.select(*g, F.explode(F.array(*elems)).alias("e")).select(*g, "e.*")


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a bracket table: its size is groups x columns x probabilities."""
    return F.broadcast(df)


def _exact_fallback(base, group_cols, vnames, probs, which) -> DataFrame:
    g = [F.col(x) for x in group_cols]
    parts = []
    for name, v in vnames.items():
        sub = base.join(which.where(F.col("column") == name).drop("column"), on=group_cols, how="inner") \
            if group_cols else base
        agg = [F.count(F.col(v)).alias("n"), F.percentile(F.col(v), [float(p) for p in probs]).alias("q")]
        res = sub.groupBy(*g).agg(*agg) if group_cols else sub.agg(*agg)
        res = res.select(*g, "n", F.posexplode("q").alias("p_index", "value"))
        res = res.withColumn("column", F.lit(name)).withColumn(
            "prob", F.array(*[F.lit(float(p)) for p in probs])[F.col("p_index")])
        parts.append(res.select(*g, "column", F.col("p_index").cast("int"), "prob", "n", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quantiles(df: DataFrame, value_cols: list[str], probs: list[float],
              values: dict[str, Column] | None = None) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of whole columns: {column: [q per prob]}."""
    if not value_cols:
        return {}
    rows = grouped_quantiles(df, [], value_cols, probs, values).collect()
    out: dict[str, list[float | None]] = {name: [None] * len(probs) for name in value_cols}
    for r in rows:
        out[r["column"]][r["p_index"]] = r["value"]
    return out


def medians(df: DataFrame, value_cols: list[str], values: dict[str, Column] | None = None) -> dict[str, float | None]:
    q = quantiles(df, value_cols, [0.5], values)
    return {k: v[0] for k, v in q.items()}
