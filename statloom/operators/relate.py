"""Correlation and association between variables.

Pearson correlations for all pairs come from one aggregate. Spearman ranks
are average ranks computed per pair on that pair's complete rows: value
counts, an ordered running sum over the distinct values, and an equi-join
back. Contingency tables keep every combination of seen levels.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.columns import as_double, c, is_missing
from statloom.functions.distributions import chi2_sf
from statloom.functions.ordering import with_running_sums
from statloom.functions.quantiles import grouped_quantiles
from statloom.session import materialize


def _pair_stats(df: DataFrame, columns: list[str]) -> dict:
    """n and r for every unordered pair (and each column with itself)."""
    vals = {n: as_double(df, n) for n in columns}
    aggs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            x, y = vals[a], vals[b]
            aggs += [F.regr_count(y, x).alias(f"n_{i}_{j}"), F.regr_sxx(y, x).alias(f"sxx_{i}_{j}"),
                     F.regr_syy(y, x).alias(f"syy_{i}_{j}"), F.regr_sxy(y, x).alias(f"sxy_{i}_{j}")]
    r = df.agg(*aggs).collect()[0]
    out = {}
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            n = int(r[f"n_{i}_{j}"] or 0)
            sxx, syy, sxy = r[f"sxx_{i}_{j}"], r[f"syy_{i}_{j}"], r[f"sxy_{i}_{j}"]
            rho = None
            if n >= 2 and sxx and syy and sxx > 0 and syy > 0:
                rho = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
            out[(a, b)] = out[(b, a)] = (n, rho)
    return out


def pearson_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair, long form."""
    stats = _pair_stats(df, columns)
    rows = [(a, b, stats[(a, b)][0], stats[(a, b)][1]) for a in columns for b in columns]
    return df.sparkSession.createDataFrame(rows, "column_a STRING, column_b STRING, n BIGINT, r DOUBLE")


def average_ranks(values: DataFrame, col: str, rank_col: str) -> DataFrame:
    """Distinct values of ``col`` with their average rank (1-based, ties averaged)."""
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("__cnt"))
    ranked = with_running_sums(counts, [col], {"__before": F.col("__cnt")})
    return ranked.select(col, (F.col("__before") + (F.col("__cnt") + 1) / 2.0).alias(rank_col))


def spearman_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pairwise-complete Spearman rho: Pearson r of average ranks taken
    within each pair's complete rows."""
    spark = df.sparkSession
    rows = {}
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            pair = df.select(as_double(df, a).alias("x"), as_double(df, b).alias("y")) \
                .where(F.col("x").isNotNull() & F.col("y").isNotNull())
            if i == j:
                st = pair.agg(F.count(F.lit(1)), F.min("x"), F.max("x")).collect()[0]
                n = int(st[0])
                rho = 1.0 if n >= 2 and st[1] != st[2] else None
            else:
                pair = pair.cache()
                rx = average_ranks(pair, "x", "rx")
                ry = average_ranks(pair, "y", "ry")
                joined = pair.join(rx, "x").join(ry, "y")
                n, rho = _pair_stats(joined, ["rx", "ry"])[("rx", "ry")]
                pair.unpersist()
            rows[(a, b)] = rows[(b, a)] = (n, rho)
    data = [(a, b, rows[(a, b)][0], rows[(a, b)][1]) for a in columns for b in columns]
    return spark.createDataFrame(data, "column_a STRING, column_b STRING, n BIGINT, rho DOUBLE")


def correlation_pairs(df: DataFrame, columns: list[str], threshold: float = 0.8) -> DataFrame:
    """Distinct pairs with a defined r, ranked by |r| (ties by column order)."""
    stats = _pair_stats(df, columns)
    rows = []
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            n, r = stats[(a, b)]
            if r is None:
                continue
            direction = "positive" if r > 0 else "negative" if r < 0 else "none"
            strength = None
            if abs(r) >= threshold:
                strength = "strong positive" if r > 0 else "strong negative"
            rows.append([a, b, n, r, abs(r), direction, strength])
    order = {n: k for k, n in enumerate(columns)}
    rows.sort(key=lambda t: (-t[4], order[t[0]], order[t[1]]))
    for k, t in enumerate(rows):
        t.append(k + 1)
    return df.sparkSession.createDataFrame(
        [tuple(t) for t in rows], "column_a STRING, column_b STRING, complete_rows BIGINT, r DOUBLE, "
                                  "abs_r DOUBLE, direction STRING, strength STRING, rank INT")


def numeric_by_level(df: DataFrame, numeric: str, level: str) -> DataFrame:
    """count, mean, interpolated median, sample std, min and max of a numeric
    column within each level (rows missing either are dropped)."""
    sub = df.select(c(level).alias("level"), as_double(df, numeric).alias("x")) \
        .where(F.col("level").isNotNull() & F.col("x").isNotNull())
    stats = sub.groupBy("level").agg(F.count(F.lit(1)).alias("row_count"), F.avg("x").alias("mean"),
                                     F.stddev_samp("x").alias("std"), F.min("x").alias("min"),
                                     F.max("x").alias("max"))
    med = grouped_quantiles(sub, ["level"], ["x"], [0.5]).select("level", F.col("value").alias("median"))
    out = stats.join(med, "level", "left")
    return out.select(F.col("level").alias(level), "row_count", "mean", "median", "std", "min", "max")


def event_rate_by_level(df: DataFrame, target: str, level: str, positive) -> DataFrame:
    sub = df.where(~is_missing(df, target) & ~is_missing(df, level))
    out = sub.groupBy(c(level).alias(level)).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(c(target) == F.lit(positive)).alias("event_count"))
    return out.withColumn("event_rate", F.col("event_count") / F.col("row_count"))


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts, row % and column % for every combination of seen levels."""
    sub = df.select(c(row).alias("a"), c(col).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    cells = sub.groupBy("a", "b").agg(F.count(F.lit(1)).alias("count"))
    grid = cells.select("a").distinct().crossJoin(cells.select("b").distinct())  # as many rows as the result has
    full = grid.join(cells, ["a", "b"], "left").fillna(0, subset=["count"])
    wa, wb = Window.partitionBy("a"), Window.partitionBy("b")
    full = full.withColumn("row_pct", 100.0 * F.col("count") / F.sum("count").over(wa)) \
        .withColumn("col_pct", 100.0 * F.col("count") / F.sum("count").over(wb))
    return full.select(F.col("a").alias(row), F.col("b").alias(col), F.col("count").cast("long"),
                       "row_pct", "col_pct")


def chi_square_test(df: DataFrame, row: str, col: str) -> tuple[float | None, int | None, float | None]:
    """Pearson chi-square of independence over all level combinations, with
    Yates' continuity correction when dof = 1."""
    sub = df.select(c(row).alias("a"), c(col).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    cells = materialize(sub.groupBy("a", "b").agg(F.count(F.lit(1)).alias("o")))
    rows, columns = (cells.groupBy(side).agg(F.sum("o").alias(f"n{side}")) for side in ("a", "b"))
    ka, kb = rows.count(), columns.count()
    if ka < 2 or kb < 2:
        return None, None, None
    dof = (ka - 1) * (kb - 1)
    if dof == 1:
        grid = rows.crossJoin(columns).join(cells, ["a", "b"], "left").fillna(0, subset=["o"]).collect()
        n = sum(r["o"] for r in grid)
        expected = [r["na"] * r["nb"] / n for r in grid]
        stat = sum(max(abs(r["o"] - e) - 0.5, 0.0) ** 2 / e for r, e in zip(grid, expected))
    else:
        # An empty cell adds what was expected there, so all of them add n less what was expected in the others.
        n = cells.agg(F.sum("o")).first()[0]
        e = F.col("na") * F.col("nb") / F.lit(float(n))
        stat, expected = cells.join(rows, "a").join(columns, "b").agg(F.sum((F.col("o") - e) ** 2 / e), F.sum(e)).first()
        stat += max(n - expected, 0.0) if cells.count() < ka * kb else 0.0
    return float(stat), dof, chi2_sf(float(stat), dof)


def datetime_numeric_range(dt: "F.Column", value: "F.Column", df: DataFrame) -> DataFrame:
    sub = df.select(dt.alias("t"), value.alias("v")).where(F.col("t").isNotNull() & F.col("v").isNotNull())
    return sub.agg(F.count(F.lit(1)).alias("complete_rows"), F.min("t").alias("start"), F.max("t").alias("end"))


def _signed_pairs(x, y, w) -> float:
    """Concordant minus discordant pairs among cells of weight ``w``: bit by
    bit of the rank of ``y``, cells that agree in all higher bits meet in the
    order of ``x``."""
    import numpy as np
    x, w = np.asarray(x), np.asarray(w, float)
    order = np.argsort(x, kind="stable")
    x, w = x[order], w[order]
    ranks = np.unique(np.asarray(y)[order], return_inverse=True)[1]
    total = 0.0
    for bit in range(int(ranks.max(initial=0)).bit_length()):
        group = ranks >> (bit + 1)
        at = np.argsort(group, kind="stable")
        g, xs, ws, high = group[at], x[at], w[at], (ranks[at] >> bit & 1).astype(bool)
        new_group = np.r_[True, g[1:] != g[:-1]]
        new_x = new_group | np.r_[True, xs[1:] != xs[:-1]]
        for side, sign in ((high, 1), (~high, -1)):
            before = np.r_[0.0, np.cumsum(np.where(side, 0.0, ws))[:-1]]
            lower = before[new_x][np.cumsum(new_x) - 1] - before[new_group][np.cumsum(new_group) - 1]
            total += sign * float((lower * ws)[side].sum())
    return total


def _range_of(by: str, cuts: list[float]) -> "F.Column":
    """The ordered range of a value between ``cuts``; a value that is cut
    twice or more has an odd range of its own."""
    once = sorted(set(cuts))
    alone = [v for v in once if cuts.count(v) > 1]
    below = F.size(F.filter(F.array(*map(F.lit, once)), lambda cut: cut <= F.col(by)))
    return below * 2 - F.col(by).isin(*alone).cast("int")


def kendall_tau_b(df: DataFrame, a: str, b: str) -> tuple[int, float | None]:
    """Kendall tau-b over pairwise-complete rows, exact.

    Rows collapse to distinct (x, y) cells with counts, and both columns are
    cut into ordered ranges. Pairs of cells that differ in both ranges are
    told by the counts per pair of ranges alone. Pairs within a range of x,
    and those within a range of y but not of x, are counted range by range in
    tasks. For n cells a column has about n ** 0.3 ranges, so a range stays
    fit for a task and their pairs are few. A value with more cells than a
    range should hold stands alone, and no pair within it counts.
    """
    import numpy as np
    import pandas as pd
    pair = df.select(as_double(df, a).alias("x"), as_double(df, b).alias("y")).dropna()
    cells = pair.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w")).cache()
    ranges = int(cells.count() ** 0.3) + 1
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    tied = lambda by: cells.groupBy(by).agg(F.sum("w").alias("t")).agg(
        F.sum("t"), F.sum(F.col("t").cast("double") * (F.col("t") - 1) / 2)).first()
    (n, tx), (_, ty) = tied("x"), tied("y")
    pairs = (n or 0) * ((n or 0) - 1) / 2
    if pairs <= (tx or 0) or pairs <= (ty or 0):
        cells.unpersist()
        return n or 0, None
    if a == b:
        cells.unpersist()
        return n, 1.0
    cuts = cells.agg(F.percentile_approx("x", shares), F.percentile_approx("y", shares)).first()
    placed = cells.select("*", _range_of("x", cuts[0]).alias("x_range"), _range_of("y", cuts[1]).alias("y_range"))

    def count(pdf):
        return pd.DataFrame({"s": [_signed_pairs(pdf["x"], pdf["y"], pdf["w"])]})

    within_x = placed.where("x_range % 2 = 0").select(F.lit("x").alias("of"), F.col("x_range").alias("r"), "x", "y", "w")
    within_y = placed.where("y_range % 2 = 0").groupBy(F.lit("y").alias("of"), F.col("y_range").alias("r"),
                                                       F.col("x_range").cast("double").alias("x"), "y").agg(F.sum("w").alias("w"))
    near = within_x.unionByName(within_y).groupBy("of", "r").applyInPandas(count, "s DOUBLE").agg(F.sum("s")).first()[0]
    far = placed.groupBy("x_range", "y_range").agg(F.sum("w").alias("w")).toPandas()
    cells.unpersist()
    total = (near or 0.0) + _signed_pairs(far["x_range"], far["y_range"], far["w"])
    return n, float(total / np.sqrt(pairs - tx) / np.sqrt(pairs - ty))


def kendall_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pairwise-complete Kendall tau-b for every ordered pair."""
    out = {}
    for i, a in enumerate(columns):
        for b in columns[i:]:
            out[(a, b)] = out[(b, a)] = kendall_tau_b(df, a, b)
    rows = [(a, b, out[(a, b)][0], out[(a, b)][1]) for a in columns for b in columns]
    return df.sparkSession.createDataFrame(rows, "column_a STRING, column_b STRING, n BIGINT, tau_b DOUBLE")
