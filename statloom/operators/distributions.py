"""Distribution tables: histograms, box statistics, kernel densities,
value counts, daily counts, rolling means and trend lines.

Where a result needs a global row order (rolling means, ranks) it uses
:func:`statloom.functions.ordering.with_position`, never a window without
a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.columns import as_double, c
from statloom.functions.ordering import with_position
from statloom.functions.quantiles import grouped_quantiles


def histogram(df: DataFrame, column: str, bins: int = 20, group: str | None = None,
              all_label: str = "all") -> DataFrame:
    """Equal-width bins from the overall min to max: [lower, upper), the last
    bin closed. Rows per group (and for all rows), empty bins with count 0."""
    x = as_double(df, column)
    base = df.select(x.alias("x"), (c(group).cast("string") if group else F.lit(None).cast("string")).alias("g")) \
        .where(F.col("x").isNotNull())
    lo, hi = base.agg(F.min("x"), F.max("x")).collect()[0]
    spark = df.sparkSession
    schema = "group_value STRING, bin INT, lower DOUBLE, upper DOUBLE, count BIGINT"
    if lo is None:
        return spark.createDataFrame([], schema)
    width = (hi - lo) / bins
    edges = [lo + k * width for k in range(bins)] + [hi]
    b = bin_index(F.col("x"), edges)
    counts = base.select(b.alias("bin"), "g")
    groups = [F.struct(F.lit(all_label).alias("g"), F.col("bin"))]
    if group:
        groups.append(F.struct(F.col("g"), F.col("bin")))
    long = counts.select(F.explode(F.array(*groups)).alias("e")).select("e.*").where(F.col("g").isNotNull())
    agg = long.groupBy("g", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid_bins = F.array(*[F.struct(F.lit(k + 1).alias("bin"), F.lit(edges[k]).alias("lower"),
                                   F.lit(edges[k + 1]).alias("upper")) for k in range(bins)])
    levels = agg.select("g").distinct()
    grid = levels.select("g", F.explode(grid_bins).alias("e")).select("g", "e.*")
    out = grid.join(agg, ["g", "bin"], "left").fillna(0, subset=["count"])
    return out.select(F.col("g").alias("group_value"), F.col("bin").cast("int"), "lower", "upper",
                      F.col("count").cast("long"))


def bin_index(x: Column, edges: list[float]) -> Column:
    """1-based bin of x for the given edges: [e_k, e_k+1), the last closed."""
    n = len(edges) - 1
    b = F.lit(1)
    for k in range(1, n):
        b = b + (x >= F.lit(edges[k])).cast("int")
    return b


def box_stats(df: DataFrame, value: str, group: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per level."""
    sub = df.select(c(group).alias("g"), as_double(df, value).alias("x")) \
        .where(F.col("g").isNotNull() & F.col("x").isNotNull())
    q = grouped_quantiles(sub, ["g"], ["x"], [0.25, 0.5, 0.75])
    qw = q.groupBy("g").pivot("p_index", [0, 1, 2]).agg(F.first("value"))
    qw = qw.select("g", F.col("0").alias("q1"), F.col("1").alias("median"), F.col("2").alias("q3"))
    qw = qw.withColumn("iqr", F.col("q3") - F.col("q1")) \
        .withColumn("lf", F.col("q1") - 1.5 * F.col("iqr")).withColumn("uf", F.col("q3") + 1.5 * F.col("iqr"))
    joined = sub.join(F.broadcast(qw), "g")
    stats = joined.groupBy("g").agg(
        F.min(F.when(F.col("x") >= F.col("lf"), F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= F.col("uf"), F.col("x"))).alias("upper_whisker"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"))
    joined2 = sub.join(F.broadcast(stats.select("g", "lower_whisker", "upper_whisker")), "g")
    outl = joined2.groupBy("g").agg(F.count_if((F.col("x") < F.col("lower_whisker")) |
                                               (F.col("x") > F.col("upper_whisker"))).alias("outlier_count"))
    out = stats.join(outl, "g")
    return out.select(F.col("g").alias(group), "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      F.col("outlier_count").cast("long"))


def kernel_density(df: DataFrame, value: str, group: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density per level on an even grid from the level's
    min to max; bandwidth = sample std * n^(-1/5)."""
    sub = df.select(c(group).alias("g"), as_double(df, value).alias("v")) \
        .where(F.col("g").isNotNull() & F.col("v").isNotNull())
    stats = sub.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
                                 F.min("v").alias("lo"), F.max("v").alias("hi")) \
        .where((F.col("n") >= 2) & (F.col("sd") > 0)) \
        .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid = F.explode(F.array(*[F.lit(k) for k in range(points)])).alias("k")
    # Each value meets the level's grid points: a fixed fan-out of `points`.
    joined = sub.join(F.broadcast(stats), "g").select("g", "v", "n", "h", "lo", "hi", grid)
    xg = F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("k") / F.lit(points - 1)
    z = (xg - F.col("v")) / F.col("h")
    kern = F.exp(-z * z / 2) / (F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5))
    dens = joined.groupBy("g", "k").agg(F.avg(kern).alias("density"), F.first(xg).alias("x"))
    return dens.select(F.col("g").alias(group), (F.col("k") + 1).cast("int").alias("point"), "x", "density")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Non-missing values as stored: count, share, rank (count desc, value)."""
    sub = df.where(c(column).isNotNull())
    counts = sub.groupBy(c(column).alias("v")).agg(F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn("neg", -F.col("count"))
    ranked = with_position(counts, ["neg", "v"], out_col="pos")
    tot = sub.count()
    return ranked.select(F.col("v").alias(column), F.col("count").cast("long"),
                         (F.col("count") / F.lit(float(tot))).alias("share"),
                         (F.col("pos") + 1).cast("int").alias("rank"))


def daily_counts(df: DataFrame, ts: str) -> DataFrame:
    return df.where(c(ts).isNotNull()).groupBy(F.to_date(c(ts)).alias("day")) \
        .agg(F.count(F.lit(1)).alias("count"))


def rolling_mean(df: DataFrame, value: str, order_cols: list[str], keep_cols: list[str], window: int,
                 block_rows: int = 1_000_000) -> DataFrame:
    """Trailing mean over the current row and up to ``window - 1`` earlier rows
    in ``order_cols`` order (ties broken by the later order columns).

    Rows get a global position; blocks of ``block_rows`` consecutive
    positions are windowed independently, each also holding copies of the
    last ``window - 1`` rows of the previous block, so no window spans tasks.
    """
    if window < 1:
        raise ValueError("window must be positive")
    sub = df.where(c(value).isNotNull()).select(*[c(x) for x in keep_cols], as_double(df, value).alias("__v"),
                                                  *[c(x).alias(f"__o{i}") for i, x in enumerate(order_cols)])
    n = sub.count()
    if n < max(2, window):
        return df.sparkSession.createDataFrame([], sub.drop("__v", *[f"__o{i}" for i in range(len(order_cols))])
                                               .schema.add("rolling_mean", "double"))
    block_rows = max(block_rows, window)
    pos = with_position(sub, [f"__o{i}" for i in range(len(order_cols))], out_col="__pos")
    blk = (F.col("__pos") / F.lit(block_rows)).cast("long")
    carry = (F.col("__pos") % F.lit(block_rows)) >= F.lit(block_rows - (window - 1))
    copies = F.array(F.struct(blk.alias("__blk"), F.lit(False).alias("__copy")),
                     F.struct((blk + 1).alias("__blk"), F.lit(True).alias("__copy")))
    own_only = F.array(F.struct(blk.alias("__blk"), F.lit(False).alias("__copy")))
    exploded = pos.withColumn("__e", F.explode(F.when(carry & F.lit(window > 1), copies).otherwise(own_only))) \
        .select("*", "__e.__blk", "__e.__copy").drop("__e")
    w = Window.partitionBy("__blk").orderBy("__pos").rowsBetween(-(window - 1), 0)
    out = exploded.withColumn("rolling_mean", F.avg("__v").over(w)).where(~F.col("__copy"))
    return out.select(*[c(x) for x in keep_cols], "rolling_mean")


def trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    xv, yv = as_double(df, x), as_double(df, y)
    agg = df.agg(F.regr_count(yv, xv).alias("n"), F.regr_slope(yv, xv).alias("slope"),
                 F.regr_intercept(yv, xv).alias("intercept"), F.regr_r2(yv, xv).alias("r2"))
    ok = F.col("n") >= 3
    return agg.select(F.col("n").cast("long"), F.when(ok, F.col("slope")).alias("slope"),
                      F.when(ok, F.col("intercept")).alias("intercept"), F.when(ok, F.col("r2")).alias("r2"))
