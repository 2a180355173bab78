"""Global order without a single-partition window.

``Window.orderBy`` with no ``partitionBy`` moves every row into one task.
Instead Spark deals the rows to partitions by ranges of the order columns and
sorts each. A row's place in its partition, plus what the partitions before it
hold (one number per partition), is its place in the table. The answer is exact
whatever the ranges are; they only balance the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.columns import c
from statloom.session import materialize

#: Spark's row numbers hold the partition above these bits and the place in it below.
PLACE_BITS = 33


def md5_key(prefix: str, id_col: Column) -> Column:
    """md5 hex of ``prefix || id``: a seeded, partition-independent order key."""
    return F.md5(F.concat(F.lit(prefix), id_col.cast("string")))


def _in_ranges(df: DataFrame, order_cols: list[str], ranges: int | None) -> DataFrame:
    """``df`` in global order, with the range of each row and its place there; computed once, so that both stay."""
    order = [c(x) for x in order_cols]
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    number = F.monotonically_increasing_id()
    return materialize(dealt.sortWithinPartitions(*order).withColumn("__number", number)) \
        .withColumn("__range", F.shiftright("__number", PLACE_BITS).cast("int")) \
        .withColumn("__place", F.col("__number").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))).drop("__number")


def _with_offsets(rows: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """``rows`` with, for each total, its sum over the ranges before."""
    names = list(totals)
    found = rows.groupBy("__range").agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(k) for k, v in totals.items()])
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema)
    before, offsets = [0] * len(names), []
    for r in sorted(found.collect(), key=lambda r: r["__range"]):
        offsets.append((r["__range"], *[type(r[k])(b) for k, b in zip(names, before)]))
        before = [b + r[k] for k, b in zip(names, before)]
    return rows.join(rows.sparkSession.createDataFrame(offsets, kinds), "__range")


def with_position(df: DataFrame, order_cols: list[str], out_col: str = "position", ranges: int | None = None) -> DataFrame:
    """Append the 0-based global position of each row in ``order_cols`` order.

    Order columns must not be NULL; rows that tie on every order column get
    consecutive positions in an unspecified order. Spark chooses the number of
    ``ranges`` unless it is given.
    """
    rows = _with_offsets(_in_ranges(df, order_cols, ranges), {"__before": F.lit(1).cast("long")})
    return rows.withColumn(out_col, F.col("__before") + F.col("__place")).drop("__range", "__place", "__before")


def with_running_sums(df: DataFrame, order_cols: list[str], weights: dict[str, Column], ranges: int | None = None) -> DataFrame:
    """Append, for each named weight, its exclusive running sum in global
    ``order_cols`` order (in ranges, as :func:`with_position`)."""
    names = {f"__w{i}": name for i, name in enumerate(weights)}
    rows = _in_ranges(df.select("*", *[weights[name].cast("double").alias(w) for w, name in names.items()]), order_cols, ranges)
    rows = _with_offsets(rows, {f"__before{w}": F.col(w) for w in names})
    so_far = Window.partitionBy("__range").orderBy("__place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for w, name in names.items():
        rows = rows.withColumn(name, F.sum(w).over(so_far) - F.col(w) + F.col(f"__before{w}"))
    return rows.drop("__range", "__place", *names, *[f"__before{w}" for w in names])
