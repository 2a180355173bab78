"""Ingest raw CSV uploads stored one physical line per row.

Input rows are (file_id, line_no, line). Line 1 of a file is its header.
Fields are split on commas outside double quotes; a quoted field may hold
commas and doubled quotes. Header names are kept exactly, and a repeated
name gets ``.1``, ``.2``, ... Empty lines are skipped; a line whose field
count differs from the header's, or that repeats the header, is
quarantined. Missing-value tokens become NULL, and each column's type is
inferred from its loaded values. All parsing is Spark SQL (regular
expressions and aggregates); only the headers reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.columns import as_number
from statloom.functions.frames import local_frame
from statloom.session import copy_folder, folders_in, in_threads, materialize

# Field values read as missing (the common CSV missing-value tokens).
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
# Spellings read as booleans.
BOOLEAN_TOKENS = ["true", "TRUE", "True", "false", "FALSE", "False"]

_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _unquote(field):
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(line):
    """Array of field values of a CSV line (quotes removed)."""
    return F.transform(F.split(line, _SPLIT), _unquote)


def unique_names(names: list[str]) -> list[str]:
    """Keep header names; a name already seen gets .1, .2, ..."""
    seen: dict[str, int] = {}
    out = []
    used = set(names)
    for n in names:
        if n in seen:
            k = seen[n]
            cand = f"{n}.{k}"
            while cand in used:
                k += 1
                cand = f"{n}.{k}"
            seen[n] = k + 1
            used.add(cand)
            out.append(cand)
        else:
            seen[n] = 1
            out.append(n)
    return out


def parse_uploads(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, dict[int, list[str]]]:
    """Return (column report, long cells of loaded lines, quarantine, headers)."""
    spark = lines.sparkSession
    headers_raw = lines.where(F.col("line_no") == 1).select("file_id", "line", split_fields(F.col("line")).alias("h")) \
        .collect()
    headers = {int(r["file_id"]): unique_names(list(r["h"])) for r in headers_raw}
    header_line = {int(r["file_id"]): r["line"] for r in headers_raw}
    hdf = local_frame(spark, [(f, len(h), header_line[f]) for f, h in headers.items()],
                      "file_id BIGINT, n_fields INT, header STRING")
    body = lines.where((F.col("line_no") > 1) & (F.col("line") != "")) \
        .join(F.broadcast(hdf), "file_id") \
        .withColumn("fields", split_fields(F.col("line")))
    reason = F.when(F.col("line") == F.col("header"), F.lit("repeated header")) \
        .when(F.size("fields") != F.col("n_fields"), F.lit("field count differs from header"))
    body = body.withColumn("reason", reason)
    quarantine = body.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason")
    loaded = body.where(F.col("reason").isNull())
    cells = loaded.select("file_id", "line_no", F.posexplode("fields").alias("pos", "raw"))
    value = F.when(F.col("raw").isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(F.col("raw"))
    cells = cells.select("file_id", "line_no", (F.col("pos") + 1).alias("position"), value.alias("value"))
    v = F.col("value")
    is_int = v.rlike(r"^[+-]?\d+$") & F.expr("try_cast(value as bigint)").isNotNull()
    is_num = as_number(v).isNotNull()
    is_bool = v.isin(*BOOLEAN_TOKENS)
    stats = cells.groupBy("file_id", "position").agg(
        F.count(v).alias("present"), F.count_if(v.isNull()).alias("missing_count"),
        F.count_if(is_int).alias("ints"), F.count_if(is_num).alias("nums"), F.count_if(is_bool).alias("bools"))
    loaded_rows = loaded.groupBy("file_id").agg(F.count(F.lit(1)).alias("loaded_rows"))
    inferred = (F.when(F.col("present") == 0, F.lit("double"))
                .when(F.col("ints") == F.col("present"), F.lit("bigint"))
                .when(F.col("nums") == F.col("present"), F.lit("double"))
                .when(F.col("bools") == F.col("present"), F.lit("boolean"))
                .otherwise(F.lit("string")))
    names = local_frame(spark, [(f, i + 1, n) for f, h in headers.items() for i, n in enumerate(h)],
                        "file_id BIGINT, position INT, column_name STRING")
    report = names.join(stats, ["file_id", "position"], "left").join(loaded_rows, "file_id", "left") \
        .select("file_id", F.col("position").cast("int"), "column_name", F.coalesce(inferred, F.lit("double"))
                .alias("inferred_type"), F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("long").alias("loaded_rows"),
                F.coalesce(F.col("missing_count"), F.col("loaded_rows"), F.lit(0)).cast("long").alias("missing_count"))
    return report, cells, quarantine, headers


def typed_column(raw: Column, kind: str) -> Column:
    """The text of a column's values as the type that was inferred for it."""
    if kind == "boolean":
        return F.when(raw.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(raw) == F.lit("true"))
    return raw if kind == "string" else raw.cast(kind)


#: Lines of one file that a task writes.
LINES_PER_TASK = 1_000_000


def write_outputs(report: DataFrame, cells: DataFrame, quarantine: DataFrame, headers: dict, folder: str) -> None:
    """Per-file typed tables and quarantined lines; a rerun replaces a file's outputs.

    Files with the same columns are written together, each to its own folder,
    so the work grows with the lines and with the different layouts.
    """
    spark = report.sparkSession
    types: dict[int, dict[int, str]] = {}
    for r in report.collect():
        types.setdefault(int(r["file_id"]), {})[int(r["position"])] = r["inferred_type"]
    layouts: dict[tuple, list[int]] = {}
    for f, names in headers.items():
        layouts.setdefault(tuple((n, types.get(f, {}).get(i, "string")) for i, n in enumerate(names, 1)), []).append(f)
    numbers = local_frame(spark, [(f, i) for i, files in enumerate(layouts.values()) for f in files], "file_id BIGINT, layout INT")
    # the values of a line side by side; lines of a layout lie together, so that each is read once
    once = cells.groupBy("file_id", "line_no", "position").agg(F.max("value").alias("value"))
    lines = once.groupBy("file_id", "line_no").agg(F.map_from_entries(F.collect_list(F.struct("position", "value"))).alias("v"))
    lines = lines.join(F.broadcast(numbers), "file_id")
    lines = materialize(lines.repartitionByRange("layout", "file_id", F.floor(F.col("line_no") / LINES_PER_TASK)))

    def write(job: tuple[int, tuple, list[int]]) -> None:
        number, layout, files = job
        names = ["line_no", *[n for n, _ in layout]]
        values = ["line_no", *[typed_column(F.col("v")[i], kind).alias(f"c{i}") for i, (_, kind) in enumerate(layout, 1)]]
        own = lines.where(F.col("layout") == number)
        if "file_id" in [n.lower() for n in names]:  # the name is taken, so folders can't be told by it
            for f in files:
                own.where(F.col("file_id") == f).select(*values).toDF(*names).write.mode("overwrite").parquet(f"{folder}/tables/file_id={f}")
        else:
            replace_files(own.select("file_id", *values).toDF("file_id", *names), files, f"{folder}/tables")

    in_threads(spark, write, [(i, layout, files) for i, (layout, files) in enumerate(layouts.items())])
    rejected = quarantine.repartition(spark.sparkContext.defaultParallelism, "file_id")  # by number, or Spark joins them to one task
    replace_files(materialize(rejected), list(headers), f"{folder}/quarantine")


def replace_files(table: DataFrame, files: list[int], folder: str) -> None:
    """Write each file's rows to a folder of its own, in place of its earlier ones; it is empty where a file has none now.

    New empty folders are copies of one that Spark writes, since a job for each would take far longer than the rows.
    """
    spark = table.sparkSession
    before = set(folders_in(spark, folder))
    table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id").parquet(folder)
    filled = {r[0] for r in table.select("file_id").distinct().collect()}
    empty = spark.createDataFrame([], table.drop("file_id").schema)
    path = lambda f: f"{folder}/file_id={f}"
    lacking = [f for f in files if f not in filled]
    new = [f for f in lacking if f"file_id={f}" not in before]
    if new:
        empty.write.mode("overwrite").parquet(path(new[0]))
        in_threads(spark, lambda f: copy_folder(spark, path(new[0]), path(f)), new[1:])

    def clear(f: int) -> None:
        kept = spark.read.parquet(path(f))
        if kept.dtypes != empty.dtypes or not kept.isEmpty():
            empty.write.mode("overwrite").parquet(path(f))

    in_threads(spark, clear, [f for f in lacking if f"file_id={f}" in before])
