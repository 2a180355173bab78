"""Bulk ingest of spreadsheet workbooks (.xlsx): first sheet, first row as
header, typed columns.

Files are read with Spark's ``binaryFile`` source and parsed inside the
tasks with the standard library (``zipfile`` and an XML parser): each task
turns its workbooks into long (file, row, column, value) cells, a sheet row at
a time, so no task holds a whole sheet and no file passes through the Spark
driver. Column types are then inferred with the same rules as the CSV ingest
(bigint, double, boolean, else string).
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.session import materialize
from statloom.sources.csv_uploads import BOOLEAN_TOKENS, MISSING_TOKENS, unique_names

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def sheet_cells(content: bytes) -> Iterator[tuple[int, int, str | None]]:
    """(row, column, text) of every cell of the workbook's first sheet, read a sheet row at a time."""
    main = f"{{{_NS['m']}}}"
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("pr:Relationship", _NS) if r.get("Id") == rid)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else "xl/" + target
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            for si in sst.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{main}t")))
        with zf.open(path) as xml:
            rows = None
            for event, node in ET.iterparse(xml, ("start", "end")):
                if event == "start":
                    rows = node if node.tag == f"{main}sheetData" else rows
                elif node.tag == f"{main}row":
                    r = int(node.get("r"))
                    for cell in node.findall("m:c", _NS):
                        yield r, _col_index(cell.get("r")), _cell_text(cell, shared)
                    rows.clear()


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    v = cell.find("m:v", _NS)
    text = None if v is None else v.text
    if kind == "s" and text is not None:
        return shared[int(text)]
    if kind == "b" and text is not None:
        return "true" if text == "1" else "false"
    return text


def first_sheet_cells(content: bytes) -> list[tuple[int, int, str | None]]:
    """All of :func:`sheet_cells` at once."""
    return list(sheet_cells(content))


#: Cells that a task passes on at a time.
CELLS_PER_BATCH = 50_000


def read_workbook_cells(spark: SparkSession, path: str) -> DataFrame:
    """Long cells (file, row, column, value) of the first sheet of every
    workbook under ``path`` (a folder or a glob); the first of a row ``leads``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path", "content")

    def parse(batches):
        for pdf in batches:
            for p, content in zip(pdf["path"], pdf["content"]):
                cells, last = sheet_cells(bytes(content)), 0
                while some := list(islice(cells, CELLS_PER_BATCH)):
                    batch = pd.DataFrame(some, columns=["row", "col", "value"])
                    batch.insert(0, "file", p)
                    batch["leads"] = batch["row"].ne(batch["row"].shift(fill_value=last))
                    last = batch["row"].iloc[-1]
                    yield batch
    return files.mapInPandas(parse, "file STRING, row LONG, col LONG, value STRING, leads BOOLEAN")


def ingest_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """One row per workbook and column: header name, inferred type, loaded
    rows and missing cells (header row 1, data from row 2)."""
    cells = read_workbook_cells(spark, path)
    is_header = F.col("row") == 1
    v = F.when(~is_header & ~F.col("value").isin(*MISSING_TOKENS), F.col("value"))
    is_int = v.rlike(r"^[+-]?\d+(\.0+)?$")
    is_num = v.try_cast("double").isNotNull()
    is_bool = v.isin(*BOOLEAN_TOKENS)
    # a sheet row is known by the first of its cells, so rows are counted in the same pass as the columns
    starts = ~is_header & F.col("leads")
    stats = materialize(cells.groupBy("file", F.col("col").alias("position")).agg(
        F.count_if(is_header).alias("headers"), F.max(F.when(is_header, F.col("value"))).alias("header"),
        F.count_if(starts).alias("rows"), F.count(v).alias("present"), F.count_if(is_int).alias("ints"),
        F.count_if(is_num).alias("nums"), F.count_if(is_bool).alias("bools")))
    headers: dict[str, dict[int, str]] = {}
    for r in stats.where("headers > 0").select("file", "position", "header").collect():
        headers.setdefault(r["file"], {})[r["position"]] = r["header"] or ""
    names = [(f, k, n) for f, cols in headers.items() for k, n in zip(sorted(cols), unique_names([cols[k] for k in sorted(cols)]))]
    names_df = spark.createDataFrame(names, "file STRING, position LONG, column_name STRING")
    rows_per_file = stats.groupBy("file").agg(F.sum("rows").alias("loaded_rows"))
    inferred = (F.when(F.col("present") == 0, F.lit("double"))
                .when(F.col("ints") == F.col("present"), F.lit("bigint"))
                .when(F.col("nums") == F.col("present"), F.lit("double"))
                .when(F.col("bools") == F.col("present"), F.lit("boolean"))
                .otherwise(F.lit("string")))
    report = names_df.join(stats, ["file", "position"], "left").join(rows_per_file, "file", "left")
    loaded = F.coalesce(F.col("loaded_rows"), F.lit(0))
    return report.select("file", F.col("position").cast("int"), "column_name",
                         F.coalesce(inferred, F.lit("double")).alias("inferred_type"),
                         loaded.cast("long").alias("loaded_rows"),
                         (loaded - F.coalesce(F.col("present"), F.lit(0))).cast("long").alias("missing_count"))
