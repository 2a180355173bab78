"""Repeated uploads, scoring histories and the data dictionary, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from statloom.functions.columns import as_number
from statloom.operators.profile import data_dictionary
from statloom.plans import scoring
from statloom.plans.scoring import with_validity
from statloom.sources import csv_uploads
from statloom.sources.uploads import keep_uploads

UPLOADS = {(1, 1): ["a,b", "1,x", "2,y", "3"], (1, 2): ["a,c", "1.5,"], (2, 1): ["k", "yes", "no"]}


def lines(spark, *uploads):
    rows = [(f, u, i, text) for f, u in uploads for i, text in enumerate(UPLOADS[f, u], 1)]
    return spark.createDataFrame(rows, "file_id long, upload_no long, line_no long, line string")


def test_only_the_newest_upload_of_a_file_counts(spark, tmp_path):
    folder = str(tmp_path)
    first = keep_uploads(lines(spark, (1, 1)), folder).first()
    assert tuple(first) == (1, 1, 2, 1, ["a", "b"], ["bigint", "string"])
    both = {tuple(map(str, r)) for r in keep_uploads(lines(spark, (1, 1), (1, 2), (2, 1)), folder).collect()}
    assert both == {("1", "2", "1", "0", "['a', 'c']", "['double', 'double']"), ("2", "1", "2", "0", "['k']", "['string']")}
    keep_uploads(lines(spark, (1, 1)), folder)  # comes late
    kept = spark.read.parquet(f"{folder}/tables/file_id=1")
    assert kept.columns == ["line_no", "a", "c"] and [tuple(r) for r in kept.collect()] == [(2, 1.5, None)]
    assert spark.read.parquet(f"{folder}/quarantine/file_id=1").count() == 0


def test_files_with_the_same_columns_are_written_together(spark, tmp_path, monkeypatch):
    writes = []
    monkeypatch.setattr(csv_uploads, "replace_files", lambda table, files, folder, real=csv_uploads.replace_files: (
        writes.append(sorted(files)), real(table, files, folder)))
    rows = [(f, n, text) for f, column in ((1, "a"), (2, "a"), (3, "file_id"), (4, "a")) for n, text in enumerate([column, str(f), "x,y"][:f == 4 or 3], 1)]
    report, cells, quarantine, headers = csv_uploads.parse_uploads(spark.createDataFrame(rows, "file_id long, line_no long, line string"))
    csv_uploads.write_outputs(report, cells, quarantine, headers, str(tmp_path))
    assert sorted(writes) == [[1, 2], [1, 2, 3, 4], [4]]
    tables = {f: spark.read.parquet(f"{tmp_path}/tables/file_id={f}") for f in headers}
    assert [[tuple(r) for r in tables[f].collect()] for f in (1, 2, 3, 4)] == [[(2, 1)], [(2, 2)], [(2, 3)], []]
    assert tables[3].columns == ["line_no", "file_id"] and tables[4].columns == ["line_no", "a"]
    assert [spark.read.parquet(f"{tmp_path}/quarantine/file_id={f}").count() for f in (1, 4)] == [1, 0]


def test_files_without_rejected_lines_take_no_job_each(spark, tmp_path):
    """However many files there are, each has its folder of rejected lines, which is emptied when it should be."""
    rejected = lambda f: spark.createDataFrame([(f, 2, "made up")], "file_id long, line_no long, reason string")
    jobs = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)
    before = jobs()
    csv_uploads.replace_files(rejected(3), list(range(40)), str(tmp_path))
    assert jobs() - before < 20
    csv_uploads.replace_files(rejected(5), list(range(8)), str(tmp_path))
    assert [f for f in range(40) if spark.read.parquet(f"{tmp_path}/file_id={f}").count()] == [5]


def test_waiting_batches_are_scored_in_few_stretches(spark, tmp_path, monkeypatch):
    params = {"model": "made up"}
    calls = []
    monkeypatch.setattr(scoring, "score_counts", lambda rows, _: (calls.append(1), rows.selectExpr("*", "0d __eta", "'scored' status"))[1])
    quotes = spark.range(40).selectExpr("id", "id quote_id", "timestamp_ntz'2025-01-01' quoted_at", "id batch_id")
    first = scoring.score_history(quotes.where("id < 30"), params, str(tmp_path))
    assert first.count() == 30 and len(calls) <= 1 + scoring.STRETCHES
    assert sorted(r["batch_id"] for r in scoring.score_history(quotes, params, str(tmp_path)).collect()) == list(range(40))
    calls.clear()
    assert scoring.score_history(quotes.where("id > 5"), params, str(tmp_path)).count() == 34 and len(calls) == 1


def test_versions_are_valid_until_the_next_one(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    rows = [(1, day(3), 1), (1, day(1), 2), (1, day(1), 2), (2, day(2), 1), (1, day(2), 3)]
    found = with_validity(spark.createDataFrame(rows, "quote_id long, quoted_at timestamp_ntz, batch_id long")).collect()
    assert sorted((r["quote_id"], r["quoted_at"], r["batch_id"], str(r["valid_to"])) for r in found) == [
        (1, day(1), 2, str(day(2))), (1, day(2), 3, str(day(3))), (1, day(3), 1, "None"), (2, day(2), 1, "None")]


def test_data_dictionary_describes_stored_values(spark):
    df = spark.createDataFrame([("a ", 1.0, None), ("A", float("nan"), None), ("a", 2.0, None)], "name string, x double, gone date")
    rows = {r["column_name"]: r for r in data_dictionary(df, "t").collect()}
    assert [r["storage_type"] for r in rows.values()] == ["STRING", "DOUBLE", "DATE"]
    assert [(r["missing_count"], r["unique_count"]) for r in rows.values()] == [(0, 3), (1, 2), (3, 0)]
    assert sorted(rows["name"]["example_values"]) == ["A", "a", "a "] and rows["gone"]["example_values"] == []
    assert data_dictionary(df.limit(0), "t").where("missing_pct != 0 or unique_count != 0").count() == 0


def test_data_dictionary_takes_examples_from_the_stored_table(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "x string")
    row = data_dictionary(df.where("x = 'a'"), "t", stored=df).first()
    assert sorted(row["example_values"]) == ["a", "b"] and row["unique_count"] == 1


def test_texts_that_are_numbers(spark):
    wanted = {"1": 1.0, " -2.5\t": -2.5, "+.5": 0.5, "3.": 3.0, "1e3": 1000.0, "1.5E-1": 0.15, "Infinity": float("inf"), "-inf": float("-inf"), "0x1p3": 8.0,
              "12D": None, "3f": None, "1 2": None, "1,5": None, "e5": None, ".": None, "": None, "2025-01-02": None, "info": None, "RSP-1": None}
    rows = spark.createDataFrame([(t,) for t in wanted], "t string").select("t", as_number(F.col("t"))).collect()
    assert dict(map(tuple, rows)) == wanted
