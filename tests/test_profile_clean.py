"""Profiling, cleaning and transformations on small made-up tables with odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.operators import clean, profile, transform
from statloom.operators.splits import hash_split


@pytest.fixture()
def odd(spark):
    rows = [
        ("R1", None, 5, "2025-01-03", "low", "x", 1.5),
        ("R2", None, 5, "2025-01-04", "Medium ", "y", float("nan")),
        ("R3", None, 5, "03/02/2025", "HIGH", "x", 2.5),
        ("R4", None, 5, "tbd", "low", "z", None),
        ("R5", None, 5, "2025-13-01", "high", "x", 3.0),
    ]
    return spark.createDataFrame(rows, "`subject id` STRING, `all missing` DOUBLE, `const.col` INT, "
                                       "`date text` STRING, level STRING, `全名` STRING, score DOUBLE")


def test_types_of_awkward_columns(odd):
    types = {f.name: f.detected_type for f in profile.gather_facts(odd)}
    assert types["all missing"] == "constant"
    assert types["const.col"] == "constant"
    assert types["subject id"] == "id_like"
    assert types["level"] == "ordinal_categorical_candidate"
    assert types["全名"] == "nominal_categorical"
    assert types["date text"] == "text" or types["date text"] in ("datetime", "nominal_categorical")


def test_profile_counts_nan_as_missing(odd):
    rows = {r["column_name"]: r for r in profile.column_profile(odd).collect()}
    assert rows["score"]["missing_count"] == 2
    assert rows["score"]["median"] == pytest.approx(2.5)
    assert rows["全名"]["top_value"] == "x" and rows["全名"]["top_count"] == 3


def test_skew_and_kurtosis_corrections():
    assert profile.corrected_skewness(2, 0.5, 1.0) is None
    assert profile.corrected_skewness(10, 1.0, 0.0) == 0.0
    g1 = 0.3
    assert profile.corrected_skewness(10, g1, 1.0) == pytest.approx(g1 * math.sqrt(90) / 8)


def test_cleaning_audit_and_input_unchanged(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, None), (3.0, "b"), (float("nan"), "b")], "age DOUBLE, city STRING")
    out, audit = clean.fill_median(df, "age")
    assert (audit.missing_before, audit.missing_after) == (2, 0)
    assert sorted(r[0] for r in out.collect()) == [1.0, 2.0, 2.0, 3.0]
    assert df.where(F.col("age").isNull()).count() == 1
    _, audit2, mode = clean.fill_mode(df, "city")
    assert mode == "b" and audit2.missing_before == 1
    kept, a3 = clean.drop_rows_with_any_missing(df)
    assert (a3.rows_before, a3.rows_after) == (4, 2)


def test_transform_rejects_whole_step(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (None,)], "x DOUBLE")
    out, log = transform.apply_transform(df, "log", ["x"])
    assert log.status == "rejected" and out.columns == ["x"]
    out, log = transform.apply_transform(df, "log1p", ["x"])
    assert log.status == "applied" and log.new_missing == 1


def test_power_lambda_matches_grid(spark):
    rng = np.random.default_rng(9)
    x = np.round(rng.lognormal(1.0, 0.7, 500), 3)
    df = spark.createDataFrame([(float(v),) for v in x], "x DOUBLE")
    lam = transform.fit_power_lambda(df, "x", "boxcox")
    grid = np.linspace(-2, 2, 40001)

    def ll(lmb):
        y = np.log(x) if abs(lmb) < 1e-12 else (x ** lmb - 1) / lmb
        return (lmb - 1) * np.log(x).sum() - len(x) / 2 * np.log(y.var())
    best = grid[np.argmax([ll(g) for g in grid])]
    assert lam == pytest.approx(best, abs=2e-4)


def test_inverse_round_trip(spark):
    df = spark.createDataFrame([(0.5,), (2.0,), (7.25,)], "x DOUBLE")
    for method, params in [("log", {}), ("sqrt", {}), ("cube_root", {}), ("boxcox", {"lambda": 0.5}),
                           ("yeojohnson", {"lambda": 0.5})]:
        t = transform.transform_expr(method, F.col("x"), None, None, params.get("lambda"))
        back = df.select("x", transform.inverse_expr(method, t, params).alias("r")).collect()
        assert all(r["r"] == pytest.approx(r["x"], rel=1e-12) for r in back)
    with pytest.raises(ValueError):
        transform.inverse_expr("reciprocal", F.col("x"))


def test_split_is_partition_independent(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in range(503)], "id STRING")
    a = {r["id"]: r["split"] for r in hash_split(df, "id", 42, 0.2).collect()}
    b = {r["id"]: r["split"] for r in hash_split(df.repartition(7), "id", 42, 0.2).collect()}
    assert a == b
    assert sum(1 for v in a.values() if v == "test") == round(0.2 * 503)


def test_workbook_cells_round_trip(tmp_path):
    import zipfile
    from statloom.sources.workbooks import first_sheet_cells
    # a made-up two-row workbook with a shared string, an inline string and a number
    path = tmp_path / "book.xlsx"
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="s" sheetId="1" r:id="rId7"/>'
                                       '</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId7" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>name</t></si></sst>')
        zf.writestr("xl/worksheets/sheet1.xml",
                    f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c>'
                    '<c r="B1" t="inlineStr"><is><t>score value</t></is></c></row>'
                    '<row r="2"><c r="B2"><v>3.5</v></c></row></sheetData></worksheet>')
    cells = first_sheet_cells(path.read_bytes())
    assert cells == [(1, 1, "name"), (1, 2, "score value"), (2, 2, "3.5")]


def test_csv_fields_and_names(spark):
    from statloom.sources.csv_uploads import parse_uploads, unique_names
    assert unique_names(["value", "value", "x", "value"]) == ["value", "value.1", "x", "value.2"]
    # made-up upload lines: quoted commas, doubled quotes, a short line and a repeated header
    lines = [(1, 1, 'id,value,value,flag'), (1, 2, '1,"a, b",NA,true'), (1, 3, '2,"say ""hi""",3.5,FALSE'),
             (1, 4, '3,x'), (1, 5, ''), (1, 6, 'id,value,value,flag'), (1, 7, '4,,2,True')]
    df = spark.createDataFrame(lines, "file_id BIGINT, line_no BIGINT, line STRING")
    report, cells, quarantine, headers = parse_uploads(df)
    assert headers[1] == ["id", "value", "value.1", "flag"]
    rep = {r["column_name"]: (r["inferred_type"], r["loaded_rows"], r["missing_count"]) for r in report.collect()}
    assert rep == {"id": ("bigint", 3, 0), "value": ("string", 3, 1), "value.1": ("double", 3, 1),
                   "flag": ("boolean", 3, 0)}
    assert sorted(r["line_no"] for r in quarantine.collect()) == [4, 6]


def test_mean_of_text_passes_over_codes(spark):
    df = spark.createDataFrame([("1",), ("3",), ("12D",), ("room",), (None,)], "v string")
    filled, _ = clean.fill_mean(df, "v")
    assert sorted(r["v"] for r in filled.collect()) == ["1", "12D", "2.0", "3", "room"]


def test_no_aggregate_of_a_profile_grows_with_the_columns(spark, monkeypatch):
    table = spark.createDataFrame([(i, float(i % 5 + 1), "low medium high".split()[i % 3]) for i in range(9)], "a int, b double, c string") \
        .select(*[F.col(x).alias(f"{x}{k}") for k in range(5) for x in "abc"])
    sizes, agg = [], type(table).agg
    monkeypatch.setattr(type(table), "agg", lambda df, *found: sizes.append(len(found)) or agg(df, *found))
    facts = profile.gather_facts(table)
    assert [(f.detected_type, f.unique, f.top_value, f.top_count) for f in facts[:3]] == [
        ("discrete_numeric", 9, "0", 1), ("ordinal_categorical_candidate", 5, "1.0", 2), ("ordinal_categorical_candidate", 3, "high", 3)]
    assert max(sizes) < 20
