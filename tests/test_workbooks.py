"""Workbook ingest on small made-up workbooks."""

import zipfile

import pytest

from statloom.sources import workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_book(path, rows, end="</sheetData></worksheet>"):
    texts = [f'<row r="{r}">' + "".join(f'<c r="{c}{r}" t="inlineStr"><is><t>{v}</t></is></c>' for c, v in cells.items()) + "</row>"
             for r, cells in enumerate(rows, 1)]
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{REL}"><sheets><sheet name="s" sheetId="1" r:id="a"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                  '<Relationship Id="a" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>" + "".join(texts) + end)


def test_a_sheet_is_read_a_row_at_a_time(tmp_path):
    # a made-up sheet that breaks off: its first rows are there before its end is read
    write_book(tmp_path / "a.xlsx", [{"A": n} for n in range(20_000)], end="<row")
    cells = workbooks.sheet_cells((tmp_path / "a.xlsx").read_bytes())
    assert [next(cells) for _ in range(2)] == [(1, 1, "0"), (2, 1, "1")]
    with pytest.raises(Exception, match="unclosed|no element"):
        list(cells)


def test_rows_and_types_of_each_workbook(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workbooks, "CELLS_PER_BATCH", 3)  # rows are cut by batches
    write_book(tmp_path / "a.xlsx", [{"A": "k", "B": "k"}, {"A": "1", "B": "x"}, {"B": "NA"}, {"A": "2", "B": "y"}, {"A": "NA"}])
    write_book(tmp_path / "b.xlsx", [{"A": "only"}])
    found = {(r["file"][-6:], *r[1:]) for r in workbooks.ingest_workbooks(spark, str(tmp_path)).collect()}
    assert found == {("a.xlsx", 1, "k", "bigint", 4, 2), ("a.xlsx", 2, "k.1", "string", 4, 2), ("b.xlsx", 1, "only", "double", 0, 0)}
