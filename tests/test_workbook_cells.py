"""Cells of workbooks: number and date formats, cells without references, mapped rows."""

from __future__ import annotations

import io
import zipfile

from ledgerlint.plans.queries import ingest_workbooks
from ledgerlint.sources.workbooks import (apply_column_mapping, cell_types, sheet_rows, standard_sheet_rows as canonical_rows,
                                          workbook_cells)

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(rows: str) -> bytes:
    """A made-up workbook with one sheet; style 1 shows dates, style 2 an amount."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN}><sheets><sheet name="leases" sheetId="1"/></sheets></workbook>')
        z.writestr("xl/styles.xml", f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="0.0 &quot;days&quot;"/>'
                   '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def text(value: str) -> str:
    return f'<c t="inlineStr"><is><t>{value}</t></is></c>'


def cells(spark, rows: str):
    return workbook_cells(spark.createDataFrame([("a.xlsx", bytearray(workbook(rows)))], "path string, content binary"))


def test_numbers_and_dates_as_text(spark):
    rows = "<row>" + text("h") * 5 + "</row><row><c><v>1.0E7</v></c><c s='1'><v>45322</v></c>" \
           "<c s='1'><v>45322.25</v></c><c s='2'><v>2.50</v></c><c s='1'><v>1e12</v></c></row>"
    found = cells(spark, rows).where("row_no = 0").orderBy("col_pos").collect()
    assert [r.value for r in found] == ["10000000", "2024-01-31", "2024-01-31 06:00:00", "2.5", "1000000000000"]


def test_rows_without_mapped_values_and_other_columns_stay(spark):
    rows = "<row>" + text("code") + text("remark") + "</row><row>" + text(" A1 ") + "</row>" \
           "<row><c r='B3' t='inlineStr'><is><t>late</t></is></c></row>"
    mapping = spark.createDataFrame([("a.xlsx", "leases", 0, "cons_unit", 0)],
                                    "source string, dataset string, sheet_pos int, field string, col_pos int")
    files = spark.createDataFrame([("a.xlsx", bytearray(workbook(rows)))], "path string, content binary")
    found = apply_column_mapping(sheet_rows(files), mapping).orderBy("row_no").collect()
    assert [(r.row_no, r.cons_unit, [tuple(x) for x in r.other_columns]) for r in found] == [
        (0, "A1", []), (1, "", [(1, "remark", "late")])]


def test_sheet_rows_become_canonical_without_regrouping_cells(spark):
    # Made-up workbook; the second "country" column must not fill gaps of the first.
    rows = "<row>" + text("country") + text(" country ") + text("cons_unit") + "</row>" \
           "<row r='2'><c r='B2' t='inlineStr'><is><t>FR</t></is></c>" + text(" A1 ") + "</row>"
    files = spark.createDataFrame([("7", bytearray(workbook(rows)))], "path string, content binary")
    found = canonical_rows(sheet_rows(files)).collect()
    assert [(r.source, r.dataset, r.row_no, r.cons_unit, r.country, r.site_name) for r in found] == [
        ("7", "leases", 0, " A1 ", None, None)]


def test_phonetic_hints_are_no_text(spark):
    rows = "<row><c t='inlineStr'><is><r><t>東</t></r><r><t>京</t></r><rPh sb='0' eb='2'><t>トウキョウ</t></rPh></is></c></row>"
    assert [r.value for r in cells(spark, rows).collect()] == ["東京"]


def test_cells_count_by_how_they_are_stored(spark):
    rows = "<row>" + text(" Start ") + text("unused") + text("Start") + text(" ") + "</row>" \
           "<row><c s='1'><v>45322</v></c><c/>" + text("2024-01-31") + "<c t='b'><v>1</v></c><c t='e'><v>#N/A</v></c></row>" \
           "<row><c><v>7</v></c>" + text("") + text(" ") + "</row><row r='5'><c r='A5' t='str'><f>B1</f><v>x</v></c></row>"
    found = {r.header: tuple(r)[3:] for r in cell_types(cells(spark, rows)).collect()}
    # text, number, date, boolean, error
    assert found == {"Start": (3, 1, 1, 0, 0), "unused": (0, 0, 0, 0, 0), "": (0, 0, 0, 1, 1)}
