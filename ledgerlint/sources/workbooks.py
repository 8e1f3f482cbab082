"""Workbook (.xlsx) ingestion into a cell table, and cells into canonical rows.

``read_workbooks`` lists a folder with Spark's ``binaryFile`` source and
decodes each file inside a task (``mapInPandas``): an .xlsx file is a zip
of XML parts, read here with ``zipfile`` and ``xml.etree``.  A file is not
splittable, so parallelism is one task per file; a corrupt file becomes one
error row instead of failing the job.

Cell table columns: source (file path), sheet_pos, sheet_name, row_no
(0-based data row; -1 for the header row), col_pos, header (trimmed text of
the column's header cell), value (cell text), error (why a file could not be
read, in a row of its own, or the error that a cell shows instead of a value)
and kind (text, number, date, boolean or error, as the cell is stored).
A sheet without cells has one row, with neither row_no nor col_pos.

``sheet_rows`` gives the same content with one record per sheet row, its cells
in a map.  Column mapping works on it: choosing columns is then a projection,
and no cell is ever shuffled to find its row.
"""

from __future__ import annotations

import io
import re
import zipfile
from datetime import datetime, time, timedelta
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.model import CANONICAL_FIELDS, DATASETS, DERIVED_FIELDS
from ledgerlint.functions.text import strip_text

CELL_SCHEMA = ("source string, sheet_pos int, sheet_name string, row_no bigint, col_pos int, header string, "
               "value string, error string, kind string")
CELL_KINDS = ("text", "number", "date", "boolean", "error")

ROW_COLUMNS = ["source", "sheet_pos", "sheet_name", "row_no", "cells", "error"]
ROW_SCHEMA = "source string, sheet_pos int, sheet_name string, row_no bigint, cells map<int,string>, error string"
#: The canonical fields of all datasets, each once.
ALL_FIELDS = list(dict.fromkeys(f for names in CANONICAL_FIELDS.values() for f in names))

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)([0-9]+)")
#: Built-in number formats that show dates or times.
_DATE_FORMATS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
#: Parts of a number format that are no placeholders: quoted, escaped and bracketed text.
_FORMAT_TEXT = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
#: Cells in one Arrow batch of the cell table.
CHUNK_CELLS = 50_000
#: Sheet rows in one Arrow batch.
CHUNK_ROWS = 5_000
#: Workbooks that one task decodes, at most.
TASK_FILES = 100


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(text: str) -> str:
    """Numbers as text without exponent; whole numbers without a fraction."""
    try:
        d = Decimal(text)
    except Exception:
        return text
    return format(d.to_integral_value() if d == d.to_integral_value() else d.normalize(), "f")


def _date_styles(styles: bytes) -> set[int]:
    """Positions of the cell styles that show a number as a date or time."""
    root = ET.fromstring(styles)
    codes = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iterfind("m:numFmts/m:numFmt", _NS)}
    return {i for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS))
            if (n := int(xf.get("numFmtId", 0))) in _DATE_FORMATS
            or re.search("[ymdhs]", _FORMAT_TEXT.sub("", codes.get(n, "")), re.IGNORECASE)}


def _date_text(text: str, first_day: datetime) -> str:
    """A serial day number as a date, with the time of day unless it is midnight.

    Numbers that are no date stay numbers.
    """
    try:
        days = float(text)
        if first_day.year == 1899 and days < 60:
            days += 1  # 1900 counts as a leap year in these files
        moment = first_day + timedelta(seconds=round(days * 86_400))
    except (ValueError, OverflowError):
        return _number_text(text)
    return moment.strftime("%Y-%m-%d" if moment.time() == time() else "%Y-%m-%d %H:%M:%S")


def _text_of(node) -> str:
    """The text of a string and its formatted runs, without phonetic hints."""
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in node.iterfind(path, _NS))


def decode_workbook(content: bytes):
    """Yield (sheet_pos, sheet_name, row_index, col_pos, text, error, kind) for every
    non-empty cell of every sheet, in sheet order; error cells have no text.
    A sheet starts with an entry of its position and name alone."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.findall("m:si", _NS)]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).findall("rel:Relationship", _NS):
                target = rel.get("Target", "")
                target = target.lstrip("/") if target.startswith("/") else "xl/" + target
                rels[rel.get("Id")] = target
        dates = _date_styles(zf.read("xl/styles.xml")) if "xl/styles.xml" in names else set()
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        settings = book.find("m:workbookPr", _NS)
        since_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        first_day = datetime(1904, 1, 1) if since_1904 else datetime(1899, 12, 30)
        for pos, sheet in enumerate(book.findall("m:sheets/m:sheet", _NS)):
            part = rels.get(sheet.get(f"{{{_NS['r']}}}id"), f"xl/worksheets/sheet{pos + 1}.xml")
            root = ET.fromstring(zf.read(part))
            yield pos, sheet.get("name"), None, None, None, None, None
            line = -1
            for row in root.iter(f"{{{_NS['m']}}}row"):
                line, column = int(row.get("r", line + 2)) - 1, -1
                for c in row.findall("m:c", _NS):
                    # A cell without a reference follows the one before it.
                    m = _REF.match(c.get("r", ""))
                    column = _col_index(m.group(1)) if m else column + 1
                    kind = c.get("t", "n")
                    v = c.find("m:v", _NS)
                    if kind == "e":
                        yield pos, sheet.get("name"), line, column, None, v.text if v is not None else None, "error"
                        continue
                    stored = "text"
                    if kind == "s" and v is not None:
                        text = shared[int(v.text)]
                    elif kind == "inlineStr":
                        node = c.find("m:is", _NS)
                        text = _text_of(node) if node is not None else ""
                    elif kind == "b" and v is not None:
                        text, stored = "TRUE" if v.text == "1" else "FALSE", "boolean"
                    elif v is not None and v.text is not None:
                        if kind == "n" and int(c.get("s", 0)) in dates:
                            text, stored = _date_text(v.text, first_day), "date"
                        elif kind == "n":
                            text, stored = _number_text(v.text), "number"
                        else:
                            text, stored = v.text, "date" if kind == "d" else "text"
                    else:
                        continue
                    yield pos, sheet.get("name"), line, column, text, None, stored


def _decode_batches(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            out = []
            try:
                cells = list(decode_workbook(bytes(content)))
                headers = {(s, c): (t or "").strip() for s, _, r, c, t, *_ in cells if r == 0}
                filled = {s for s, _, r, *_ in cells if r is not None}
                for s, name, r, c, t, error, kind in cells:
                    if r is not None:
                        out.append((path, s, name, r - 1, c, headers.get((s, c), ""), t, error, kind))
                    elif s not in filled:
                        out.append((path, s, name, *[None] * 6))
            except Exception as exc:  # a corrupt or non-xlsx file is reported, not fatal
                out.append((path, *[None] * 6, f"{type(exc).__name__}: {exc}", None))
            for start in range(0, len(out), CHUNK_CELLS):
                yield pd.DataFrame(out[start:start + CHUNK_CELLS],
                                   columns=["source", "sheet_pos", "sheet_name", "row_no", "col_pos", "header",
                                            "value", "error", "kind"])


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Cell table of every sheet of every workbook in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return workbook_cells(files)


def _spread(files: DataFrame) -> DataFrame:
    """Small files lie close together in storage but take long to decode, so
    they are spread over tasks by number."""
    files = files.select("path", "content")
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, -(-files.count() // TASK_FILES))
    return files.repartition(tasks)


def workbook_cells(files: DataFrame) -> DataFrame:
    """Cell table of workbooks given as rows of ``path`` and ``content`` (bytes)."""
    return _spread(files).mapInPandas(_decode_batches, CELL_SCHEMA)


def _row_batches(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            sheets = {}
            try:
                for pos, name, line, column, text, *_ in decode_workbook(bytes(content)):
                    lines = sheets.setdefault((pos, name), {})
                    if text is not None:
                        lines.setdefault(line, {})[column] = text
                # The header and every row down to the last with a value, empty ones included.
                out = [(path, pos, name, line - 1, lines.get(line, {}), None)
                       for (pos, name), lines in sheets.items() for line in range(max(lines, default=0) + 1)]
            except Exception as exc:  # a corrupt or non-xlsx file is reported, not fatal
                out = [(path, None, None, None, None, f"{type(exc).__name__}: {exc}")]
            for start in range(0, len(out), CHUNK_ROWS):
                yield pd.DataFrame(out[start:start + CHUNK_ROWS], columns=ROW_COLUMNS)


def sheet_rows(files: DataFrame) -> DataFrame:
    """Every row of every sheet of workbooks given as ``path`` and ``content``.

    Columns: source, sheet_pos, sheet_name, row_no (-1 for the header, which
    every sheet has, then 0 up to the last row with a value), cells (column
    position to text, filled cells only) and error (why a file could not be
    read, in a row of its own).
    """
    return _spread(files).mapInPandas(_row_batches, ROW_SCHEMA)


def header_catalogue(rows: DataFrame) -> DataFrame:
    """(source, sheet_pos, sheet_name, col_pos, header) of the header cells in
    ``sheet_rows``; a sheet without any has one row without column."""
    return rows.where("row_no = -1").select("source", "sheet_pos", "sheet_name", F.explode_outer("cells").alias("col_pos", "header"))


def apply_column_mapping(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Canonical rows of all datasets from ``sheet_rows``.

    ``mapping``: (source, dataset, sheet_pos, field, col_pos), the column chosen
    for each canonical field of a sheet; a null field marks a sheet none of
    whose columns is chosen.  A sheet may serve several datasets and a column
    several fields.  Columns: source, dataset, row_no, the fields of all
    datasets in lower case and ``other_columns``, which lists position, header
    and text of the cells that no field takes.  Fields without a column are
    null, but for those derived from another field (``cons_unit_name`` from
    ``company_name`` in the master); ``cons_unit`` and ``country`` are trimmed.

    Only the mapping, one record per sheet, meets the rows: their cells stay
    where they are.
    """
    chosen = F.collect_list(F.when(F.col("field").isNotNull() & F.col("col_pos").isNotNull(), F.struct("field", "col_pos")))
    columns = mapping.groupBy("source", "sheet_pos", "dataset").agg(F.map_from_entries(chosen).alias("columns"))
    headers = rows.where("row_no = -1").select("source", "sheet_pos", F.col("cells").alias("headers"))
    data = rows.where("row_no >= 0").join(columns.join(headers, ["source", "sheet_pos"]), ["source", "sheet_pos"])

    def value(field: str):
        return F.element_at("cells", F.element_at("columns", F.lit(field)))

    fields = {}
    for name in ALL_FIELDS:
        text = value(name)
        for dataset, derived in DERIVED_FIELDS.items():
            if name in derived:
                absent = (F.col("dataset") == dataset) & ~F.map_contains_key("columns", F.lit(name))
                text = F.when(absent, value(derived[name])).otherwise(text)
        fields[name.lower()] = strip_text(text) if name in ("cons_unit", "country") else text
    rest = F.array_sort(F.array_except(F.map_keys("cells"), F.map_values("columns")))
    other = F.transform(rest, lambda at: F.struct(at.alias("col_pos"), strip_text(F.element_at("headers", at)).alias("header"),
                                                  F.element_at("cells", at).alias("value")))
    return data.select("source", "dataset", "row_no", *(text.alias(name) for name, text in fields.items()),
                       other.alias("other_columns"))


def cell_types(cells: DataFrame) -> DataFrame:
    """Filled cells below each header of every sheet, counted by how they are stored.

    Columns with equal trimmed headers count together.  Cells without a header,
    or with a blank one, count under ''.  Empty text is no filled cell.
    """
    filled = (F.col("row_no") >= 0) & ((F.col("kind") == "error") | (F.col("value") != ""))
    counts = [F.count_if(filled & (F.col("kind") == kind)).alias(f"{kind}_cells") for kind in CELL_KINDS]
    found = cells.where("col_pos is not null").groupBy("source", "sheet_pos", "sheet_name", strip_text("header").alias("header")).agg(
        *counts, F.count_if(filled).alias("filled"))
    return found.where((F.col("header") != "") | (F.col("filled") > 0)).drop("sheet_pos", "filled")


def standard_sheet_rows(rows: DataFrame) -> DataFrame:
    """Rows of the sheets named exactly like the four datasets, one column per canonical field.

    ``rows``: as :func:`sheet_rows` gives them, so that no cell is shuffled to
    find its row.  A field takes the first column whose trimmed header equals its
    name.  Rows run from the first below the header to the last with a value, empty
    ones between included.  Columns: source, dataset, row_no and the fields of all
    datasets, in lower case.
    """
    sheets = rows.where(F.col("sheet_name").isin(*DATASETS))
    headers = F.array_sort(F.map_entries("cells"))

    def column(field: str):
        return F.get(F.filter("headers", lambda h: strip_text(h["value"]) == field), 0)["key"]

    columns = (sheets.where("row_no = -1").withColumn("headers", headers)
               .select("source", "sheet_pos", F.struct(*(column(f).alias(f) for f in ALL_FIELDS)).alias("columns")))
    return sheets.where("row_no >= 0").join(columns, ["source", "sheet_pos"]).select(
        "source", F.col("sheet_name").alias("dataset"), "row_no",
        *(F.element_at("cells", F.col("columns")[f]).alias(f.lower()) for f in ALL_FIELDS))
