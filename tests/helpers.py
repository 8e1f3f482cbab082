"""Build small submission folders for tests from Python rows."""

from __future__ import annotations

import io
import os
import zipfile
from xml.sax.saxutils import escape

from ledgerlint.model import SCHEMAS


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write ``{table: [row tuples]}`` as ``<folder>/<table>.parquet`` with the
    declared schemas; tables not given are written empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def xlsx(sheets: dict[str, list[list[str | None]]]) -> bytearray:
    """A made-up workbook of text cells; None leaves a cell out."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {main}><sheets>" + "".join(
            f'<sheet name="{escape(name)}" sheetId="{i}"/>' for i, name in enumerate(sheets, 1)) + "</sheets></workbook>")
        for i, rows in enumerate(sheets.values(), 1):
            lines = "".join(f'<row r="{r}">' + "".join(
                f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
                for c, text in enumerate(row) if text is not None) + "</row>" for r, row in enumerate(rows, 1))
            z.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {main}><sheetData>{lines}</sheetData></worksheet>")
    return bytearray(out.getvalue())
