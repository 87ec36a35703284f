"""Scan of exchange quote workbooks (``.xlsx``): the first sheet of each file.

No spreadsheet library is needed: a workbook is a ZIP of XML parts, and only
the first sheet's cells are read (shared strings, inline strings, numbers).
Headers are normalised per workbook (trimmed, lower-cased, accents removed,
spaces to underscores), so books using ``CNPJ do Fundo``/``Data`` and books
using ``CNPJ``/``Data de Referência`` land in their own columns. Cells stay
text; integral numbers are written without a decimal part, so a numeric id
keeps its digits (its lost leading zeros are restored when staging).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quotaflow.schemas import LANDED_SCHEMAS
from quotaflow.sources.archives import BATCH_ROWS, _arrow, _binary_files, _file_name

WORKBOOK_CELLS = [f.name for f in LANDED_SCHEMAS["exchange_quotes"].fields if f.name not in ("source_file", "sheet_row")]
WORKBOOK_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("sheet_row", LongType())]
    + [StructField(c, StringType()) for c in WORKBOOK_CELLS]
)

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}


def normalize_header(text: str) -> str:
    """``  Patrimônio Líquido `` -> ``patrimonio_liquido``."""
    import re
    import unicodedata

    t = unicodedata.normalize("NFD", (text or "").strip().lower())
    t = "".join(ch for ch in t if not 0x300 <= ord(ch) <= 0x36F)
    return re.sub(r"\s+", "_", t)


def _cell_text(value: str) -> str:
    try:
        f = float(value)
    except ValueError:
        return value
    if f.is_integer() and abs(f) < 1e15 and ("e" in value.lower() or "." in value):
        return str(int(f))
    return value


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def first_sheet_rows(data: bytes):
    """Yield ``(row_number, {column_index: text})`` for the workbook's first sheet."""
    import io
    import xml.etree.ElementTree as ET
    import zipfile

    zf = zipfile.ZipFile(io.BytesIO(data))
    names = set(zf.namelist())
    shared = []
    if "xl/sharedStrings.xml" in names:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        for si in root.findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rid)
    sheet_path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    # References of rows and cells are optional; without one, each follows the one before it.
    number = 0
    with zf.open(sheet_path) as fh:
        for _, el in ET.iterparse(fh, events=("end",)):
            if el.tag != f"{{{_NS['m']}}}row":
                continue
            cells, column = {}, -1
            for c in el.findall("m:c", _NS):
                column = _column_index(c.get("r")) if c.get("r") else column + 1
                kind = c.get("t")
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                else:
                    v = c.find("m:v", _NS)
                    if v is None or v.text is None:
                        continue
                    text = shared[int(v.text)] if kind == "s" else (v.text if kind in ("str", "b", "e") else _cell_text(v.text))
                cells[column] = text
            number = int(el.get("r") or number + 1)
            yield number, cells
            el.clear()


def scan_workbooks(spark: SparkSession, path: str, pattern: str | None = "*.xlsx", batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Rows of the first sheet of every workbook, stacked, with per-file headers.

    A workbook that can't be read to its end gives no rows.
    """

    def decode(batches):
        import xml.etree.ElementTree as ET
        import zipfile
        import zlib

        import pyarrow as pa

        arrow_schema = _arrow(WORKBOOK_SCHEMA)
        for rb in batches:
            paths = rb.column("path").to_pylist()
            contents = rb.column("content")
            for i, p in enumerate(paths):
                content = contents[i].as_py()
                try:
                    for _ in first_sheet_rows(content):  # none of its rows may come out if a later one is broken
                        pass
                except (zipfile.BadZipFile, zlib.error, EOFError, ET.ParseError, LookupError, ValueError, AttributeError, RuntimeError):
                    continue
                rows = first_sheet_rows(content)
                header_row = next(rows, None)
                if header_row is None:
                    continue
                header = {normalize_header(v): j for j, v in header_row[1].items()}
                picks = [(c, header.get(c)) for c in WORKBOOK_CELLS]
                buf = {n: [] for n in WORKBOOK_SCHEMA.fieldNames()}
                n = 0
                for row_no, cells in rows:
                    buf["source_file"].append(_file_name(p))
                    buf["sheet_row"].append(row_no)
                    for c, j in picks:
                        buf[c].append(cells.get(j) if j is not None else None)
                    n += 1
                    if n >= batch_rows:
                        yield pa.RecordBatch.from_pydict(buf, schema=arrow_schema)
                        buf = {k: [] for k in WORKBOOK_SCHEMA.fieldNames()}
                        n = 0
                if n:
                    yield pa.RecordBatch.from_pydict(buf, schema=arrow_schema)

    return _binary_files(spark, path, pattern).select("path", "content").mapInArrow(decode, WORKBOOK_SCHEMA)
