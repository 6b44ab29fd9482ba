"""Spreadsheet workbooks (.xlsx) read as one table, many files per job.

Workbooks are loaded with the ``binaryFile`` source, so Spark lists and
distributes the files; each task opens its workbooks with ``zipfile`` and
``xml.etree`` (an .xlsx file is a zip of XML parts) and emits one record per
data row as a map from header name to text.  A small second job collects the
distinct header names, which become the columns.

Rules: the sheet is chosen by name or 0-based position; rows above the header
row are ignored; blank header cells are named ``col_<i>`` (1-based
position); wholly empty rows are skipped; cells formatted as dates become ISO
text; every value is text.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from typing import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}

# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}

ROW_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_number", T.LongType()),
    T.StructField("values", T.MapType(T.StringType(), T.StringType())),
])


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))
            for si in root.findall("m:si", _NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    fmts = root.find("m:numFmts", _NS)
    if fmts is not None:
        for f in fmts.findall("m:numFmt", _NS):
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")).lower()
            custom[int(f.get("numFmtId"))] = bool(re.search(r"[dy]", code) or re.search(r"m{1,2}[/-]", code))
    out = set()
    xfs = root.find("m:cellXfs", _NS)
    if xfs is not None:
        for i, xf in enumerate(xfs.findall("m:xf", _NS)):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or custom.get(fid):
                out.add(i)
    return out


def _sheet_path(z: zipfile.ZipFile, sheet) -> tuple[str, str]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.find("m:sheets", _NS).findall("m:sheet", _NS)
    if isinstance(sheet, int):
        chosen = sheets[sheet]
    else:
        matches = [s for s in sheets if s.get("name") == sheet]
        if not matches:
            raise ValueError(f"sheet {sheet!r} not found")
        chosen = matches[0]
    rid = chosen.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rid)
    target = target.lstrip("/")
    return chosen.get("name"), target if target.startswith("xl/") else f"xl/{target}"


def _excel_date(serial: float) -> str:
    base = dt.datetime(1899, 12, 30) + dt.timedelta(days=serial)
    return base.date().isoformat() if base.time() == dt.time(0) else base.isoformat(sep=" ")


def read_rows(data: bytes, sheet=0, header_row: int = 0, skip_empty: bool = True):
    """Sheet name and (row number, {header: text}) records of one workbook."""
    z = zipfile.ZipFile(io.BytesIO(data))
    strings = _shared_strings(z)
    dates = _date_styles(z)
    name, path = _sheet_path(z, sheet)
    root = ET.fromstring(z.read(path))
    rows = []
    for r in root.iter(f"{{{_NS['m']}}}row"):
        idx = int(r.get("r")) - 1
        cells = {}
        for c in r.findall("m:c", _NS):
            kind, style = c.get("t"), int(c.get("s", "0"))
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None or v.text is None:
                continue
            elif kind == "s":
                text = strings[int(v.text)]
            elif kind == "b":
                text = "true" if v.text == "1" else "false"
            elif kind in ("str", "e"):
                text = v.text
            elif style in dates:
                text = _excel_date(float(v.text))
            else:
                num = float(v.text)
                text = str(int(num)) if num.is_integer() and "E" not in v.text.upper() else v.text
            cells[_col_index(c.get("r"))] = text
        rows.append((idx, cells))
    header = next((cells for i, cells in rows if i == header_row), {})
    width = max([k + 1 for k in header] + [0])
    names = []
    for i in range(width):
        h = (header.get(i) or "").strip()
        names.append(h if h else f"col_{i + 1}")
    out = []
    for i, cells in rows:
        if i <= header_row:
            continue
        values = {names[k] if k < width else f"col_{k + 1}": v for k, v in cells.items()}
        if skip_empty and not any(str(v).strip() for v in values.values()):
            continue
        out.append((i + 1, values))
    return name, out


def read_workbooks(spark: SparkSession, path: str, sheet=0, header_row: int = 0,
                   skip_empty: bool = True, columns: list[str] | None = None) -> DataFrame:
    """All matching workbooks as one table of text columns plus ``source_file``/``row_number``.

    ``columns`` fixes the output columns; otherwise the distinct header names
    found across the workbooks are used, in sorted order.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            recs = []
            for p, content in zip(batch["path"], batch["content"]):
                name, rows = read_rows(bytes(content), sheet, header_row, skip_empty)
                recs.extend((p, name, n, vals) for n, vals in rows)
            yield pd.DataFrame.from_records(recs, columns=["source_file", "sheet", "row_number", "values"])

    rows = files.mapInPandas(parse, ROW_SCHEMA)
    if columns is None:
        columns = sorted(r["k"] for r in rows.select(F.explode(F.map_keys("values")).alias("k"))
                         .distinct().collect())
    return rows.select("source_file", "sheet", "row_number",
                       *[F.col("values")[c].alias(c) for c in columns])
