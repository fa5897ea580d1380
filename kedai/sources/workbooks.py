"""Spreadsheet (.xlsx) deliveries decoded on the executors.

Spark has no workbook reader, so workbooks are read as binary files and
decoded with ``mapInPandas``: each task opens its files (an .xlsx is a zip of
XML parts), takes the first sheet, uses its first row as the header and emits
one row per data row with its cells keyed by header.  A workbook is
unsplittable; scale comes from the number of workbooks.  Only stored cell
values are read: shared and inline strings, numbers, booleans and dates.  A date
is stored as a number that only its cell's style tells apart, and is read as
'yyyy-MM-dd HH:mm:ss' text.  A damaged workbook gives one row with an error and
stops no other.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

ROW_SCHEMA = "file_name string, loaded_at timestamp, row_no int, cells map<string,string>, error string"

UNREADABLE = "not a readable workbook"
# What a file raises that is no archive, lacks a part of a workbook or holds a broken one.
DAMAGE = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, RuntimeError, KeyError, IndexError, ValueError, AttributeError)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text(node) -> str:
    """The text of a cell; signs that XML can't hold are stored by number, as in ``_x000D_``."""
    text = "".join(t.text or "" for t in node.iter(f"{MAIN}t"))
    plain = re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text)
    # A sign beyond 16 bits is stored as two numbers.
    return plain if plain == text else plain.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find(f"{MAIN}sheets/{MAIN}sheet")
    rel_id = sheet.get(f"{REL}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return "xl/worksheets/sheet1.xml"


# Built-in number formats that show a date or a time.
DATE_FORMATS = (14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47)
# The first day number past the year 9999.
DAYS_END = 2958466


def _date_styles(book: zipfile.ZipFile) -> set[str]:
    """The cell styles that show a number as a date."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    styles = ET.fromstring(book.read("xl/styles.xml"))
    formats = {str(n) for n in DATE_FORMATS}
    for fmt in styles.iterfind(f"{MAIN}numFmts/{MAIN}numFmt"):
        # Quoted text, escaped signs, and colours or locales in brackets are no part of the date.
        if re.search("[ymdhs]", re.sub(r'"[^"]*"|\\.|\[[^]]*]', "", fmt.get("formatCode")), re.IGNORECASE):
            formats.add(fmt.get("numFmtId"))
    return {str(i) for i, xf in enumerate(styles.iterfind(f"{MAIN}cellXfs/{MAIN}xf")) if xf.get("numFmtId") in formats}


def date_text(serial: str, from_1904: bool = False) -> str:
    """A stored day number as text, to the second; a number that is no date stays as it is.

    Days count from 1900, which spreadsheets take for a leap year, or from 1904.
    """
    days = float(serial)
    if not 0 <= days < DAYS_END:
        return serial
    start = _dt.datetime(1904, 1, 1) if from_1904 else _dt.datetime(1899, 12, 30 if days >= 60 else 31)
    return (start + _dt.timedelta(seconds=round(days * 86400))).isoformat(" ")


def decode_workbook(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as lists of cell texts (None for empty cells)."""
    book = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in book.namelist():
        shared = [_text(si) for si in ET.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]
    sheet = ET.fromstring(book.read(_first_sheet_path(book)))
    date_styles = _date_styles(book)
    settings = ET.fromstring(book.read("xl/workbook.xml")).find(f"{MAIN}workbookPr")
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    rows = []
    for row in sheet.iter(f"{MAIN}row"):
        values: dict[int, str | None] = {}
        for pos, cell in enumerate(row.iter(f"{MAIN}c")):
            ref = cell.get("r")
            col = _column_index(ref) if ref else pos
            kind = cell.get("t")
            v = cell.find(f"{MAIN}v")
            if kind == "s" and v is not None:
                values[col] = shared[int(v.text)]
            elif kind == "inlineStr":
                values[col] = _text(cell.find(f"{MAIN}is"))
            elif kind == "b" and v is not None:
                values[col] = "TRUE" if v.text == "1" else "FALSE"
            elif v is not None and kind in (None, "n") and cell.get("s") in date_styles:
                values[col] = date_text(v.text, from_1904)
            else:
                values[col] = v.text if v is not None else None
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for name, loaded_at, content in zip(batch["file_name"], batch["loaded_at"], batch["content"]):
            try:
                rows = decode_workbook(bytes(content))
            except DAMAGE:
                out.append((name, loaded_at, None, None, UNREADABLE))
                continue
            header = [h if h is not None else "" for h in rows[0]] if rows else []
            for number, values in enumerate(rows[1:], start=1):
                cells = {h: (values[i] if i < len(values) else None) for i, h in enumerate(header) if h}
                out.append((name, loaded_at, number, cells, None))
        yield pd.DataFrame(out, columns=["file_name", "loaded_at", "row_no", "cells", "error"])


def workbook_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row per data row of the first sheet of every workbook under ``path``, and one per damaged workbook.

    A workbook's name and loading time are its path and modification time, unless the
    folder itself tells them in directories named ``file_name=...`` and ``loaded_at=...``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    name, loaded = ("file_name" if "file_name" in files.columns else "path",
                    "loaded_at" if "loaded_at" in files.columns else "modificationTime")
    return files.select(F.col(name).cast("string").alias("file_name"), F.col(loaded).cast("timestamp").alias("loaded_at"),
                        "content").mapInPandas(_decode_batches, ROW_SCHEMA)


def customer_sheet_rows(rows: DataFrame) -> DataFrame:
    """Workbook rows in the shape of the customer deliveries."""
    cells = [F.col("cells")[c].alias(c) for c in ("customer_id", "name", "email", "registration_date")]
    return rows.where("error is null").select("file_name", "loaded_at", "row_no", *cells)


def damaged_workbooks(rows: DataFrame) -> DataFrame:
    """``file_name, received_at, error`` of the workbooks that could not be read."""
    return rows.where("error is not null").select("file_name", F.col("loaded_at").alias("received_at"), "error")
