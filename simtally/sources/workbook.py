"""Spreadsheet workbooks (.xlsx) as all-text rows, decoded on the executors.

Spark has no Excel source, so each workbook file is read as one binary row
and decoded inside ``mapInArrow`` with the standard library's ``zipfile``
and incremental XML parsing; rows leave the task in Arrow batches.  A sheet
cannot be split, so each sheet of each workbook is a task of its own.  The header row of
each sheet binds the id column (and, where asked, the date column) by fuzzy
name, so workbooks with differently spelled headers can share a folder.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from functools import reduce
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from simtally.operators.select import DATE_CANDIDATES, ID_CANDIDATES, resolve_index

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Cell texts read as missing, as spreadsheet readers in the pandas family do:
# the empty string, #N/A, #N/A N/A, #NA, -1.#IND, -1.#QNAN, 1.#IND, 1.#QNAN,
# N/A, NA, <NA>, NULL, null, NaN, nan, -NaN, -nan, None and n/a.
NULL_TOKENS = frozenset((
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN",
    "N/A", "NA", "<NA>", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "n/a",
))

OUTPUT_SCHEMA = "workbook string, sheet string, row_number bigint, id_text string, date_text string"

# Built-in number formats that show a date or a time: 14-22, 27-36, 45-47 and 50-58.
DATE_FORMATS = frozenset((*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)))
# Day 0 of date cells, and that of workbooks that count from 1904.
DAY_ZERO, DAY_ZERO_1904 = datetime(1899, 12, 30), datetime(1904, 1, 1)
# The day number of 31 December 9999, the last date a cell can show.
LAST_DAY = 2_958_465

# What a number format shows as it stands: quoted text, escaped characters, padding, colours and conditions.
_FORMAT_LITERAL = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def unescape_text(text: str) -> str:
    """Decode the ``_xHHHH_`` escapes spreadsheet files use for characters XML cannot hold."""
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, el in ET.iterparse(fh):
            if el.tag == f"{_NS}si":
                out.append(unescape_text("".join(t.text or "" for t in el.iter(f"{_NS}t"))))
                el.clear()
    return out


def _date_styles(zf: zipfile.ZipFile) -> frozenset[int]:
    """Cell styles whose number format shows a date or a time."""
    if "xl/styles.xml" not in zf.namelist():
        return frozenset()
    styles = ET.fromstring(zf.read("xl/styles.xml"))
    own = {
        int(f.get("numFmtId")) for f in styles.iter(f"{_NS}numFmt")
        if re.search("[dmyhs]", _FORMAT_LITERAL.sub("", f.get("formatCode")).lower())
    }
    formats = [int(xf.get("numFmtId") or 0) for xf in styles.iterfind(f"{_NS}cellXfs/{_NS}xf")]
    return frozenset(i for i, f in enumerate(formats) if f in DATE_FORMATS or f in own)


def _day_zero(zf: zipfile.ZipFile) -> datetime:
    settings = ET.fromstring(zf.read("xl/workbook.xml")).find(f"{_NS}workbookPr")
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    return DAY_ZERO_1904 if from_1904 else DAY_ZERO


def number_text(value: str, is_date: bool, day_zero: datetime = DAY_ZERO) -> str:
    """A number cell as text: dates as ``yyyy-MM-dd HH:mm:ss``, whole numbers in plain digits."""
    number = Decimal(value)
    if is_date and 0 <= number <= LAST_DAY:
        if day_zero == DAY_ZERO and number < 60:
            number += 1  # day 60 stands for 29 February 1900, which never was
        return str(day_zero + timedelta(seconds=round(number * 86_400)))
    return f"{number:.0f}" if number == number.to_integral_value() else value


def _sheet_paths(zf: zipfile.ZipFile) -> dict[str, str]:
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL_NS}Relationship")}
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    out = {}
    for sheet in book.iter(f"{_NS}sheet"):
        t = target[sheet.get(f"{_REL_NS}id")].lstrip("/")
        out[sheet.get("name")] = t if t.startswith("xl/") else f"xl/{t}"
    return out


def _cell_text(cell: ET.Element, shared: list[str], dates: frozenset[int], day_zero: datetime) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        text = "".join(t.text or "" for t in cell.iter(f"{_NS}t"))
    else:
        v = cell.find(f"{_NS}v")
        if v is None or v.text is None:
            return None
        if kind in (None, "n"):
            return number_text(v.text, int(cell.get("s") or 0) in dates, day_zero)
        if kind == "d":
            return v.text.replace("T", " ")
        text = shared[int(v.text)] if kind == "s" else v.text
        if kind == "b":
            text = "TRUE" if text == "1" else "FALSE"
    return unescape_text(text) if kind != "s" else text


def sheet_rows(zf: zipfile.ZipFile, path: str, shared: list[str], dates: frozenset[int] = frozenset(),
               day_zero: datetime = DAY_ZERO) -> Iterator[tuple[int, dict[int, str]]]:
    """(sheet row number, {column index: text}) for each row, gaps filled with empty rows."""
    expected = 1
    with zf.open(path) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag != f"{_NS}row":
                continue
            r = int(el.get("r") or expected)
            while expected < r:
                yield expected, {}
                expected += 1
            cells = {}
            for i, c in enumerate(el.iter(f"{_NS}c")):
                text = _cell_text(c, shared, dates, day_zero)
                ref = c.get("r")
                cells[_column_index(ref) if ref else i] = text
            yield r, cells
            expected = r + 1
            el.clear()


def _none_if_null(text: str | None) -> str | None:
    return None if text is None or text in NULL_TOKENS else text


def decode_workbook(name: str, content: bytes, sheets: Mapping[str, bool],
                    batch_rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of (workbook, sheet, row_number, id_text, date_text) for the named sheets.

    ``sheets`` maps each sheet name to whether its date column is required.
    A missing sheet or header raises ``ValueError``, failing the job.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        paths = _sheet_paths(zf)
        shared, dates, day_zero = _shared_strings(zf), _date_styles(zf), _day_zero(zf)
        for sheet, wants_date in sheets.items():
            if sheet not in paths:
                raise ValueError(f"sheet {sheet!r} not found in {name}")
            rows = sheet_rows(zf, paths[sheet], shared, dates, day_zero)
            header_row = next(rows, None)
            if header_row is None:
                raise ValueError(f"sheet {sheet!r} of {name} has no header row")
            header_cells = header_row[1]
            width = max(header_cells, default=-1) + 1
            headers = [header_cells.get(i) or f"Unnamed: {i}" for i in range(width)]
            id_idx = resolve_index(headers, ID_CANDIDATES)
            date_idx = resolve_index(headers, DATE_CANDIDATES) if wants_date else None
            header_at = header_row[0]
            cols = {k: [] for k in ("workbook", "sheet", "row_number", "id_text", "date_text")}
            for r, cells in rows:
                cols["workbook"].append(name)
                cols["sheet"].append(sheet)
                cols["row_number"].append(r - header_at)
                cols["id_text"].append(_none_if_null(cells.get(id_idx)))
                cols["date_text"].append(_none_if_null(cells.get(date_idx)) if date_idx is not None else None)
                if len(cols["sheet"]) >= batch_rows:
                    yield _batch(cols)
                    cols = {k: [] for k in cols}
            if cols["sheet"]:
                yield _batch(cols)


_ARROW_SCHEMA = pa.schema([
    ("workbook", pa.string()), ("sheet", pa.string()), ("row_number", pa.int64()),
    ("id_text", pa.string()), ("date_text", pa.string()),
])


def _batch(cols: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)


def _ship_decoder() -> None:
    """Send the decoder's code with each task instead of importing it on the executors.

    The decoder and the header matching it uses are pickled by value, so
    executors need only the standard library and pyarrow, not this package.
    """
    from pyspark import cloudpickle

    from simtally.operators import select

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(select)


def workbook_sheet_scan(spark: SparkSession, folder: str, sheets: Mapping[str, bool] | Sequence[str],
                        file_glob: str = "*.xlsx") -> DataFrame:
    """All-text rows of the named sheets of every workbook in ``folder``.

    ``sheets`` maps sheet name to whether the date column is required (a
    plain list requires none).  One row per data row: workbook path, sheet,
    ``row_number`` (1 for the first row under the header), the id cell and
    the date cell, with spreadsheet null tokens read as null.
    """
    wanted = dict(sheets) if isinstance(sheets, Mapping) else {s: False for s in sheets}
    _ship_decoder()
    files = spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder)
    files = files.select("path", "content")

    def sheet_rows_of(sheet: str, wants_date: bool) -> DataFrame:
        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                    yield from decode_workbook(path, content, {sheet: wants_date})

        return files.mapInArrow(decode, OUTPUT_SCHEMA)

    return reduce(DataFrame.unionByName, [sheet_rows_of(sheet, date) for sheet, date in wanted.items()])
