"""Spreadsheet workbooks (.xlsx) written by Spark tasks, each sheet compressed by one of them.

A workbook is a zip archive, so its parts can be made apart: one task turns
the rows of a sheet into a compressed part, and the parts of a workbook then
follow each other in one file, closed by the archive's directory.  Files are
written with Spark's text sink, which suits any storage and repeats lost
tasks.  The sink ends every part with a line feed: between parts a zip
archive may hold such bytes, and the last one is the archive's comment.
"""

from __future__ import annotations

import re
import struct
import sys
import zlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from urllib.parse import unquote
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of a sheet below its header.
SHEET_ROWS = 1_048_575
# A zip archive of the plain kind counts its bytes in 32 bits.
ARCHIVE_BYTES = (1 << 32) - 1

# What the first character of a cell says about the rest: text, a number, or a date as its day number.
TEXT, NUMBER, DATE = "=", "#", "@"

_NOT_XML = re.compile("[\x00-\x08\x0b-\x0d\x0e-\x1f￾￿]")
_LITERAL_ESCAPE = re.compile(r"_(?=x[0-9A-Fa-f]{4}_)")

_XML = '<?xml version="1.0" encoding="UTF-8"?>'
_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_KIND = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Style 1 shows dates, style 2 dates with a time.
_STYLES = (
    f'{_XML}<styleSheet xmlns="{_MAIN}"><fonts count="1"><font/></fonts><fills count="1"><fill/></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="3"><xf/><xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>'
)


def text_cell(value: Column) -> Column:
    """A cell that shows text as it is; null gives an empty cell."""
    return F.concat(F.lit(TEXT), value.cast("string"))


def number_cell(value: Column) -> Column:
    """A number cell from a number or its digits."""
    return F.concat(F.lit(NUMBER), value.cast("string"))


def date_cell(value: Column, seconds: Column | None = None) -> Column:
    """A date cell, with the time of day if ``seconds`` since midnight are given; dates start in March 1900."""
    days = F.datediff(value, F.lit("1899-12-30").cast("date")).cast("string")
    if seconds is not None:
        fraction = F.regexp_replace(F.format_number(seconds / 86_400, 9), "^0", "")
        days = F.when(seconds > 0, F.concat(days, fraction)).otherwise(days)
    return F.concat(F.lit(DATE), days)


def _text(value: str) -> str:
    value = _LITERAL_ESCAPE.sub("_x005F_", value)
    return escape(_NOT_XML.sub(lambda m: f"_x{ord(m.group()):04X}_", value))


def _cell(cell: str | None) -> str:
    if cell is None:
        return "<c/>"
    kind, value = cell[0], cell[1:]
    if kind == TEXT:
        return f'<c t="inlineStr"><is><t xml:space="preserve">{_text(value)}</t></is></c>'
    style = "" if kind == NUMBER else ' s="2"' if "." in value else ' s="1"'
    return f"<c{style}><v>{value}</v></c>"


def _row(cells: Sequence[str | None]) -> bytes:
    return f"<row>{''.join(map(_cell, cells))}</row>".encode()


class Part:
    """A compressed file of a zip archive."""

    def __init__(self) -> None:
        self.deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
        self.data, self.crc, self.size = bytearray(), 0, 0

    def add(self, plain: bytes) -> None:
        self.data += self.deflate.compress(plain)
        self.crc, self.size = zlib.crc32(plain, self.crc), self.size + len(plain)

    def closed(self) -> tuple[bytes, int, int]:
        self.data += self.deflate.flush()
        return bytes(self.data), self.crc, self.size


def _packed(text: str) -> tuple[bytes, int, int]:
    part = Part()
    part.add(text.encode())
    return part.closed()


def sheet_parts(batches: Iterator[pa.RecordBatch], headers: Mapping[str, Sequence[str]]) -> Iterator[dict]:
    """The compressed sheets of rows that come sorted by workbook, sheet and part."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("book", "sheet", "part", "cells"))))
    for (book, sheet, number), members in groupby(rows, key=lambda row: row[:3]):
        part = Part()
        part.add(f'{_XML}<worksheet xmlns="{_MAIN}"><sheetData>'.encode())
        part.add(_row([TEXT + h for h in headers[sheet]]))
        lines = []
        for *_, cells in members:
            if cells is not None:
                lines.append(_row(cells))
            if len(lines) == 5000:
                part.add(b"".join(lines))
                lines = []
        part.add(b"".join(lines) + b"</sheetData></worksheet>")
        data, crc, size = part.closed()
        yield {"book": book, "sheet": sheet, "part": number, "data": data, "crc": crc, "size": size}


def _frame(names: Sequence[str]) -> dict[str, str]:
    """The files that tie the sheets of a workbook together."""
    numbers = range(1, len(names) + 1)
    overrides = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{_KIND}.worksheet+xml"/>' for i in numbers)
    sheets = "".join(f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="r{i}"/>' for i, name in zip(numbers, names))
    links = "".join(f'<Relationship Id="r{i}" Type="{_DOCUMENT}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in numbers)
    relations = f'{_XML}<Relationships xmlns="{_PACKAGE}/relationships">'
    return {
        "[Content_Types].xml": (
            f'{_XML}<Types xmlns="{_PACKAGE}/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_KIND}.sheet.main+xml"/>'
            f'<Override PartName="/xl/styles.xml" ContentType="{_KIND}.styles+xml"/>{overrides}</Types>'
        ),
        "_rels/.rels": f'{relations}<Relationship Id="r1" Type="{_DOCUMENT}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'{_XML}<workbook xmlns="{_MAIN}" xmlns:r="{_DOCUMENT}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": (
            f'{relations}{links}<Relationship Id="styles" Type="{_DOCUMENT}/styles" Target="styles.xml"/></Relationships>'
        ),
        "xl/styles.xml": _STYLES,
    }


def archive_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The pieces of each workbook's archive, to be written one after the other with a line feed after each."""
    names = ("book", "sheet", "part", "data", "crc", "size")
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in names)))
    for book, members in groupby(rows, key=lambda row: row[0]):
        sheets: list[str] = []
        entries: list[bytes] = []
        offset = 0

        def piece(name: str, data: bytes, crc: int, size: int) -> dict:
            nonlocal offset
            # Version 2.0, no flags, deflated, 1 January 1980.
            facts = struct.pack("<HHHHHIIIHH", 20, 0x800, 8, 0, 33, crc, len(data), size, len(name), 0)
            entries.append(b"PK\x01\x02\x14\x00" + facts + struct.pack("<HHHII", 0, 0, 0, 0, offset) + name.encode())
            line = b"PK\x03\x04" + facts + name.encode() + data
            offset += len(line) + 1
            if offset > ARCHIVE_BYTES:
                raise ValueError(f"workbook {book!r} is larger than a workbook can be")
            return {"book": book, "line": len(entries), "value": line}

        for _, sheet, number, data, crc, size in members:
            sheets.append(sheet if number == 0 else f"{sheet} ({number + 1})")
            yield piece(f"xl/worksheets/sheet{len(sheets)}.xml", data, crc, size)
        for name, text in _frame(sheets).items():
            yield piece(name, *_packed(text))
        directory = b"".join(entries)
        end = struct.pack("<HHHHIIH", 0, 0, len(entries), len(entries), len(directory), offset, 1)
        yield {"book": book, "line": len(entries) + 1, "value": directory + b"PK\x05\x06" + end}


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for row in rows:
        yield pa.RecordBatch.from_pylist([row], schema)


def write_workbooks(rows: DataFrame, headers: Mapping[str, Sequence[str]], folder: str) -> None:
    """Write one workbook per value of ``book`` below a new ``folder``, as the one file of ``book=<value>``.

    ``rows`` has ``book``, ``sheet``, ``part``, ``place`` and ``cells``, an
    array of cells.  ``headers`` gives the first row of each sheet.  A sheet
    of more than :data:`SHEET_ROWS` rows must come in several parts, counted from 0, which
    become sheets of their own.  Rows without ``cells`` only make sure that
    their sheet exists.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    heads = {sheet: list(names) for sheet, names in headers.items()}
    parts = pa.schema([("book", pa.string()), ("sheet", pa.string()), ("part", pa.int32()),
                       ("data", pa.binary()), ("crc", pa.int64()), ("size", pa.int64())])
    lines = pa.schema([("book", pa.string()), ("line", pa.int32()), ("value", pa.binary())])
    sheet = ["book", "sheet", "part"]
    compressed = (
        rows.select(*sheet, "place", "cells").repartition(*sheet).sortWithinPartitions(*sheet, "place")
        .mapInArrow(lambda batches: _batches(sheet_parts(batches, heads), parts),
                    "book string, sheet string, part int, data binary, crc long, size long")
    )
    pieces = (
        compressed.repartition("book").sortWithinPartitions(*sheet)
        .mapInArrow(lambda batches: _batches(archive_lines(batches), lines), "book string, line int, value binary")
    )
    ordered = pieces.select("book", F.col("value").cast("string").alias("value"), "line").sortWithinPartitions("book", "line")
    ordered.select("book", "value").write.partitionBy("book").option("lineSep", "\n").text(folder)


def name_workbooks(spark: SparkSession, written: str, folder: str) -> list[str]:
    """Give the files that :func:`write_workbooks` made their names, ``<folder>/<book>.xlsx``; returns the books."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    files = path(written).getFileSystem(conf)
    books = []
    for status in files.globStatus(path(f"{written}/book=*/part-*")) or []:
        source = status.getPath()
        book = unquote(source.getParent().getName().removeprefix("book="))
        target = path(f"{folder}/{book}.xlsx")
        files.mkdirs(target.getParent())
        if not files.rename(source, target):
            raise OSError(f"{source} can't be renamed to {target}")
        books.append(book)
    return books
