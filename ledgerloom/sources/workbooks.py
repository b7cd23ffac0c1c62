"""Spreadsheet workbooks (.xlsx) in and out, decoded and encoded on the executors.

A workbook is a zip of XML parts; it cannot be split, so parallelism comes from having
many of them. Reading covers what ledger exports hold: shared and inline strings,
numbers, booleans and cached formula values. Numbers that a cell style shows as dates come
out as ISO text. Error cells read as null. Rows come out numbered from 1 and padded to the
sheet's width; interior blank rows are kept, blank last rows and columns are not.
"""

from __future__ import annotations

import functools
import io
import re
import sys
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import groupby
from typing import IO
from xml.etree import ElementTree as ET
from xml.parsers import expat
from xml.sax.saxutils import escape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Ship this module's functions to Python workers by value: they need only pandas and pyarrow
# there, not an installed copy of the package.
try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

RAW_SCHEMA = "path string, sheet string, row_no long, cells array<string>, error string"
REPORT_SCHEMA = "batch_id string, sheets int, rows long, content binary"

SHEET_ROWS = 1_048_576  # the most rows that the format allows on a sheet
HELD_ROWS = 20_000
FIRST_DAY = datetime(1899, 12, 30)
# Numbers of the built-in formats that show dates or times.
DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a number format that stand for themselves, and brackets other than elapsed time.
_LITERAL = re.compile(r'"[^"]*"|[\\_*].|\[(?!(?:h+|m+|s+)\])[^\]]*\]', re.IGNORECASE)
# Characters that XML can't hold are written as _xHHHH_; so is an underscore that would begin one.
_UNSAFE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


# ---------------------------------------------------------------- decoding

@functools.cache
def _letters_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _col_index(ref: str) -> int:
    return _letters_index(ref.rstrip("0123456789"))


def date_styles(archive: zipfile.ZipFile) -> list[bool]:
    """For each cell style of a workbook, whether it shows numbers as dates or times."""
    if "xl/styles.xml" not in archive.namelist():
        return []
    styles = ET.fromstring(archive.read("xl/styles.xml"))
    own = {f.get("numFmtId"): _LITERAL.sub("", f.get("formatCode", "")) for f in styles.iterfind("m:numFmts/m:numFmt", NS)}
    used = [style.get("numFmtId", "0") for style in styles.iterfind("m:cellXfs/m:xf", NS)]
    return [bool(re.search("[dmyhs]", own[n], re.IGNORECASE)) and own[n].lower() != "standard" if n in own
            else int(n) in DATE_FORMATS for n in used]


def date_text(serial: str, from_1904: bool = False) -> str:
    """ISO text of a date stored as a number of days; below one day it is a time.
    Numbers outside the format's calendar stay as they are."""
    days = float(serial)
    if not 0 <= days < 2_958_466:
        return serial
    moment = FIRST_DAY + timedelta(seconds=round(days * 86_400))
    if days < 1:
        return moment.time().isoformat()
    # Days count from 1904 in some workbooks; in the others a 29 February 1900 is counted that never was.
    moment += timedelta(days=1462 if from_1904 else int(days < 60))
    return moment.date().isoformat() if moment.time() == time() else moment.isoformat(" ")


def sheet_names(content: bytes) -> list[tuple[str, str]]:
    """(sheet name, part path) of every sheet, in workbook order."""
    if content[:4] == b"\xd0\xcf\x11\xe0":
        raise ValueError("not an .xlsx workbook but one of the older .xls kind, or locked by a password")
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{REL_NS}}}Relationship")}
        out = []
        for s in wb.iter(f"{{{NS['m']}}}sheet"):
            target = targets[s.get(f"{{{NS['r']}}}id")].lstrip("/")
            out.append((s.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
        return out


def _events(part: IO[bytes], wanted: set[str]) -> Iterator[tuple[str, dict[str, str] | None, str]]:
    """Stream an XML part: (tag, attributes, "") as a wanted element begins, and (tag, None, text) as
    it ends. Text is that of the element itself. Names come without their namespace."""
    found: list[tuple[str, dict[str, str] | None, str]] = []
    text: list[str] = []

    def begin(name: str, attributes: dict[str, str]) -> None:
        name = name.rpartition(" ")[2]
        if name in wanted:
            found.append((name, attributes, ""))
            text.clear()

    def end(name: str) -> None:
        name = name.rpartition(" ")[2]
        if name in wanted:
            found.append((name, None, "".join(text)))
            text.clear()

    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = begin, end, text.append
    while block := part.read(1 << 16):
        parser.Parse(block)
        yield from found
        found.clear()
    parser.Parse(b"", True)
    yield from found


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda code: chr(int(code[1], 16)), text)


def shared_strings(archive: zipfile.ZipFile) -> list[str]:
    """The texts that cells refer to by number. Phonetic hints are left out."""
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    strings, parts, hint = [], [], False
    with archive.open("xl/sharedStrings.xml") as part:
        for name, attributes, text in _events(part, {"si", "t", "rPh"}):
            if name == "rPh":
                hint = attributes is not None
            elif name == "si" and attributes is None:
                strings.append(_unescape("".join(parts)))
                parts = []
            elif name == "t" and attributes is None and not hint:
                parts.append(text)
    return strings


def plain_number(text: str) -> str:
    """A stored number without an exponent, digit for digit."""
    return format(Decimal(text), "f") if "e" in text.lower() else text


class Workbook:
    """An .xlsx file whose sheets are read row by row, so that memory doesn't grow with a sheet."""

    def __init__(self, content: bytes):
        self.sheets = dict(sheet_names(content))
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        self.shared, self.dated = shared_strings(self.archive), date_styles(self.archive)
        properties = ET.fromstring(self.archive.read("xl/workbook.xml")).find("m:workbookPr", NS)
        self.from_1904 = properties is not None and properties.get("date1904") in ("1", "true")

    def _value(self, kind: str, style: int, value: str | None, inline: list[str]) -> str | None:
        if kind == "inlineStr":
            return _unescape("".join(inline))
        if value is None or kind == "e":
            return None
        if kind == "s":
            return self.shared[int(value)]
        if kind == "b":
            return "TRUE" if value == "1" else "FALSE"
        if kind == "n" and value:
            return date_text(value, self.from_1904) if style < len(self.dated) and self.dated[style] else plain_number(value)
        return value

    def filled_cells(self, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Row number and filled cells by position, for each stored row. Rows and cells without a
        number follow the one before them."""
        row, column, cells, cell, value, inline, hint = 0, -1, {}, {}, None, [], False
        with self.archive.open(self.sheets[sheet]) as part:
            for name, attributes, text in _events(part, {"row", "c", "v", "t", "rPh"}):
                if name == "rPh":
                    hint = attributes is not None
                elif name == "row":
                    if attributes is None:
                        yield row, cells
                    else:
                        row, column, cells = int(attributes.get("r", row + 1)), -1, {}
                elif name == "c":
                    if attributes is not None:
                        cell, value, inline = attributes, None, []
                        column = _col_index(cell["r"]) if "r" in cell else column + 1
                    else:
                        found = self._value(cell.get("t", "n"), int(cell.get("s", 0)), value, inline)
                        if found is not None:
                            cells[column] = found
                elif attributes is None and name == "v":
                    value = text
                elif attributes is None and not hint:
                    inline.append(text)

    def rows(self, sheet: str) -> Iterator[tuple[int, list[str | None]]]:
        """(row_no, cells) up to the last filled row, all as wide as the sheet. Where the filled cells
        end is known only after a first pass; a sheet that is too long to be held is read again."""
        last, width, held, stored = 0, 0, [], 0
        for stored, (row, cells) in enumerate(self.filled_cells(sheet), 1):
            if cells:
                last, width = max(last, row), max(width, max(cells) + 1)
            if len(held) < HELD_ROWS:
                held.append((row, cells))
        expected = 1
        for row, cells in held if stored == len(held) else self.filled_cells(sheet):
            if expected <= row <= last:
                for blank in range(expected, row):
                    yield blank, [None] * width
                yield row, [cells.get(i) for i in range(width)]
                expected = row + 1


def read_sheet(content: bytes, sheet: str | None = None) -> Iterator[tuple[int, list[str | None]]]:
    """(row_no, cells) of one sheet (the first when ``sheet`` is None)."""
    workbook = Workbook(content)
    name = next(iter(workbook.sheets)) if sheet is None else sheet
    if name not in workbook.sheets:
        raise KeyError(f"no sheet named {sheet!r}")
    yield from workbook.rows(name)


def _decode_partitions(batches, sheet_of=None, chunk: int = 20_000):
    for pdf in batches:
        for rec in pdf.itertuples(index=False):
            out = []
            try:
                sheet = getattr(rec, "sheet", None) if sheet_of is None else sheet_of
                name = sheet if sheet is not None else sheet_names(rec.content)[0][0]
                for row_no, cells in read_sheet(rec.content, name):
                    out.append((rec.path, name, row_no, cells, None))
                    if len(out) >= chunk:
                        yield pd.DataFrame(out, columns=["path", "sheet", "row_no", "cells", "error"])
                        out = []
            except Exception as exc:  # a bad file becomes a reported row, not a failed job
                out.append((rec.path, getattr(rec, "sheet", None), None, None, f"{type(exc).__name__}: {exc}"))
            if out:
                yield pd.DataFrame(out, columns=["path", "sheet", "row_no", "cells", "error"])


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Rows of workbooks: input has ``path``, ``content`` and optionally ``sheet`` (the
    first sheet when missing or null). Unreadable files give one row with ``error``."""
    cols = ["path", "content"] + (["sheet"] if "sheet" in files.columns else [])
    return files.select(*cols).mapInPandas(_decode_partitions, RAW_SCHEMA)


def read_workbook_folder(spark, folder: str, pattern: str = "*.[xX][lL][sS]*") -> DataFrame:
    """First sheet of every workbook in a folder; unreadable files (.xls ones too) are
    reported in ``error`` and contribute no rows."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return decode_workbooks(files.select("path", "content"))


def ingest_workbooks(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Named sheets of many workbooks as raw sheet rows.

    ``files`` has ``path`` and ``content``, as Spark's binaryFile source gives them.
    ``manifest`` lists ``batch_id, source, path, sheet`` (plus any columns to carry, such
    as ``upload_id``). A listed path without a file gives one row with ``error``.
    """
    wanted = manifest.select("path", "sheet").distinct()
    absent = wanted.join(files.select("path"), "path", "left_anti").select(
        "path", "sheet", F.lit(None).cast("long").alias("row_no"), F.lit(None).cast("array<string>").alias("cells"),
        F.lit("no such file").alias("error"))
    decoded = decode_workbooks(files.select("path", "content").join(wanted, "path"))
    return manifest.join(decoded.unionByName(absent), ["path", "sheet"])


# ---------------------------------------------------------------- encoding

@functools.cache
def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        s = chr(65 + rem) + s
    return s


def _cell_xml(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float, Decimal)):
        return f'<c r="{ref}"><v>{plain_number(str(value))}</v></c>'
    if isinstance(value, date):
        moment = value if isinstance(value, datetime) else datetime(value.year, value.month, value.day)
        days = (moment.replace(tzinfo=None) - FIRST_DAY) / timedelta(days=1)
        if days >= 61:  # earlier days are counted differently by different programs
            return f'<c r="{ref}" s="{1 + isinstance(value, datetime)}"><v>{days:.10g}</v></c>'
    text = _UNSAFE.sub(lambda found: f"_x{ord(found[0]):04X}_", str(value))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


class WorkbookWriter:
    """Writes an .xlsx row by row. When a sheet is full, a further one begins with the header."""

    def __init__(self, sheet: str = "Sheet1", header: Sequence | None = None, most_rows: int = SHEET_ROWS):
        self.sheet, self.header, self.most_rows = sheet, header, most_rows
        self.sheets, self.content = 0, io.BytesIO()
        self.archive = zipfile.ZipFile(self.content, "w", zipfile.ZIP_DEFLATED)
        self._begin_sheet()

    def _begin_sheet(self) -> None:
        self.sheets, self.rows = self.sheets + 1, 0
        self.part = self.archive.open(f"xl/worksheets/sheet{self.sheets}.xml", "w")
        self.part.write(f'<worksheet xmlns="{NS["m"]}"><sheetData>'.encode())
        if self.header is not None:
            self.add(self.header)

    def _end_sheet(self) -> None:
        self.part.write(b"</sheetData></worksheet>")
        self.part.close()

    def add(self, cells: Iterable) -> None:
        if self.rows == self.most_rows:
            self._end_sheet()
            self._begin_sheet()
        self.rows += 1
        xml = "".join(_cell_xml(f"{_col_letters(i)}{self.rows}", v) for i, v in enumerate(cells))
        self.part.write(f'<row r="{self.rows}">{xml}</row>'.encode())

    def close(self) -> bytes:
        """Finish the workbook and return it."""
        self._end_sheet()
        kinds, links = "application/vnd.openxmlformats-officedocument.spreadsheetml", NS["r"]
        numbers = range(1, self.sheets + 1)
        names = [self.sheet if n == 1 else f"{self.sheet} {n}" for n in numbers]
        parts = {
            "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Default Extension="xml" ContentType="{kinds}.worksheet+xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{kinds}.sheet.main+xml"/>'
            f'<Override PartName="/xl/styles.xml" ContentType="{kinds}.styles+xml"/></Types>',
            "_rels/.rels": f'<Relationships xmlns="{REL_NS}"><Relationship Id="r0" Type="{links}/officeDocument" '
            'Target="xl/workbook.xml"/></Relationships>',
            "xl/workbook.xml": f'<workbook xmlns="{NS["m"]}" xmlns:r="{links}"><sheets>' + "".join(
                f'<sheet name="{escape(name, {chr(34): "&quot;"})}" sheetId="{n}" r:id="r{n}"/>' for n, name in zip(numbers, names))
            + "</sheets></workbook>",
            "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{REL_NS}"><Relationship Id="r0" Type="{links}/styles" '
            'Target="styles.xml"/>' + "".join(
                f'<Relationship Id="r{n}" Type="{links}/worksheet" Target="worksheets/sheet{n}.xml"/>' for n in numbers)
            + "</Relationships>",
            # Style 1 shows a date, style 2 a date with its time.
            "xl/styles.xml": f'<styleSheet xmlns="{NS["m"]}"><fonts count="1"><font/></fonts><fills count="1"><fill/></fills>'
            '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs><cellXfs count="3">'
            '<xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/>'
            "</cellXfs></styleSheet>",
        }
        for name, xml in parts.items():
            self.archive.writestr(name, f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>{xml}')
        self.archive.close()
        return self.content.getvalue()


def write_workbook(rows: Iterable[Iterable], sheet: str = "Sheet1") -> bytes:
    """An .xlsx holding ``rows`` (sequences of cell values)."""
    writer = WorkbookWriter(sheet)
    for cells in rows:
        writer.add(cells)
    return writer.close()


def workbook_reports(audit: DataFrame, sheet: str = "Audit", rows_per_sheet: int = SHEET_ROWS) -> DataFrame:
    """One workbook per batch with its audit rows in column order under a header row.

    Rows arrive sorted and are written as they stream past, so only the compressed workbook
    is held in memory.
    """
    columns = audit.columns
    at = columns.index("batch_id")

    def write(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for block in blocks for row in zip(*(column.to_pylist() for column in block.columns)))
        for batch, lines in groupby(rows, key=lambda row: row[at]):
            writer, count = WorkbookWriter(sheet, columns, rows_per_sheet), 0
            for count, line in enumerate(lines, 1):
                writer.add(line)
            content = writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch], pa.string()), pa.array([writer.sheets], pa.int32()), pa.array([count], pa.int64()),
                 pa.array([content], pa.binary())], ["batch_id", "sheets", "rows", "content"])

    ordered = audit.repartition("batch_id").sortWithinPartitions("batch_id", *[c for c in columns if c != "batch_id"])
    return ordered.mapInArrow(write, REPORT_SCHEMA)
