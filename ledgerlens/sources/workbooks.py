"""Decoding uploaded .xlsx workbooks into positional cell rows.

Spark has no spreadsheet source, so workbooks, read as binary files or held in
a table's column, are decoded on the executors with ``mapInArrow``: each task
opens its files one at a time (a workbook is a zip of XML parts) and packs the
first sheet's rows as it reads them.  They are passed on once the whole sheet
was readable.  Only the first seven columns (A-G) are kept.  A file that cannot
be decoded yields one row with ``error`` set instead of failing the job.

Upload folders are laid out as ``<root>/<username>/<upload_id>/<file name>``
(path segments URL-quoted).
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
ROW, CELL, VALUE, INLINE, TEXT, RUN = (f"{NS_MAIN}{name}" for name in ("row", "c", "v", "is", "t", "r"))
CELL_COUNT = 7
# From 1899-12-30, where day numbers normally start, to 1904-01-01.
DAYS_TO_1904 = 1462
ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")

DECODED_SCHEMA = T.StructType(
    [T.StructField("upload_id", T.LongType()), T.StructField("username", T.StringType()),
     T.StructField("file_name", T.StringType()), T.StructField("row_no", T.LongType())]
    + [T.StructField(f"c{i}", T.StringType()) for i in range(CELL_COUNT)]
    + [T.StructField("from_1904", T.BooleanType()), T.StructField("error", T.StringType())]
)


def _unescape(text: str) -> str:
    """Undo the _xHHHH_ escapes spreadsheets use for control characters."""
    return ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _first_sheet(zf: zipfile.ZipFile) -> tuple[str, bool]:
    """Part name of the sheet listed first, and whether the workbook counts
    days from 1904.  A zip without these parts is no workbook (KeyError)."""
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    properties = book.find(f"{NS_MAIN}workbookPr")
    from_1904 = properties is not None and properties.get("date1904", "0").lower() in ("1", "true")
    rid = book.find(f"{NS_MAIN}sheets/{NS_MAIN}sheet").get(f"{NS_REL}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {rel.get("Id"): rel.get("Target") for rel in rels.iter(f"{NS_PKG_REL}Relationship")}
    target = targets[rid]
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}"), from_1904


def _text(element: ElementTree.Element) -> str:
    """The text of a string item: its own or that of its formatted runs, but
    not its reading aid (phonetic runs)."""
    own = [part for part in element if part.tag == TEXT] + [
        part for run in element if run.tag == RUN for part in run if part.tag == TEXT]
    return "".join(t.text or "" for t in own)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text(si) for si in root.iter(f"{NS_MAIN}si")]


def _number_text(v: str) -> str:
    """A number as plain decimal text, without exponent or '.0'."""
    try:
        number = float(v)
    except ValueError:
        return v
    if not math.isfinite(number):
        return v
    return str(int(number)) if number.is_integer() else format(Decimal(repr(number)), "f")


def decode_workbook(content: bytes) -> Iterator[tuple[int, list, bool]]:
    """Yield (0-based row number, seven cell texts, whether days count from
    1904) for each row element of the first sheet, in sheet order."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings = _shared_strings(zf)
        part, from_1904 = _first_sheet(zf)
        with zf.open(part) as sheet:
            next_row = 0
            for _, el in ElementTree.iterparse(sheet):
                if el.tag != ROW:
                    continue
                row_no = int(el.get("r")) - 1 if el.get("r") else next_row
                next_row = row_no + 1
                cells: list = [None] * CELL_COUNT
                position = 0
                for c in el.iter(CELL):
                    col = _column_index(c.get("r")) if c.get("r") else position
                    position = col + 1
                    if not 0 <= col < CELL_COUNT:
                        continue
                    kind = c.get("t")
                    if kind == "inlineStr":
                        inline = c.find(INLINE)
                        text = None if inline is None else _text(inline)
                    else:
                        v = c.find(VALUE)
                        raw = v.text if v is not None else None
                        if raw is None:
                            text = None
                        elif kind == "s":
                            text = strings[int(raw)]
                        elif kind in ("str", "b", "e"):
                            text = raw
                        else:
                            text = _number_text(raw)
                    cells[col] = None if text is None else _unescape(text)
                yield row_no, cells, from_1904
                el.clear()


# What the standard library raises for files that are cut off, damaged, encrypted or no workbook at all.
UNREADABLE = (
    zipfile.BadZipFile, zlib.error, struct.error, AttributeError, ElementTree.ParseError, EOFError, LookupError, OSError, RuntimeError, TypeError, ValueError,
)


BATCH_ROWS = 10_000
ARROW_TYPES = [{T.LongType(): pa.int64(), T.BooleanType(): pa.bool_()}.get(field.dataType, pa.string()) for field in DECODED_SCHEMA]


def _decode_file(file: list, content: bytes) -> list[pa.RecordBatch]:
    """The rows of one file, packed as they are read; a damaged file gives its error only."""
    batches, rows = [], []
    no_rows = [*file, None, *[None] * CELL_COUNT, None, None]

    def pack() -> None:
        columns = zip(*rows)
        batches.append(pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, ARROW_TYPES)], DECODED_SCHEMA.names))
        rows.clear()

    try:
        for row_no, cells, from_1904 in decode_workbook(content):
            rows.append([*file, row_no, *cells, from_1904, None])
            if len(rows) == BATCH_ROWS:
                pack()
        if not batches and not rows:
            rows.append(no_rows)
        if rows:
            pack()
    except UNREADABLE as exc:
        batches, rows = [], [[*no_rows[:-1], f"{type(exc).__name__}: {exc}"]]
        pack()
    return batches


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for files in batches:
        for row in range(files.num_rows):
            *file, content = (column[row].as_py() for column in files.columns)
            yield from _decode_file(file, content or b"")


def decode_contents(files: DataFrame) -> DataFrame:
    """Positional cell rows of workbook files.

    ``files`` has the columns upload_id, username, file_name and content.  A
    file without any row gives one row of nulls, one that cannot be decoded
    (null content too) such a row with ``error`` set.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select("upload_id", "username", "file_name", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)


def whole_days(cells: DataFrame) -> DataFrame:
    """Cells whose day numbers in the first column are whole and count from
    1899-12-30, also where the workbook counts from 1904."""
    number = F.when(F.col("c0").rlike(r"^[0-9]{1,9}(\.[0-9]+)?$"), F.floor(F.col("c0").try_cast("double")))
    day = number + F.when(F.col("from_1904"), F.lit(DAYS_TO_1904)).otherwise(F.lit(0))
    return cells.withColumn("c0", F.coalesce(day.cast("string"), F.col("c0")))


def decode_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Decode every workbook (``*.xls*``) under ``root`` into positional cell rows with
    username, upload_id and file_name taken from the folder layout."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xls*")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    parts = F.split(F.col("path"), "/")
    n = F.size(parts)
    return decode_contents(files.select(
        F.get(parts, n - 2).try_cast("long").alias("upload_id"),
        F.url_decode(F.get(parts, n - 3)).alias("username"),
        F.url_decode(F.get(parts, n - 1)).alias("file_name"),
        "content",
    ))
