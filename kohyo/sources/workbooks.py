"""Reading delivered workbooks (XLSX, or ZIP archives of XLSX and CSV) into the cell table.

Files are listed with Spark's ``binaryFile`` source, so every executor reads
its own files.  Each file is parsed inside ``mapInArrow``: an XLSX workbook
is a ZIP of XML parts, read with ``zipfile`` and streamed with
``xml.etree.ElementTree.iterparse``, so a large sheet is never held as a tree.
Its cells wait in a compressed temporary file until the whole workbook has been
read, since a file that breaks off gives no cells.
A ZIP archive contributes every XLSX and CSV member at any depth, under the
archive's name (a CSV member is one sheet named after the member).  The first
row of each sheet is its header row; data rows are numbered from 1 below it.  A file that cannot be read yields one row with its error
message, and the other files are unaffected.

Workbooks do not split, so parallelism is one task per file; Spark spreads
the files over the cluster.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import sys
import tempfile
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree.ElementTree import iterparse

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

INGEST_SCHEMA = ("review_year int, file string, sheet string, row bigint, position int, "
                 "header string, value string, modified_at timestamp, error string")

BATCH = 10_000  # cells handed on at once

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
_YEAR_IN_NAME = re.compile(r"(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])")


def column_number(letters: str) -> int:
    """'A' is 1, 'Z' 26, 'AA' 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def year_from_name(name: str) -> int | None:
    """A four-digit year (19xx or 20xx) standing alone in the file name, if any."""
    m = _YEAR_IN_NAME.search(name)
    return int(m.group(1)) if m else None


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    with z.open("xl/sharedStrings.xml") as f:
        for _, el in iterparse(f):
            if el.tag == _MAIN + "si":
                out.append("".join(t.text or "" for t in el.iter(_MAIN + "t")))
                el.clear()
    return out


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels = {}
    with z.open("xl/_rels/workbook.xml.rels") as f:
        for _, el in iterparse(f):
            if el.tag == _PKG_REL + "Relationship":
                target = el.get("Target")
                rels[el.get("Id")] = target.lstrip("/") if target.startswith("/") \
                    else posixpath.normpath(posixpath.join("xl", target))
    sheets = []
    with z.open("xl/workbook.xml") as f:
        for _, el in iterparse(f):
            if el.tag == _MAIN + "sheet":
                sheets.append((el.get("name"), rels[el.get(_REL + "id")]))
    return sheets


def _cell_text(el, strings: list[str]) -> str | None:
    kind = el.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in el.iter(_MAIN + "t"))
    v = el.find(_MAIN + "v")
    if v is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    return v.text or ""


def read_workbook(data: bytes | pa.Buffer) -> Iterator[tuple[str, int, int, str | None, str | None]]:
    """(sheet, row, position, header, value) for every present cell below each sheet's header row."""
    with zipfile.ZipFile(pa.BufferReader(data)) as z:
        strings = _shared_strings(z)
        for name, part in _sheet_parts(z):
            headers: dict[int, str] = {}
            header_row = None
            with z.open(part) as f:
                for _, el in iterparse(f):
                    if el.tag != _MAIN + "row":
                        continue
                    r = int(el.get("r"))
                    cells = []
                    for c in el.iter(_MAIN + "c"):
                        ref = _CELL_REF.match(c.get("r"))
                        cells.append((column_number(ref.group(1)), _cell_text(c, strings)))
                    el.clear()
                    if header_row is None:
                        header_row = r
                        headers = {pos: text for pos, text in cells}
                        continue
                    for pos, text in cells:
                        yield name, r - header_row, pos, headers.get(pos), text


def read_csv_sheet(data: bytes, sheet: str) -> Iterator[tuple[str, int, int, str | None, str | None]]:
    """(sheet, row, position, header, value) of a UTF-8 CSV (optional BOM); first row is the header."""
    reader = csv.reader(io.TextIOWrapper(pa.BufferReader(data), "utf-8-sig", newline=""))
    headers = next(reader, [])
    for r, values in enumerate(reader, 1):
        for pos, value in enumerate(values, 1):
            yield sheet, r, pos, headers[pos - 1] if pos <= len(headers) else None, value


def _sheets_in(name: str, data: bytes | pa.Buffer) -> Iterator[tuple[str, int, int, str | None, str | None]]:
    """Cells of a workbook, or of each XLSX and CSV member (any depth) of a ZIP archive.

    A CSV member is one sheet named after the member's file name.
    """
    if name.lower().endswith(".zip"):
        with zipfile.ZipFile(pa.BufferReader(data)) as z:
            for member in sorted(z.namelist()):
                if member.lower().endswith(".xlsx"):
                    yield from read_workbook(z.read(member))
                elif member.lower().endswith(".csv"):
                    yield from read_csv_sheet(z.read(member), posixpath.basename(member)[:-4])
    else:
        yield from read_workbook(data)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        stamp = b.schema.field("modificationTime").type
        schema = pa.schema([("review_year", pa.int32()), ("file", pa.string()), ("sheet", pa.string()), ("row", pa.int64()),
                            ("position", pa.int32()), ("header", pa.string()), ("value", pa.string()), ("modified_at", stamp), ("error", pa.string())])
        for path, when, data in zip(b["path"], b["modificationTime"], b["content"]):
            name = posixpath.basename(path.as_py())
            year = year_from_name(name)

            def batch(cells: list[tuple], error: str | None = None) -> pa.RecordBatch:
                same = lambda value, kind: pa.repeat(pa.scalar(value, kind), len(cells))
                sheet, row, position, header, value = zip(*cells)
                columns = [same(year, pa.int32()), same(name, pa.string()), pa.array(sheet, pa.string()), pa.array(row, pa.int64()),
                           pa.array(position, pa.int32()), pa.array(header, pa.string()), pa.array(value, pa.string()),
                           pa.repeat(when, len(cells)), same(error, pa.string())]
                return pa.record_batch(columns, schema=schema)

            with tempfile.TemporaryFile() as spool:
                try:
                    with pa.ipc.new_stream(spool, schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as kept:
                        cells = _sheets_in(name, data.as_buffer())
                        while some := list(islice(cells, BATCH)):
                            kept.write_batch(batch(some))
                except Exception as exc:  # a bad file becomes an error row; the others go on
                    yield batch([(None,) * 5], f"{type(exc).__name__}: {exc}")
                    continue
                spool.seek(0)
                yield from pa.ipc.open_stream(spool)


def ingest_workbooks(spark: SparkSession, path: str, glob: str = "*.{xlsx,zip}") -> DataFrame:
    """Every sheet of every workbook and archive under ``path`` as cells, plus error rows.

    ``review_year`` is taken from a four-digit year in the file name when there
    is one; otherwise it stays NULL for the release manifest to fill in
    (see ``cells_by_year``).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", "true").load(path)
    # One file per partition: a workbook is parsed whole by one task.
    n = max(1, files.select("path").count())
    return files.repartition(n, "path").mapInArrow(_parse_files, INGEST_SCHEMA)


def cells_of(ingested: DataFrame) -> DataFrame:
    """The cell rows of an ingest (error rows removed)."""
    return ingested.where(F.col("error").isNull()).drop("error")


def ingest_errors(ingested: DataFrame) -> DataFrame:
    """One row per file that could not be read, with the error message."""
    return ingested.where(F.col("error").isNotNull()).select("file", "modified_at", "error")
