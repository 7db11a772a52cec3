"""Reading report workbooks (.xlsx) as a distributed Spark job.

Spark has no spreadsheet source, so each workbook's bytes are decoded on the
executors by ``mapInArrow``: a binary-file listing goes in, one ``sheets`` row
per file comes out (title, header row, data rows, or the reason it failed).
Decoding uses only ``zipfile`` and ``xml.etree`` from the standard library, so
nothing has to be installed on the workers. Every later step - cleaning,
unpivoting, coercing counts - is a Spark expression over these rows.

A workbook is decoded completely before anything is emitted for it, so a file
either contributes its rows or fails as a whole.
"""

from __future__ import annotations

import io
import os
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from fnmatch import fnmatchcase
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmarket import defaults, schemas

_REL_OFFICE_DOCUMENT = "/officeDocument"
_REL_SHARED_STRINGS = "/sharedStrings"
_CELL_REF = re.compile(r"([A-Za-z]+)(\d+)")


class WorkbookError(Exception):
    """A file that cannot be read as a report workbook."""


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _attr(element, name: str):
    for key, value in element.attrib.items():
        if _local(key) == name:
            return value
    return None


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters.upper():
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _rich_text(element) -> str:
    """Text of a shared or inline string: all <t> runs, phonetic runs left out."""
    parts = []

    def walk(node):
        name = _local(node.tag)
        if name == "rPh":
            return
        if name == "t":
            parts.append(node.text or "")
            return
        for child in node:
            walk(child)

    walk(element)
    return "".join(parts)


def _relationships(archive: zipfile.ZipFile, rels_path: str) -> list[tuple[str, str, str]]:
    if rels_path not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read(rels_path))
    return [(rel.get("Id"), rel.get("Type") or "", rel.get("Target") or "")
            for rel in root if _local(rel.tag) == "Relationship"]


def _resolve(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(base_dir, target))


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Paths of the first worksheet and of the shared-string table."""
    names = set(archive.namelist())
    workbook = "xl/workbook.xml"
    for _, rel_type, target in _relationships(archive, "_rels/.rels"):
        if rel_type.endswith(_REL_OFFICE_DOCUMENT):
            workbook = _resolve("", target)
    if workbook not in names:
        raise WorkbookError("workbook part is missing")
    base = posixpath.dirname(workbook)
    rels = _relationships(archive, f"{base}/_rels/{posixpath.basename(workbook)}.rels")
    by_id = {rel_id: (rel_type, target) for rel_id, rel_type, target in rels}
    root = ElementTree.fromstring(archive.read(workbook))
    first_sheet = None
    for node in root.iter():
        if _local(node.tag) == "sheet":
            rel_id = _attr(node, "id")
            rel = by_id.get(rel_id)
            if rel is not None:
                first_sheet = _resolve(base, rel[1])
            break
    if first_sheet is None:
        fallback = f"{base}/worksheets/sheet1.xml"
        first_sheet = fallback if fallback in names else None
    if first_sheet is None or first_sheet not in names:
        raise WorkbookError("workbook has no first sheet")
    shared = None
    for rel_type, target in by_id.values():
        if rel_type.endswith(_REL_SHARED_STRINGS):
            shared = _resolve(base, target)
    if shared is None and f"{base}/sharedStrings.xml" in names:
        shared = f"{base}/sharedStrings.xml"
    if shared is not None and shared not in names:
        shared = None
    return first_sheet, shared


def _shared_strings(archive: zipfile.ZipFile, part: str | None) -> list[str]:
    if part is None:
        return []
    root = ElementTree.fromstring(archive.read(part))
    return [_rich_text(si) for si in root if _local(si.tag) == "si"]


def _cell_value(cell, shared: list[str]) -> str | None:
    """A cell as text; NULL for empty and error cells."""
    kind = cell.get("t") or "n"
    if kind == "e":
        return None
    if kind == "inlineStr":
        for child in cell:
            if _local(child.tag) == "is":
                value = _rich_text(child)
                return value if value != "" else None
        return None
    raw = None
    for child in cell:
        if _local(child.tag) == "v":
            raw = child.text
            break
    if raw is None or raw == "":
        return None
    if kind == "s":
        index = int(raw)
        if index < 0 or index >= len(shared):
            raise WorkbookError(f"shared string {index} is missing")
        value = shared[index]
        return value if value != "" else None
    return raw


def _sheet_rows(archive: zipfile.ZipFile, part: str, shared: list[str]) -> dict[int, dict[int, str]]:
    """Non-empty cells by 1-based sheet row and 0-based column."""
    rows: dict[int, dict[int, str]] = {}
    row_no = 0
    for _, element in ElementTree.iterparse(io.BytesIO(archive.read(part)), events=("end",)):
        if _local(element.tag) != "row":
            continue
        row_attr = element.get("r")
        row_no = int(row_attr) if row_attr else row_no + 1
        cells: dict[int, str] = {}
        col = -1
        for cell in element:
            if _local(cell.tag) != "c":
                continue
            ref = cell.get("r")
            match = _CELL_REF.fullmatch(ref) if ref else None
            col = _column_index(match.group(1)) if match else col + 1
            value = _cell_value(cell, shared)
            if value is not None:
                cells[col] = value
        if cells:
            rows[row_no] = cells
        element.clear()
    return rows


def read_cells(content: bytes | None) -> dict[int, dict[int, str]]:
    """The non-empty cells of a workbook's first sheet, by 1-based row and 0-based column.

    Raises :class:`WorkbookError` with the reason for a file that is no readable workbook.
    """
    if not content:
        raise WorkbookError("empty file (0 bytes)")
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, ValueError, OSError) as exc:
        raise WorkbookError(f"not an xlsx workbook (not a zip archive): {exc}") from exc
    with archive:
        try:
            sheet_part, shared_part = _locate_parts(archive)
            return _sheet_rows(archive, sheet_part, _shared_strings(archive, shared_part))
        except (zipfile.BadZipFile, zlib.error, EOFError, OSError, KeyError, ValueError,
                ElementTree.ParseError) as exc:
            raise WorkbookError(f"unreadable workbook (truncated or corrupt): {type(exc).__name__}: {exc}") from exc


def decode_workbook(content: bytes | None):
    """Decode one report workbook.

    Returns ``(readable, error, title, headers, rows)``: ``headers`` is the
    header row from column A, ``rows`` a list of ``(row_no, cells)`` for the
    sheet rows below it, cells padded or cut to the header width (at least two
    columns, so the maker column is always present). A file that cannot be read
    has ``readable`` false; a readable sheet whose maker-column header is not
    empty is readable but fails with an error.
    """
    try:
        cells = read_cells(content)
    except WorkbookError as exc:
        return False, str(exc), None, None, None
    title = cells.get(defaults.TITLE_ROW, {}).get(0)
    header_cells = cells.get(defaults.HEADER_ROW, {})
    width = max(max(header_cells, default=-1) + 1, defaults.MAKER_COLUMN + 1)
    headers = [header_cells.get(i) for i in range(width)]
    maker_header = headers[defaults.MAKER_COLUMN]
    if maker_header is not None:
        return True, f"maker column header is not empty (found {maker_header!r})", title, headers, None
    rows = []
    for row_no in sorted(r for r in cells if r >= defaults.FIRST_DATA_ROW):
        row = cells[row_no]
        rows.append((row_no, [row.get(i) for i in range(width)]))
    return True, None, title, headers, rows


_SHEET_ROW_TYPE = pa.struct([pa.field("row_no", pa.int32()), pa.field("cells", pa.list_(pa.string()))])


_FILES_PER_OUTPUT_BATCH = 256
_FILES_PER_TASK = 1000


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each incoming Arrow batch, emitting at most ``_FILES_PER_OUTPUT_BATCH`` files per output batch.

    Input batches are capped in bytes by ``spark.sql.execution.arrow.maxBytesPerBatch``;
    slicing bounds the decoded output the same way however large the workbooks are.
    """
    names = [f.name for f in schemas.SHEETS.fields]
    for whole in batches:
        for start in range(0, whole.num_rows, _FILES_PER_OUTPUT_BATCH):
            batch = whole.slice(start, _FILES_PER_OUTPUT_BATCH)
            readable, errors, titles, headers, rows = [], [], [], [], []
            for content in batch.column("content").to_pylist():
                ok, error, title, header, body = decode_workbook(content)
                readable.append(ok)
                errors.append(error)
                titles.append(title)
                headers.append(header)
                rows.append(None if body is None else [{"row_no": r, "cells": c} for r, c in body])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("path"),
                    batch.column("modification_time"),
                    pa.array(readable, pa.bool_()),
                    pa.array(errors, pa.string()),
                    pa.array(titles, pa.string()),
                    pa.array(headers, pa.list_(pa.string())),
                    pa.array(rows, pa.list_(_SHEET_ROW_TYPE)),
                ],
                names=names,
            )


def report_files_only(files: DataFrame, suffix: str = ".xlsx") -> DataFrame:
    """Keep listing rows whose path ends with the report suffix (case-sensitive).

    A filter on ``path`` is pushed into the Parquet scan, and it runs before
    any bytes reach Python.
    """
    return files.filter(F.col("path").endswith(suffix))


def decode_reports(files: DataFrame) -> DataFrame:
    """Decode every workbook of a listing into one ``sheets`` row per file.

    ``files`` has the columns of a binary-file listing (path,
    modification_time, content). The decode runs in Python workers on the
    executors, batch by batch through Arrow. Decoding costs far more than
    moving the bytes, so the files are first dealt out evenly: to as many tasks
    as there are cores, or more for many files.
    """
    listing = files.select(
        "path",
        F.col("modification_time").cast("timestamp_ntz").alias("modification_time"),
        "content",
    )
    if not files.isStreaming:
        tasks = max(files.sparkSession.sparkContext.defaultParallelism, files.count() // _FILES_PER_TASK)
        listing = listing.repartition(tasks, "path")
    return listing.mapInArrow(_decode_batches, schemas.SHEETS)


def scan_report_folder(spark: SparkSession, folders: str | list[str], glob: str = "*.xlsx",
                       recursive: bool = False) -> DataFrame:
    """List the report files of one or more landing folders as a binary-file scan.

    Not recursive by default, as a landing folder holds one run's downloads.
    ``glob`` is case-sensitive, and names that start with ``_`` or ``.`` are
    skipped. Empty downloads are listed too, with length 0: the binary-file
    source leaves them out, so their names come from the folder's own listing.
    """
    paths = [folders] if isinstance(folders, str) else list(folders)
    reader = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
              .option("recursiveFileLookup", str(recursive).lower()))
    scanned = reader.load(paths).unionByName(_empty_files(spark, paths, glob, recursive))
    return scanned.select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


def _empty_mounted_files(folder: str, glob: str, recursive: bool) -> Iterator[tuple[str, int]]:
    """Path and modification time in milliseconds of the zero-byte files of a mounted folder."""
    for top, below, names in os.walk(os.path.abspath(folder), followlinks=True):
        for path in (os.path.join(top, name) for name in names if fnmatchcase(name, glob) and name[0] not in "_."):
            if os.path.isfile(path) and os.path.getsize(path) == 0:
                yield f"file:{path}", os.stat(path).st_mtime_ns // 1_000_000
        if not recursive:
            below.clear()


def _empty_files(spark: SparkSession, folders: list[str], glob: str, recursive: bool) -> DataFrame:
    """The zero-byte files of the folders as rows of the binary-file source.

    Mounted folders are listed by the operating system, since asking the JVM for
    one file after the other takes milliseconds each.
    """
    found = []
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if system.getUri().getScheme() == "file":
            found += _empty_mounted_files(path.toUri().getPath(), glob, recursive)
            continue
        files = system.listFiles(path, recursive)
        while files.hasNext():
            file = files.next()
            name = file.getPath().getName()
            if file.getLen() == 0 and fnmatchcase(name, glob) and name[0] not in "_.":
                found.append((file.getPath().toString(), file.getModificationTime()))
    return spark.createDataFrame(found, "path string, time long").select(
        "path", F.timestamp_millis("time").alias("modificationTime"), F.lit(0).cast("bigint").alias("length"),
        F.lit(b"").alias("content"))
