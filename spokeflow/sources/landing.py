"""Landing tables built from raw export files.

``export_files`` lists the files, ``export_lines`` holds the raw byte lines of the CSV
files, and ``workbook_cells`` the cells of .xlsx workbooks. They are built from a table
with one file per row (``file_id``, ``path``, ``modified_at``, ``content``) or straight from
a folder. A folder's CSV files may be of any size: they are read in splits by many tasks,
and each line's number is its place in its split plus the lines of the splits before.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.session import fresh_dir, small_side

BYTES = "ISO-8859-1"  # maps every byte to one character and back
CSV_FILES, WORKBOOKS = "(?i)\\.csv$", "(?i)\\.xlsx$"

CELLS_SCHEMA = (
    "file_id long, sheet_no int, sheet_name string, row_no int, col_no int, cell_type string, value string"
)


def relative_path(path: Column, folder: str) -> Column:
    """A file's path below ``folder``, percent-decoded; a literal '+' stays a '+'."""
    full = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(full, r"^.*?" + re.escape(folder.rstrip("/").split(":", 1)[-1]) + r"/(.*)$", 1)


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder``, one per row: a stable id (hash of the relative path), the
    relative path, ``modified_at``, ``byte_count`` and ``content``, which is only read if used."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    path = relative_path(F.col("path"), folder)
    return files.select(
        F.xxhash64(path).alias("file_id"), path.alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), F.col("length").alias("byte_count"), "content",
    )


def export_files(files: DataFrame) -> DataFrame:
    """One row per file of any kind: its id, path, size and arrival time."""
    size = F.col("byte_count") if "byte_count" in files.columns else F.octet_length("content").cast("long")
    return files.select("file_id", "path", size.alias("byte_count"), F.col("modified_at").alias("landed_at"))


def export_lines(files: DataFrame) -> DataFrame:
    """One row per line of each CSV file, as raw bytes without the '\\n'.

    Nothing is decoded: bytes are mapped one-to-one onto characters, split and mapped back."""
    text = F.decode("content", BYTES)
    # A final '\n' ends the last line; it does not start another one.
    lines = F.split(F.regexp_replace(text, "\n\\z", ""), "\n", -1)
    csv = files.where(F.col("path").rlike(CSV_FILES) & (F.octet_length("content") > 0))
    return csv.select("file_id", F.posexplode(lines).alias("line_no", "line")).select(
        "file_id", F.col("line_no").cast("long"), F.encode("line", BYTES).alias("content"))


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``export_lines`` of all CSV files under ``folder``, read in splits.

    The lines are written once, with their split and their place in it; the numbers come from
    the line counts of the splits, a far smaller table. The text reader drops a byte-order mark,
    which is put back where a file's lines are three bytes short of its size."""
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.[cC][sS][vV]").option("lineSep", "\n").text(folder)
    raw = text.select(
        F.xxhash64(relative_path(F.col("_metadata.file_path"), folder)).alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"), F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("content"),
    )
    path = fresh_dir(spark, "landing", "lines")
    raw.write.parquet(path)
    lines = spark.read.schema(raw.schema).parquet(path)
    splits = lines.groupBy("file_id", "split").agg(
        F.min("place").alias("first"), F.count("*").alias("n"), F.sum(F.octet_length("content") + 1).alias("bytes"), F.max("file_size").alias("file_size"))
    in_file = Window.partitionBy("file_id")
    before = F.sum("n").over(in_file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    offsets = small_side(splits.select(
        "file_id", "split", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        (F.col("file_size") - F.sum("bytes").over(in_file) >= 2).alias("marked")))
    number = F.col("place") + F.col("shift")
    content = F.when(F.col("marked") & (number == 0), F.concat(F.lit(b"\xef\xbb\xbf"), "content")).otherwise(F.col("content"))
    return lines.join(offsets, ["file_id", "split"]).select("file_id", number.alias("line_no"), content.alias("content"))


MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def column_number(letters: str) -> int:
    """'A' is 0, 'Z' 25, 'AA' 26."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - 64
    return number - 1


def plain_text(node: ElementTree.Element) -> str:
    """The text of a string item, of all its formatted runs, without phonetic hints."""
    parts = [*node.findall(f"{MAIN}t"), *node.findall(f"{MAIN}r/{MAIN}t")]
    return "".join(part.text or "" for part in parts)


def cell_value(cell: ElementTree.Element, shared: list[str]) -> tuple[str, str | None]:
    """A cell's type ('s' text, 'n' number or date, 'b' boolean) and value. A formula counts as its
    stored result, an error value as text."""
    kind, value = cell.get("t", "n"), cell.find(f"{MAIN}v")
    stored = None if value is None else value.text
    if kind == "inlineStr":
        inline = cell.find(f"{MAIN}is")
        return "s", None if inline is None else plain_text(inline)
    if kind == "s":
        return "s", None if stored is None else shared[int(stored)]
    return {"str": "s", "e": "s", "b": "b"}.get(kind, "n"), stored


def sheet_cells(root: ElementTree.Element, shared: list[str]) -> Iterator[tuple[int, int, str, str]]:
    """Row, column, type and value of each cell that is not empty. Rows and cells may leave out
    where they stand; they then follow the one before."""
    row_no = -1
    for row in root.iter(f"{MAIN}row"):
        row_no = int(row.get("r", row_no + 2)) - 1
        col_no = -1
        for cell in row.findall(f"{MAIN}c"):
            place = re.match("[A-Z]+", cell.get("r", ""))
            col_no = column_number(place[0]) if place else col_no + 1
            kind, value = cell_value(cell, shared)
            if value:
                yield row_no, col_no, kind, value


def workbook_rows(data: bytes) -> list[tuple]:
    """``CELLS_SCHEMA`` without the file id for one workbook, sheets in the order it shows them."""
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        def part(name: str) -> ElementTree.Element:
            return ElementTree.fromstring(book.read(name))

        shared = [plain_text(item) for item in part("xl/sharedStrings.xml")] if "xl/sharedStrings.xml" in book.namelist() else []
        targets = {r.get("Id"): posixpath.join("/xl", r.get("Target")) for r in part("xl/_rels/workbook.xml.rels")}
        sheets = part("xl/workbook.xml").findall(f"{MAIN}sheets/{MAIN}sheet")
        return [
            (number, sheet.get("name"), *cell) for number, sheet in enumerate(sheets)
            for cell in sheet_cells(part(posixpath.normpath(targets[sheet.get(RELATION)]).lstrip("/")), shared)
        ]


UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, LookupError, ValueError, TypeError, EOFError, NotImplementedError)


def workbook_cells(files: DataFrame) -> DataFrame:
    """The cells of every workbook, one file at a time; an unreadable workbook has none and is
    reported as failed by the ingest."""
    def decoded(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in CELLS_SCHEMA.split(", ")]
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                try:
                    rows = workbook_rows(content)
                except UNREADABLE:
                    continue
                yield pd.DataFrame([(file_id, *row) for row in rows], columns=columns)

    return files.where(F.col("path").rlike(WORKBOOKS)).select("file_id", "content").mapInPandas(decoded, CELLS_SCHEMA)


def stacked(files: DataFrame, lines: DataFrame, cells: DataFrame) -> DataFrame:
    """The rows of the three landing tables in one, told apart by ``target``."""
    tables = {"export_files": files, "export_lines": lines, "workbook_cells": cells}
    named = [table.select(F.lit(name).alias("target"), *table.columns) for name, table in tables.items()]
    both = named[0].unionByName(named[1], allowMissingColumns=True).unionByName(named[2], allowMissingColumns=True)
    return both.select("target", "file_id", "path", "byte_count", "landed_at", "line_no", "content",
                       "sheet_no", "sheet_name", "row_no", "col_no", "cell_type", "value")
