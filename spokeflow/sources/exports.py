"""Landed trip exports, read from the landing tables.

A landing folder is described by three tables: ``export_files`` (one row per file),
``export_lines`` (one row per text line of CSV-like files, raw bytes) and
``workbook_cells`` (one row per non-empty workbook cell). Everything here is a
column expression or a join against a per-file table (one row per file), so the
line and cell tables are only ever scanned and filtered, never collected.

Each CSV file is bound by its own header: a multi-file CSV read binds by
position, which silently swaps columns when layouts differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.text import base_name, file_period, missing_to_null, strip_unicode
from spokeflow.schemas import CORE_COLUMNS, EXPORT_EXTENSIONS, header_lookup
from spokeflow.session import small_side

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

# Split at commas outside double quotes (an even number of quotes follows the comma).
_CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

TEXT_ROW_COLUMNS = ["file_id", "line_no", "source_file"] + CORE_COLUMNS

# Largest file count for which per-file tables (one row per file, or per header cell)
# are broadcast without counting each of them again.
MAX_BROADCAST_FILES = 200_000


def files_fit(files: DataFrame) -> bool:
    """Count the file listing once. Every per-file table derived from it has at most one
    row per file (a header map, one per header cell), so when the listing is small they
    can all be broadcast without counting each again."""
    return files.limit(MAX_BROADCAST_FILES + 1).count() <= MAX_BROADCAST_FILES


def per_file(df: DataFrame, small: bool | None = None) -> DataFrame:
    """A per-file table for a join: broadcast when the listing is known small, counted
    first when nothing is known, left to a shuffle join when the listing is large."""
    if small is None:
        return small_side(df)
    return F.broadcast(df) if small else df


class NoTripFilesError(RuntimeError):
    """Raised when the landing folder lists no trip export, or none of them loads."""


def _ext_rank(path: Column) -> Column:
    rank = None
    for i, ext in enumerate(EXPORT_EXTENSIONS):
        rank = F.when(path.endswith(ext), F.lit(i)) if rank is None else rank.when(path.endswith(ext), F.lit(i))
    return rank


def is_listed(path: Column) -> Column:
    """A trip export at the top of the landing folder with an exact (case-sensitive)
    .csv, .xlsx or .xls extension."""
    return ~path.contains("/") & _ext_rank(path).isNotNull()


def list_trip_files(files: DataFrame, fail_when_empty: bool = True) -> DataFrame:
    """Listed files with their period, extension rank and ingest order.

    Ingest order sorts by period in code-point order ('2023' before '2023-10'), then
    extension (CSV, XLSX, XLS), then path, leaving no ties. The order is a row number
    over the file listing (one row per file), which is metadata, not trip data.
    """
    path = F.col("path")
    listed = files.where(is_listed(path)).select(
        "file_id", "path", file_period(path).alias("period"), _ext_rank(path).cast("int").alias("ext_rank")
    )
    order = Window.orderBy("period", "ext_rank", "path")
    listed = listed.withColumn("ingest_order", F.row_number().over(order).cast("int"))
    if fail_when_empty and listed.isEmpty():
        raise NoTripFilesError("no trip export (.csv, .xlsx, .xls) is listed in the landing folder")
    return listed


def _listed_with(files: DataFrame, ext: str) -> DataFrame:
    return files.where(is_listed(F.col("path")) & F.col("path").endswith(ext))


def profile_csv_files(files: DataFrame, lines: DataFrame, small: bool | None = None) -> DataFrame:
    """Per listed .csv file with lines: its encoding ('UTF-8' when every line is valid
    UTF-8, a byte-order mark included, else 'ISO-8859-1', which accepts every byte), the
    raw bytes of its header line (null when line 0 is absent) and ``widths``, how many
    data lines have how many fields. The profile serves the decoding, the header map and the
    load report. Header lines are read apart, because an aggregation that also carries texts
    has to sort all lines."""
    csv_ids = per_file(_listed_with(files, ".csv").select("file_id"), small)
    csv_lines = lines.join(csv_ids, "file_id", "left_semi")
    text = F.col("content").cast("string")
    is_data = (F.col("line_no") > 0) & ~text.isin("", "\r")
    by_width = csv_lines.groupBy("file_id", F.when(is_data, field_count(F.col("content"))).alias("fields")).agg(
        F.bool_and(F.is_valid_utf8(text)).alias("utf8"), F.count(F.lit(1)).alias("lines"))
    profile = by_width.groupBy("file_id").agg(
        F.when(F.bool_and("utf8"), F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"),
        F.collect_list(F.when(F.col("fields").isNotNull(), F.struct("fields", "lines"))).alias("widths"),
    )
    headers = csv_lines.where(F.col("line_no") == 0).groupBy("file_id").agg(F.max("content").alias("header_content"))
    return profile.join(per_file(headers, small), "file_id", "left").select("file_id", "encoding", "header_content", "widths")


def detect_file_encoding(files: DataFrame, lines: DataFrame, small: bool | None = None) -> DataFrame:
    """'UTF-8' or 'ISO-8859-1' per listed .csv file that has lines (see profile_csv_files)."""
    return profile_csv_files(files, lines, small).select("file_id", "encoding")


def decode_line(content: Column, encoding: Column, header: Column) -> Column:
    """A line's text in its file's encoding, without the trailing carriage return and,
    for a header line, without a leading byte-order mark."""
    text = F.when(encoding == UTF8, content.cast("string")).otherwise(F.decode(content, LATIN1))
    text = F.when(content.cast("string").endswith("\r"), F.regexp_replace(text, "\r\\z", "")).otherwise(text)
    return F.when(header, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)


def decoded_lines(lines: DataFrame, encodings: DataFrame, small: bool | None = None) -> DataFrame:
    """Lines of the profiled CSV files as text, decoded by their file's encoding."""
    enc = per_file(encodings.select("file_id", "encoding"), small)
    text = decode_line(F.col("content"), F.col("encoding"), F.col("line_no") == 0)
    return lines.join(enc, "file_id").select("file_id", "line_no", text.alias("text"))


def canonical_column(header: Column) -> Column:
    """Canonical trip column of a normalised header cell, or null."""
    pairs = []
    for k, v in header_lookup().items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), header)


def normalise_header(cell: Column) -> Column:
    return F.lower(strip_unicode(cell))


def trip_header_map(files: DataFrame, lines: DataFrame, encodings: DataFrame | None = None,
                    small: bool | None = None) -> DataFrame:
    """One row per header cell of each listed CSV file: 0-based position, the cell
    stripped and lower-cased, and the canonical column it maps to (or null)."""
    if encodings is None:
        encodings = profile_csv_files(files, lines, small)
    if "header_content" in encodings.columns:
        # The profile already holds each header line: no second pass over the lines.
        header_lines = encodings.where(F.col("header_content").isNotNull()).select(
            "file_id", decode_line(F.col("header_content"), F.col("encoding"), F.lit(True)).alias("text")
        )
    else:
        header_lines = decoded_lines(lines.where(F.col("line_no") == 0), encodings, small)
    cells = header_lines.select("file_id", F.posexplode(F.split("text", ",", -1)).alias("position", "cell"))
    return cells.select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        normalise_header(F.col("cell")).alias("header"),
        canonical_column(normalise_header(F.col("cell"))).alias("column"),
    )


def column_positions(header_map: DataFrame, position_col: str = "position") -> DataFrame:
    """Per file: the header width and, per canonical column, the ascending positions
    that map to it (two spellings of one column give two positions)."""
    aggs = [F.count(F.lit(1)).alias("n_header"), F.max(position_col).alias("last_position")]
    for c in CORE_COLUMNS:
        aggs.append(
            F.sort_array(F.collect_list(F.when(F.col("column") == c, F.col(position_col)))).alias(f"pos_{c}")
        )
    return header_map.groupBy("file_id").agg(*aggs)


def max_positions(header_map: DataFrame) -> int:
    """The most header cells of one file that map to the same canonical column."""
    n = header_map.where(F.col("column").isNotNull()).groupBy("file_id", "column").count().agg(F.max("count")).first()[0]
    return max(int(n or 1), 1)


def unquote(field: Column) -> Column:
    """A CSV field's value: a double-quoted field loses its quotes and '""' becomes '"'."""
    return F.when(
        field.startswith('"') & field.endswith('"') & (F.length(field) >= 2),
        F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def field_values(fields: Column) -> Column:
    """The values of a line's fields: unquoted, null where missing. Each field is looked at once,
    however many columns it may be bound to."""
    return F.transform(F.transform(fields, unquote), missing_to_null)


def _bind(values: Column, positions: Column, k: int) -> Column:
    """First non-missing value among the (at most ``k``) ``positions``, left to right."""
    picks = [F.get(values, F.get(positions, i)) for i in range(k)]
    return picks[0] if k == 1 else F.coalesce(*picks)


def _bound_columns(values: Column, k: int = 1) -> list[Column]:
    """The 13 canonical columns from a line's ``field_values``."""
    out = []
    for c in CORE_COLUMNS:
        v = _bind(values, F.col(f"pos_{c}"), k)
        if c == "electric_bike":
            v = F.when(F.size(F.col(f"pos_{c}")) == 0, F.lit("False")).otherwise(v)
        out.append(v.alias(c))
    return out


def split_csv_line(text: Column) -> Column:
    """Fields of one CSV line as written (still quoted): split at commas outside double
    quotes. Lines without any quote (nearly all) take a plain split; only quoted lines
    pay for the quote-aware pattern. ``field_values`` unquotes them."""
    return F.when(text.contains('"'), F.split(text, _CSV_SPLIT, -1)).otherwise(F.split(text, ",", -1))


def field_count(content: Column) -> Column:
    """Number of CSV fields of a raw line: commas plus one for lines without quotes, the
    quote-aware split otherwise. Both encodings write commas and quotes as the same bytes,
    so the count needs no decoding by the file's own."""
    text = content.cast("string")
    commas = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(","), F.lit("")))
    return F.when(text.contains('"'), F.size(F.split(F.decode(content, LATIN1), _CSV_SPLIT, -1))).otherwise(commas + 1)


def csv_line_counts(encodings: DataFrame, header_map: DataFrame) -> DataFrame:
    """Per CSV file: non-empty data lines, lines read and lines rejected for having more
    fields than the header, from the profile alone."""
    widths = header_map.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_header"))
    rejected = F.col("width.fields") > F.col("n_header")
    return encodings.select("file_id", F.explode("widths").alias("width")).join(widths, "file_id").groupBy("file_id").agg(
        F.sum("width.lines").alias("data_rows"),
        F.sum(F.when(rejected, 0).otherwise(F.col("width.lines"))).alias("read_rows"),
        F.sum(F.when(rejected, F.col("width.lines")).otherwise(0)).alias("rejected_rows"),
    )


def csv_data_lines(files: DataFrame, lines: DataFrame, encodings: DataFrame | None = None,
                   header_map: DataFrame | None = None, small: bool | None = None) -> DataFrame:
    """Every non-empty data line of the listed CSV files, split into fields and joined
    with its file's column positions; ``rejected`` marks lines with more fields than
    their header. Keeps the decoded text for quarantine reports."""
    if encodings is None:
        encodings = profile_csv_files(files, lines, small)
    if header_map is None:
        header_map = trip_header_map(files, lines, encodings, small)
    positions = per_file(column_positions(header_map), small)
    names = per_file(_listed_with(files, ".csv").select("file_id", base_name(F.col("path")).alias("source_file")), small)
    filled = ~F.col("content").cast("string").isin("", "\r")
    data = decoded_lines(lines.where((F.col("line_no") > 0) & filled), encodings, small)
    data = data.withColumn("values", split_csv_line(F.col("text")))
    return (
        data.join(positions, "file_id")
        .join(names, "file_id")
        .withColumn("rejected", F.size("values") > F.col("n_header"))
    )


def parse_trip_lines(files: DataFrame, lines: DataFrame, encodings: DataFrame | None = None,
                     header_map: DataFrame | None = None, small: bool | None = None) -> DataFrame:
    """Data lines of the listed CSV files as the 13 canonical columns, as text."""
    if header_map is None:
        if encodings is None:
            encodings = profile_csv_files(files, lines, small)
        header_map = trip_header_map(files, lines, encodings, small)
    return bound_lines(csv_data_lines(files, lines, encodings, header_map, small), header_map)


def bound_lines(csv_lines: DataFrame, header_map: DataFrame) -> DataFrame:
    """The lines of ``csv_data_lines`` that are not rejected, as the 13 canonical columns."""
    data = csv_lines.where(~F.col("rejected")).withColumn("values", field_values(F.col("values")))
    return data.select("file_id", "line_no", "source_file", *_bound_columns(F.col("values"), max_positions(header_map)))


# Workbooks

EXCEL_EPOCH = "1899-12-30 00:00:00"
# Serial numbers of 0001-01-01 and 9999-12-31.
FIRST_SERIAL, LAST_SERIAL = -693593, 2958465


def _excel_serial_text(value: Column) -> Column:
    """Days since 1899-12-30 (with a fraction) as 'yyyy-MM-dd HH:mm:ss', to the nearest second.
    A number that is no day of the years 1 to 9999 keeps its own text."""
    days = value.try_cast("decimal(38,10)")
    in_calendar = days.between(FIRST_SERIAL, LAST_SERIAL)
    seconds = F.round(F.when(in_calendar, days) * 86400, 0).try_cast("long")
    ts = F.timestamp_add("SECOND", seconds, F.lit(EXCEL_EPOCH).cast("timestamp_ntz"))
    return F.when(in_calendar, F.date_format(ts, "yyyy-MM-dd HH:mm:ss")).otherwise(value)


def workbook_header_map(files: DataFrame, cells: DataFrame, small: bool | None = None) -> DataFrame:
    """Header cells (row 0 of the first sheet) of listed .xlsx files with their canonical column."""
    xlsx = per_file(_listed_with(files, ".xlsx").select("file_id"), small)
    head = cells.where((F.col("sheet_no") == 0) & (F.col("row_no") == 0)).join(xlsx, "file_id", "left_semi")
    return head.select(
        "file_id", F.col("col_no").alias("position"),
        normalise_header(F.col("value")).alias("header"),
        canonical_column(normalise_header(F.col("value"))).alias("column"),
    )


def workbook_data_cells(files: DataFrame, cells: DataFrame, small: bool | None = None) -> DataFrame:
    """Data cells (first sheet, rows after the header) of listed .xlsx files, each with
    its canonical column and its value as export text."""
    xlsx = per_file(_listed_with(files, ".xlsx").select("file_id"), small)
    header = per_file(
        workbook_header_map(files, cells, small).select("file_id", F.col("position").alias("col_no"), "column"), small
    )
    data = (
        cells.where((F.col("sheet_no") == 0) & (F.col("row_no") > 0))
        .join(xlsx, "file_id", "left_semi")
        .join(header, ["file_id", "col_no"], "left")
    )
    kind, value, column = F.col("cell_type"), F.col("value"), F.col("column")
    text = (
        F.when(kind == "s", missing_to_null(value))
        .when((kind == "n") & column.isin("departure", "return"), _excel_serial_text(value))
        .when(kind == "b", F.when(value == "1", F.lit("True")).when(value == "0", F.lit("False")).otherwise(value))
        .otherwise(value)
    )
    return data.select("file_id", "row_no", "col_no", "column", "value", text.alias("text"))


def read_trip_workbooks(files: DataFrame, cells: DataFrame, small: bool | None = None) -> DataFrame:
    """First-sheet rows of listed .xlsx files as the 13 canonical columns, as text.

    Cells are grouped per (file, row): for each canonical column the leftmost non-null
    value wins. Only the cells of one row meet in a group, so groups stay small however
    large a workbook is. Listed .xls files carry no readable cells and yield no rows.
    """
    data = workbook_data_cells(files, cells, small)
    aggs = []
    for c in CORE_COLUMNS:
        hit = (F.col("column") == c) & F.col("text").isNotNull()
        aggs.append(F.min_by(F.when(hit, F.col("text")), F.when(hit, F.col("col_no"))).alias(c))
    rows = data.groupBy("file_id", "row_no").agg(*aggs)
    header = workbook_header_map(files, cells, small)
    file_info = per_file(
        header.groupBy("file_id").agg(F.count_if(F.col("column") == "electric_bike").alias("_n_electric"))
        .join(files.select("file_id", base_name(F.col("path")).alias("source_file")), "file_id"),
        small,
    )
    rows = rows.join(file_info, "file_id")
    cols = [F.col(c) for c in CORE_COLUMNS]
    cols[CORE_COLUMNS.index("electric_bike")] = F.when(
        F.col("_n_electric") == 0, F.lit("False")
    ).otherwise(F.col("electric_bike")).alias("electric_bike")
    return rows.select("file_id", F.col("row_no").cast("long").alias("line_no"), "source_file", *cols)


def workbook_raw_rows(files: DataFrame, cells: DataFrame, small: bool | None = None) -> DataFrame:
    """Each first-sheet data row of listed .xlsx files as text: cell values of columns
    0 to the header's last, absent cells empty, joined by ','."""
    xlsx = per_file(_listed_with(files, ".xlsx").select("file_id"), small)
    sheet = cells.where(F.col("sheet_no") == 0).join(xlsx, "file_id", "left_semi")
    width = per_file(
        sheet.where(F.col("row_no") == 0).groupBy("file_id").agg(F.max("col_no").alias("last_col")), small
    )
    rows = sheet.where(F.col("row_no") > 0).groupBy("file_id", "row_no").agg(
        F.map_from_entries(F.collect_list(F.struct("col_no", "value"))).alias("cells")
    )
    raw = F.array_join(
        F.transform(F.sequence(F.lit(0), F.col("last_col")),
                    lambda i: F.coalesce(F.try_element_at(F.col("cells"), i), F.lit(""))),
        ",",
    )
    return rows.join(width, "file_id").select("file_id", F.col("row_no").cast("long").alias("line_no"), raw.alias("raw"))


def export_text_rows(files: DataFrame, lines: DataFrame, cells: DataFrame,
                     encodings: DataFrame | None = None, small: bool | None = None) -> DataFrame:
    """All export rows of listed files as canonical text columns: CSV lines and workbook rows."""
    return parse_trip_lines(files, lines, encodings, small=small).unionByName(read_trip_workbooks(files, cells, small))
