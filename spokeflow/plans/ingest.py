"""Trip ingest: landed exports in, one deduplicated, typed trips table out.

The chain is list -> detect encoding -> map headers -> parse CSV lines and workbook
rows -> keep the first copy of each trip -> coerce types -> drop incomplete rows ->
write. Up to the typed rows it is one lazy plan: the only shuffles of trip rows are the keep-first
aggregation (map-side reduced) and, for quarantine reports, one join. Lines are read
twice: once to profile each file, once to parse it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.operators import coercion, dedup
from spokeflow.schemas import CORE_COLUMNS, TRIPS_SCHEMA
from spokeflow.session import checkpointed, dataset_key, fresh_dir, job_dir
from spokeflow.sources import exports
from spokeflow.sources import landing as landing_source
from spokeflow.sources.sinks import VersionedTable
from spokeflow.sources.tables import Tables, table_path

log = logging.getLogger(__name__)

AUDIT_STAGES = ["read", "deduplicated", "complete", "loaded"]


@dataclass
class Landing:
    """The three landing tables of one landing folder."""

    files: DataFrame
    lines: DataFrame
    cells: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "Landing":
        """The landing tables stored as Parquet datasets in ``tables_dir``."""
        t = Tables(spark, tables_dir)
        return cls(t.export_files, t.export_lines, t.workbook_cells)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Landing":
        """The landing tables of a folder of raw export files, however large."""
        files = landing_source.folder_files(spark, folder)
        return cls(landing_source.export_files(files), landing_source.folder_lines(spark, folder),
                   landing_source.workbook_cells(files))

    @classmethod
    def from_files(cls, files: DataFrame) -> "Landing":
        """The landing tables of raw export files held in a table, one file per row."""
        return cls(landing_source.export_files(files), landing_source.export_lines(files), landing_source.workbook_cells(files))

    def written(self, tables_dir: str) -> "Landing":
        """Write the three tables into the new folder ``tables_dir``, where ``from_tables`` finds them."""
        tables = {"export_files": self.files, "export_lines": self.lines, "workbook_cells": self.cells}
        for name, table in tables.items():
            table.write.parquet(table_path(tables_dir, name))
        return Landing.from_tables(self.files.sparkSession, tables_dir)


@dataclass
class IngestPlan:
    """Every intermediate relation of one ingest, as lazy DataFrames."""

    small: bool
    listing: DataFrame
    encodings: DataFrame
    header_map: DataFrame
    csv_lines: DataFrame
    text_rows: DataFrame
    coerced: DataFrame

    @property
    def loaded(self) -> DataFrame:
        """The rows of the trips table."""
        return coercion.trips_layout(self.coerced.where(coercion.is_complete()))


def landing_fingerprint(files: DataFrame) -> str:
    """A fingerprint of the landed file listing (ids, paths, sizes, arrival times),
    computed as one aggregate; equal listings give equal fingerprints."""
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("file_id", "path", "byte_count", "landed_at").cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row.n}-{row.h}"


def plan_ingest(landing: Landing) -> IngestPlan:
    """Build the ingest plan. The per-file tables (listing, line profile, header map; one
    row per file or header cell) are checkpointed once, so the size checks before
    their broadcasts and every later use read them back instead of re-scanning lines."""
    small = exports.files_fit(landing.files)
    listing = checkpointed(exports.list_trip_files(landing.files, fail_when_empty=False))
    if listing.isEmpty():
        raise exports.NoTripFilesError("no trip export (.csv, .xlsx, .xls) is listed in the landing folder")
    encodings = checkpointed(exports.profile_csv_files(landing.files, landing.lines, small))
    header_map = checkpointed(exports.trip_header_map(landing.files, landing.lines, encodings, small))
    csv_lines = exports.csv_data_lines(landing.files, landing.lines, encodings, header_map, small)
    text_rows = exports.bound_lines(csv_lines, header_map).unionByName(exports.read_trip_workbooks(landing.files, landing.cells, small))
    coerced = coercion.coerce_trip_fields(dedup.surviving_rows(text_rows, listing, small))
    return IngestPlan(small, listing, encodings, header_map, csv_lines, text_rows, coerced)


def file_load_report(landing: Landing, plan: IngestPlan | None = None) -> DataFrame:
    """Per landed file: 'not_listed', 'failed' (listed .xls, or no header row),
    'empty' (header, no data rows) or 'loaded', with rows read and rows rejected."""
    files = landing.files
    if plan is None:
        small = exports.files_fit(files)
        listing = checkpointed(exports.list_trip_files(files, fail_when_empty=False))
        encodings = checkpointed(exports.profile_csv_files(files, landing.lines, small))
        header_map = checkpointed(exports.trip_header_map(files, landing.lines, encodings, small))
    else:
        small, listing, encodings, header_map = plan.small, plan.listing, plan.encodings, plan.header_map
    csv_stats = exports.csv_line_counts(encodings, header_map)
    csv_heads = header_map.select("file_id").distinct()
    wb_heads = exports.workbook_header_map(files, landing.cells, small).select("file_id").distinct()
    wb_stats = (
        exports.read_trip_workbooks(files, landing.cells, small)
        .groupBy("file_id").agg(F.count(F.lit(1)).alias("data_rows"))
        .select("file_id", "data_rows", F.col("data_rows").alias("read_rows"), F.lit(0).cast("long").alias("rejected_rows"))
    )
    stats = csv_stats.unionByName(wb_stats)
    heads = csv_heads.unionByName(wb_heads).withColumn("has_header", F.lit(True))
    rep = (
        files.select("file_id", "path")
        .join(listing.select("file_id", F.lit(True).alias("listed")), "file_id", "left")
        .join(heads, "file_id", "left")
        .join(stats, "file_id", "left")
    )
    listed = F.coalesce(F.col("listed"), F.lit(False))
    data_rows = F.coalesce(F.col("data_rows"), F.lit(0))
    status = (
        F.when(~listed, F.lit("not_listed"))
        .when(F.col("path").endswith(".xls") | F.col("has_header").isNull(), F.lit("failed"))
        .when(data_rows == 0, F.lit("empty"))
        .otherwise(F.lit("loaded"))
    )
    rep = rep.withColumn("status", status)
    return rep.select(
        "file_id", "path", "status",
        F.when(F.col("status") == "loaded", F.coalesce("read_rows", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_read"),
        F.when(F.col("status") == "loaded", F.coalesce("rejected_rows", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_rejected"),
    )


def quarantine_rows(landing: Landing, plan: IngestPlan, typed: DataFrame) -> DataFrame:
    """Every export row of a listed file that does not reach the trips table, with the
    first reason that applies: too_many_fields, duplicate or missing_required. ``typed``
    holds the rows that deduplication kept."""
    csv = plan.csv_lines.select("file_id", "line_no", F.col("text").alias("raw"), "rejected")
    rejected = csv.where("rejected").select("file_id", "line_no", F.lit("too_many_fields").alias("reason"), "raw")
    candidates = csv.where(~F.col("rejected")).drop("rejected").unionByName(
        exports.workbook_raw_rows(landing.files, landing.cells, plan.small)
    )
    kept = typed.select("file_id", "line_no", coercion.is_complete().alias("complete"))
    others = candidates.join(kept, ["file_id", "line_no"], "left").select(
        "file_id", "line_no",
        F.when(F.col("complete").isNull(), F.lit("duplicate"))
        .when(~F.col("complete"), F.lit("missing_required")).alias("reason"),
        "raw",
    ).where(F.col("reason").isNotNull())
    return rejected.unionByName(others)


@dataclass
class IngestResult:
    table: VersionedTable
    audit: DataFrame
    null_profile: DataFrame
    file_report: DataFrame

    def trips(self) -> DataFrame:
        return self.table.read()


def ingest_trips(spark: SparkSession, landing: Landing, target: str, mode: str = "overwrite",
                 quarantine: bool = False, resume: bool = False) -> IngestResult:
    """Ingest landed exports into the trips table at ``target``.

    The table is replaced by default and appended to only on request; either way the
    new version is published atomically. The work has two stages before that, each written
    down beside the table under a fingerprint of the landed files: the per-file load report,
    and the deduplicated, typed rows. With ``resume``, stages and a trips table already written
    for the same files are used as they are. The null profile (after deduplication and typing,
    before dropping incomplete rows) and the row counts of each stage are taken from the
    written rows, so tasks that run twice do not count twice. If asked, quarantined rows are
    written too. Fails when no file is listed or no file loads.
    """
    table = VersionedTable(spark, target)
    side = {name: VersionedTable(spark, f"{target.rstrip('/')}_reports/{name}")
            for name in ("file_load_report", "typed_rows", "null_profile", "row_audit", "quarantine")}
    files = landing_fingerprint(landing.files)
    plan = None

    def reused(stage: VersionedTable) -> bool:
        return resume and stage.holds(files)

    if quarantine or not (reused(side["file_load_report"]) and reused(side["typed_rows"])):
        plan = plan_ingest(landing)
    if not reused(side["file_load_report"]):
        side["file_load_report"].commit(file_load_report(landing, plan), tag=files)
    report = side["file_load_report"].read()
    if report.where("status = 'loaded'").isEmpty():
        raise exports.NoTripFilesError("no listed trip export could be loaded")
    if not reused(side["typed_rows"]):
        side["typed_rows"].commit(plan.coerced, tag=files)
    typed = side["typed_rows"].read()
    if not reused(table):
        table.commit(coercion.trips_layout(typed.where(coercion.is_complete())), mode=mode, tag=files)

    if not (reused(side["row_audit"]) and reused(side["null_profile"])):
        n_read, rejected = report.agg(F.sum("rows_read"), F.sum("rows_rejected")).first()
        kept, complete, *nulls = typed.agg(
            F.count(F.lit(1)), F.count_if(coercion.is_complete()), *[F.count_if(F.col(c).isNull()) for c in CORE_COLUMNS]).first()
        loaded = table.last_added().count()
        counts = zip(AUDIT_STAGES, (n_read, kept, complete, loaded), (rejected, n_read - kept, kept - complete, complete - loaded))
        audit = spark.createDataFrame(list(counts), "stage string, rows bigint, dropped bigint")
        profile = spark.createDataFrame(list(zip(CORE_COLUMNS, nulls)), "column string, nulls bigint")
        log.info("ingest read %d rows and rejected %d lines; %d were kept, %d loaded", n_read, rejected, kept, loaded)
        side["row_audit"].commit(audit.coalesce(1), tag=files)
        side["null_profile"].commit(profile.coalesce(1), tag=files)
    if quarantine:
        side["quarantine"].commit(quarantine_rows(landing, plan, typed))
    return IngestResult(table, side["row_audit"].read(), side["null_profile"].read(), report)


def trips_target(spark: SparkSession, tables_dir: str, name: str = "trips") -> str:
    return job_dir(spark, "ingest", dataset_key(tables_dir), name)


# Jobs over a folder of landing tables.

def read_landing_folder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the landing tables of the stored raw files and return the rows of all three."""
    landing = Landing.from_files(Tables(spark, tables_dir).folder_files).written(fresh_dir(spark, "landing", "tables"))
    return landing_source.stacked(landing.files, landing.lines, landing.cells)


def list_trip_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.list_trip_files(Landing.from_tables(spark, tables_dir).files)


def detect_file_encoding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    land = Landing.from_tables(spark, tables_dir)
    return exports.detect_file_encoding(land.files, land.lines)


def trip_header_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    land = Landing.from_tables(spark, tables_dir)
    return exports.trip_header_map(land.files, land.lines)


def parse_trip_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed CSV rows; the per-file counts of rejected lines are logged (one row per file)."""
    land = Landing.from_tables(spark, tables_dir)
    small = exports.files_fit(land.files)
    encodings = checkpointed(exports.profile_csv_files(land.files, land.lines, small))
    header_map = checkpointed(exports.trip_header_map(land.files, land.lines, encodings, small))
    for row in exports.csv_line_counts(encodings, header_map).where("rejected_rows > 0").collect():
        log.info("file %d: %d lines rejected for too many fields", row.file_id, row.rejected_rows)
    return exports.parse_trip_lines(land.files, land.lines, encodings, header_map, small)


def read_trip_workbooks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    land = Landing.from_tables(spark, tables_dir)
    return exports.read_trip_workbooks(land.files, land.cells)


def dedup_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    land = Landing.from_tables(spark, tables_dir)
    rows = exports.export_text_rows(land.files, land.lines, land.cells)
    return dedup.dedup_trips(rows, exports.list_trip_files(land.files))


def reexported_trip_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where trips exported again carry other values than the rows that the ingest keeps."""
    plan = plan_ingest(Landing.from_tables(spark, tables_dir))
    return dedup.changed_copies(plan.text_rows, plan.listing, plan.small)


def coerce_trip_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_ingest(Landing.from_tables(spark, tables_dir)).coerced


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coercion.null_profile(plan_ingest(Landing.from_tables(spark, tables_dir)).coerced)


def file_load_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_load_report(Landing.from_tables(spark, tables_dir))


def quarantine_trip_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest with quarantine on and return the quarantined rows it wrote."""
    target = trips_target(spark, tables_dir, "trips_with_quarantine")
    ingest_trips(spark, Landing.from_tables(spark, tables_dir), target, quarantine=True)
    return VersionedTable(spark, f"{target}_reports/quarantine").read()


def ingest_row_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = ingest_trips(spark, Landing.from_tables(spark, tables_dir), trips_target(spark, tables_dir))
    return result.audit


def ingest_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = ingest_trips(spark, Landing.from_tables(spark, tables_dir), trips_target(spark, tables_dir))
    return result.trips()


def empty_trips(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TRIPS_SCHEMA)
