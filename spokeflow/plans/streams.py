"""Streaming jobs over a folder of stored tables: each stored table is read as a
file stream (only its own files), run until caught up, and restartable from its
checkpoint in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.session import dataset_key, job_dir
from spokeflow.sources.tables import Tables, table_path
from spokeflow.streaming.departures import stream_hourly_departures
from spokeflow.streaming.ingest import stream_ingest_trips
from spokeflow.streaming.stations import stream_station_latest


def _dirs(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    base = job_dir(spark, "streams", dataset_key(tables_dir), name)
    return f"{base}/checkpoint", f"{base}/table"


def stream_source(tables_dir: str, name: str) -> str:
    """The stored table as a stream's input, be it one file or a folder of part files. Spark
    takes a plain path for a folder, so the path is written as a pattern that only it matches."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_hourly_departures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, output = _dirs(spark, tables_dir, "hourly_departures")
    stations = Tables(spark, tables_dir).stations
    return stream_hourly_departures(spark, stream_source(tables_dir, "raw_trips"), stations, checkpoint, output)


def stream_station_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, output = _dirs(spark, tables_dir, "station_latest")
    return stream_station_latest(spark, stream_source(tables_dir, "station_snapshots"), checkpoint, output)


def stream_ingest_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, output = _dirs(spark, tables_dir, "ingest_trips")
    t = Tables(spark, tables_dir)
    return stream_ingest_trips(spark, stream_source(tables_dir, "export_files"), t.export_lines, t.workbook_cells,
                               checkpoint, output)
