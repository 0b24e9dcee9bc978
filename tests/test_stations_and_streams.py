"""Station feed jobs and streaming jobs: merges, idempotence and restarts."""

import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokeflow.operators import flows, staging
from spokeflow.plans import streams
from spokeflow.session import fresh_dir
from spokeflow.sources.tables import Tables
from spokeflow.streaming.departures import stream_hourly_departures
from spokeflow.streaming.stations import SNAPSHOT_SCHEMA
from tests.compare import assert_same_rows


def _feed(spark, bodies):
    """Invented feed responses, one per (id, hour, element list)."""
    rows = [(i, datetime(2024, 1, 1, hour), 200, '{"data": {"stations": [%s]}}' % stations) for i, hour, stations in bodies]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


@pytest.mark.parametrize("parts", [None, 3])
def test_stream_jobs_read_tables_of_one_file_or_many(spark, small_dir, parts):
    folder = fresh_dir(spark, "test-stream-tables")
    for name in ("raw_trips", "stations", "station_snapshots", "export_files", "export_lines", "workbook_cells"):
        table = Tables(spark, small_dir)
        path = f"{folder}/{name}.parquet"
        if parts:
            spark.read.parquet(table.path(name)).repartition(parts).write.parquet(path)
        else:
            os.makedirs(folder, exist_ok=True)
            shutil.copy(table.path(name), path)
    t = Tables(spark, small_dir)
    want = flows.hourly_departures(staging.staged_trips_core(t.raw_trips), t.stations).toPandas()
    assert_same_rows(streams.stream_hourly_departures_job(spark, folder), want)
    assert streams.stream_station_latest_job(spark, folder).count() > 0
    assert streams.stream_ingest_trips_job(spark, folder).count() > 0


def _split_trips(spark, small_dir, parts):
    """Write raw_trips as several files so the stream sees several micro-batches."""
    folder = fresh_dir(spark, "test-stream-input")
    raw = Tables(spark, small_dir).raw_trips
    for i in range(parts):
        raw.where(F.pmod(F.xxhash64(*raw.columns), F.lit(parts)) == i).write.parquet(f"{folder}/part{i}")
    return folder


def test_stream_departures_equals_batch_and_survives_restart(spark, small_dir):
    folder = _split_trips(spark, small_dir, 3)
    stations = Tables(spark, small_dir).stations
    base = fresh_dir(spark, "test-stream")
    reader_dir = folder + "/*"
    got = stream_hourly_departures(spark, reader_dir, stations, base + "/ckpt", base + "/out",
                                   max_files_per_trigger=1)
    again = stream_hourly_departures(spark, reader_dir, stations, base + "/ckpt", base + "/out",
                                     max_files_per_trigger=1)
    raw = Tables(spark, small_dir).raw_trips
    want = flows.hourly_departures(staging.staged_trips_core(raw), stations).toPandas()
    assert_same_rows(got, want)
    assert_same_rows(again, want)


def test_stream_ingest_in_several_batches_keeps_first_arrival(spark, small_dir):
    from spokeflow.streaming.ingest import stream_ingest_trips

    t = Tables(spark, small_dir)
    folder = fresh_dir(spark, "test-landed-files")
    # Files land in three groups by arrival time; each group is one micro-batch.
    files = t.export_files.withColumn("_g", F.ntile(3).over(Window.orderBy("landed_at", "file_id")))
    for g in (1, 2, 3):
        files.where(F.col("_g") == g).drop("_g").write.parquet(f"{folder}/batch{g}")
    base = fresh_dir(spark, "test-stream-ingest")
    got = stream_ingest_trips(spark, folder + "/*", t.export_lines, t.workbook_cells, base + "/ckpt", base + "/out",
                              max_files_per_trigger=1)
    again = stream_ingest_trips(spark, folder + "/*", t.export_lines, t.workbook_cells, base + "/ckpt", base + "/out",
                                max_files_per_trigger=1)
    # One batch over all files, first copy by arrival order, gives the same table.
    from spokeflow.streaming.ingest import batch_survivors

    whole = batch_survivors(t.export_files, t.export_lines, t.workbook_cells).where("complete")
    want = whole.select(*got.columns).toPandas()
    assert_same_rows(got, want)
    assert_same_rows(again, want)
