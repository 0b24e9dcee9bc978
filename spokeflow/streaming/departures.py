"""Hourly station departures kept current while loaded trips arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.calendar import calendar_columns
from spokeflow.operators.flows import DEPARTURE_COLUMNS
from spokeflow.operators.staging import attach_coordinates, coordinate_lookup, staged_trips_core
from spokeflow.schemas import TRIPS_SCHEMA
from spokeflow.sources.sinks import VersionedTable
from spokeflow.streaming.sinks import run_until_caught_up, upsert_by_key

KEYS = ["station", "departed_hour"]


def departure_sums(trips: DataFrame) -> DataFrame:
    """Per station and departure hour: counts and sums (mergeable, so late rows fold in)."""
    core = staged_trips_core(trips)
    return core.groupBy(F.col("departure_station").alias("station"), "departed_hour").agg(
        F.count(F.lit(1)).alias("departures"),
        F.sum("duration_sec").alias("duration_sum"),
        F.count("duration_sec").alias("duration_n"),
        F.sum("distance_m").alias("distance_sum"),
        F.count("distance_m").alias("distance_n"),
        F.count_if(F.col("is_electric")).alias("electric_departures"),
    )


def finish_departures(sums: DataFrame, stations: DataFrame) -> DataFrame:
    out = sums.select(
        *KEYS, "departures",
        F.when(F.col("duration_n") > 0, F.col("duration_sum") / F.col("duration_n")).alias("avg_departure_duration_sec"),
        F.when(F.col("distance_n") > 0, F.col("distance_sum") / F.col("distance_n")).alias("avg_departure_distance_m"),
        "electric_departures",
    ).withColumns(calendar_columns(F.col("departed_hour"), {
        "date": "departed_date", "hour_of_day": "departure_hour", "dow": "departed_day_of_week",
        "month": "departure_month", "year": "departure_year",
    }))
    out = attach_coordinates(out, coordinate_lookup(stations), "station", "departure_longitude", "departure_latitude")
    return out.select(*DEPARTURE_COLUMNS)


def stream_hourly_departures(spark: SparkSession, trips_dir: str, stations: DataFrame,
                             checkpoint: str, output: str, file_glob: str = "*.parquet",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the departures stream over the trips files in ``trips_dir`` until caught up.

    State holds one row per station-hour with no watermark, so a late row, whatever
    its hour, updates its group; each micro-batch upserts the updated groups into the
    output table. Returns int_departures' rows from the output table.
    """
    reader = spark.readStream.schema(TRIPS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sums = departure_sums(reader.parquet(trips_dir))
    writer = sums.writeStream.outputMode("update").foreachBatch(upsert_by_key(spark, output, KEYS))
    run_until_caught_up(writer, checkpoint)
    table = VersionedTable(spark, output)
    if not table.exists():
        return finish_departures(spark.createDataFrame([], departure_sums_schema(spark)), stations)
    return finish_departures(table.read(), stations)


def departure_sums_schema(spark: SparkSession):
    return departure_sums(spark.createDataFrame([], TRIPS_SCHEMA)).schema
