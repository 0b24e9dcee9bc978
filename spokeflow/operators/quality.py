"""Quality reports over the stored trips table and staged trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.text import (
    bad_station_text, file_period, period_start, strip_station_code,
)
from spokeflow.operators.staging import station_dimension, valid_trips
from spokeflow.schemas import TRIP_COLUMNS
from spokeflow.session import checkpointed, small_side


def raw_trip_quality(raw: DataFrame) -> DataFrame:
    """Defect counts per source file; nulls never count as negative or non-positive."""
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("departure").isNull()).alias("null_departure"),
        F.count_if(bad_station_text(F.col("departure_station"))).alias("bad_departure_station"),
        F.count_if(bad_station_text(F.col("return_station"))).alias("bad_return_station"),
        F.count_if(F.col("return").isNull()).alias("null_return"),
        F.count_if(F.col("duration_sec") < 0).alias("negative_duration"),
        F.count_if(F.col("covered_distance_m") <= 0).alias("nonpositive_distance"),
    )


def late_trip_rows(raw: DataFrame) -> DataFrame:
    """Per source file, rows departing before the period its name gives ('YYYY' or
    'YYYY-MM'); a period of any other form counts no late rows."""
    start = period_start(file_period(F.col("source_file")))
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("departure") < start).alias("late_rows"),
        F.min("departure").alias("earliest_departure"),
    )


def repeated_raw_trips(raw: DataFrame) -> DataFrame:
    """Whole rows stored more than once (null equals null), with their copy count.

    Nearly all rows are single, so they are told apart by a hash of 8 bytes first. Only rows
    that share theirs are grouped by all columns, which keeps the groups of a task small."""
    hashed = raw.select(*TRIP_COLUMNS, F.xxhash64(*TRIP_COLUMNS).alias("row_hash"))
    shared = hashed.groupBy("row_hash").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("row_hash")
    return (
        hashed.join(small_side(checkpointed(shared)), "row_hash", "left_semi")
        .groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def strip_station_codes(raw: DataFrame) -> DataFrame:
    """Each distinct raw station text with its code-free name and usage counts."""
    texts = raw.select(
        F.explode(F.array(
            F.struct(F.col("departure_station").alias("t"), F.lit(1).alias("d"), F.lit(0).alias("r")),
            F.struct(F.col("return_station").alias("t"), F.lit(0).alias("d"), F.lit(1).alias("r")),
        )).alias("e")
    ).where(F.col("e.t").isNotNull())
    return texts.groupBy(F.col("e.t").alias("raw_station")).agg(
        F.sum("e.d").cast("long").alias("as_departure"),
        F.sum("e.r").cast("long").alias("as_return"),
    ).select("raw_station", strip_station_code(F.col("raw_station")).alias("station"),
             "as_departure", "as_return")


def unmatched_trip_stations(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Code-free station names of valid trips with no exact match in the stations table.
    Names are counted first (partial aggregation), then anti-joined to the dimension."""
    trips = valid_trips(raw)
    names = trips.select(
        F.explode(F.array(
            F.struct(strip_station_code(F.col("departure_station")).alias("s"),
                     F.lit(1).alias("d"), F.lit(0).alias("r")),
            F.struct(strip_station_code(F.col("return_station")).alias("s"),
                     F.lit(0).alias("d"), F.lit(1).alias("r")),
        )).alias("e")
    ).groupBy(F.col("e.s").alias("station")).agg(
        F.sum("e.d").cast("long").alias("departures"), F.sum("e.r").cast("long").alias("arrivals")
    )
    known = small_side(station_dimension(stations).select("station"))
    return names.join(known, "station", "left_anti")
