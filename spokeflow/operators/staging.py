"""Staging of loaded trips: validity filter, code stripping, calendar columns, coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.calendar import calendar_columns
from spokeflow.functions.text import strip_station_code
from spokeflow.session import small_side

STG_COLUMNS = [
    "departed_at", "returned_at", "bike_id", "is_electric", "departure_station",
    "return_station", "membership_type", "distance_m", "duration_sec", "departure_temp_c",
    "return_temp_c", "stopover_duration_sec", "number_of_stopovers", "departed_hour",
    "departed_date", "departed_day_of_week", "departure_hour", "departure_month",
    "departure_year", "returned_hour_trun", "returned_day_trun", "returned_day_of_week",
    "return_hour", "return_month", "return_year", "source_file", "departure_longitude",
    "departure_latitude", "return_longitude", "return_latitude",
]


def _usable_station(c):
    return c.isNotNull() & ~c.isin("", "nan")


def valid_trips(raw: DataFrame) -> DataFrame:
    """Rows with a departure time and two usable station texts (tested before stripping;
    the text 'None' is kept, as the stored loader wrote it for real names too)."""
    return raw.where(
        F.col("departure").isNotNull()
        & _usable_station(F.col("departure_station"))
        & _usable_station(F.col("return_station"))
    )


def staged_trips_core(raw: DataFrame) -> DataFrame:
    """Staged trips without coordinates: every column of stg_bike_trips but the four
    coordinate columns. Aggregates start here and attach coordinates afterwards, on
    their far smaller output."""
    dep = F.col("departure")
    ret = F.col("return")
    cols = {
        "departed_at": dep,
        "returned_at": ret,
        "bike_id": F.col("bike"),
        "is_electric": F.coalesce(F.col("electric_bike"), F.lit(False)),
        "departure_station": strip_station_code(F.col("departure_station")),
        "return_station": strip_station_code(F.col("return_station")),
        "membership_type": F.col("membership_type"),
        "distance_m": F.col("covered_distance_m").cast("double"),
        "duration_sec": F.col("duration_sec").cast("double"),
        "departure_temp_c": F.col("departure_temperature_c").cast("double"),
        "return_temp_c": F.col("return_temperature_c").cast("double"),
        "stopover_duration_sec": F.col("stopover_duration_sec").cast("double"),
        "number_of_stopovers": F.col("number_of_stopovers").cast("double"),
    }
    cols.update(calendar_columns(dep, {
        "hour": "departed_hour", "date": "departed_date", "dow": "departed_day_of_week",
        "hour_of_day": "departure_hour", "month": "departure_month", "year": "departure_year",
    }))
    cols.update(calendar_columns(ret, {
        "hour": "returned_hour_trun", "date": "returned_day_trun", "dow": "returned_day_of_week",
        "hour_of_day": "return_hour", "month": "return_month", "year": "return_year",
    }))
    cols["source_file"] = F.col("source_file")
    return valid_trips(raw).select(*[c.alias(n) for n, c in cols.items()])


def station_dimension(stations: DataFrame) -> DataFrame:
    """One coordinate pair per station label: of repeated labels, the row with the lowest
    longitude, then latitude, nulls last. Unlabelled rows can never match and are dropped."""
    best = F.min(
        F.struct(
            F.col("longitude").isNull().alias("lon_missing"),
            F.col("longitude").alias("lon"),
            F.col("latitude").isNull().alias("lat_missing"),
            F.col("latitude").alias("lat"),
        )
    )
    return (
        stations.where(F.col("station").isNotNull())
        .groupBy("station")
        .agg(best.alias("b"))
        .select("station", F.col("b.lon").alias("longitude"), F.col("b.lat").alias("latitude"))
    )


def coordinate_lookup(stations: DataFrame) -> DataFrame:
    """The station dimension, marked for broadcast when its row count is proven small."""
    return small_side(station_dimension(stations))


def attach_coordinates(df: DataFrame, lookup: DataFrame, station_col: str, lon: str, lat: str) -> DataFrame:
    """Left-join the coordinates of ``station_col`` (exact, case-sensitive match)
    from a ``coordinate_lookup``; no match gives null coordinates."""
    dim = lookup.select(
        F.col("station").alias("_st"), F.col("longitude").alias(lon), F.col("latitude").alias(lat)
    )
    return df.join(dim, F.col(station_col) == F.col("_st"), "left").drop("_st")


def stg_bike_trips(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Staged trips: one row per valid raw row (repeats stay), analysis names,
    calendar columns and both ends' coordinates."""
    lookup = coordinate_lookup(stations)
    out = attach_coordinates(staged_trips_core(raw), lookup, "departure_station",
                             "departure_longitude", "departure_latitude")
    out = attach_coordinates(out, lookup, "return_station", "return_longitude", "return_latitude")
    return out.select(*STG_COLUMNS)
