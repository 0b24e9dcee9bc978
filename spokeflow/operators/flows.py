"""Hourly flows: departures and arrivals per station and hour, the combined
station-hour table and undirected route flows.

All of them aggregate staged trips *before* coordinates are attached, so the
coordinate join runs on the aggregated rows, not on every trip. Each aggregate
is a hash aggregate with a map-side partial step, so a station holding a large
share of all trips is pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.calendar import calendar_columns
from spokeflow.operators.staging import attach_coordinates, coordinate_lookup

DEPARTURE_COLUMNS = [
    "station", "departure_longitude", "departure_latitude", "departed_hour", "departed_date",
    "departure_hour", "departed_day_of_week", "departure_month", "departure_year", "departures",
    "avg_departure_duration_sec", "avg_departure_distance_m", "electric_departures",
]
ARRIVAL_COLUMNS = [
    "station", "arrival_longitude", "arrival_latitude", "arrived_hour", "arrived_date",
    "arrival_hour", "arrived_day_of_week", "arrival_month", "arrival_year", "arrivals",
    "avg_arrival_duration_sec", "avg_arrival_distance_m",
]
STATION_HOURLY_COLUMNS = [
    "station", "activity_hour", "activity_date", "hour_of_day", "day_of_week", "month_of_year",
    "year", "departures", "arrivals", "total_activity", "avg_departure_duration_sec",
    "avg_departure_distance_m", "avg_arrival_duration_sec", "avg_arrival_distance_m",
    "electric_departures",
]
ROUTE_FLOW_COLUMNS = [
    "station_a", "station_b", "route_key", "departed_hour", "departed_date", "hour_of_day",
    "day_of_week", "month_of_year", "year", "trip_count", "avg_duration_sec", "avg_distance_m",
    "electric_trips",
]

ACTIVITY_CALENDAR = {
    "date": "activity_date", "hour_of_day": "hour_of_day", "dow": "day_of_week",
    "month": "month_of_year", "year": "year",
}


def hourly_departures(core: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures per departure station and departure hour (int_departures)."""
    agg = core.groupBy(F.col("departure_station").alias("station"), "departed_hour").agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg("duration_sec").alias("avg_departure_duration_sec"),
        F.avg("distance_m").alias("avg_departure_distance_m"),
        F.count_if(F.col("is_electric")).alias("electric_departures"),
    )
    agg = agg.withColumns(calendar_columns(F.col("departed_hour"), {
        "date": "departed_date", "hour_of_day": "departure_hour", "dow": "departed_day_of_week",
        "month": "departure_month", "year": "departure_year",
    }))
    out = attach_coordinates(agg, coordinate_lookup(stations), "station",
                             "departure_longitude", "departure_latitude")
    return out.select(*DEPARTURE_COLUMNS)


def hourly_arrivals(core: DataFrame, stations: DataFrame) -> DataFrame:
    """Arrivals per return station and return hour (int_arrivals); trips without a
    return time form one group per station with null hour and calendar columns."""
    agg = core.groupBy(
        F.col("return_station").alias("station"), F.col("returned_hour_trun").alias("arrived_hour")
    ).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.avg("duration_sec").alias("avg_arrival_duration_sec"),
        F.avg("distance_m").alias("avg_arrival_distance_m"),
    )
    agg = agg.withColumns(calendar_columns(F.col("arrived_hour"), {
        "date": "arrived_date", "hour_of_day": "arrival_hour", "dow": "arrived_day_of_week",
        "month": "arrival_month", "year": "arrival_year",
    }))
    out = attach_coordinates(agg, coordinate_lookup(stations), "station",
                             "arrival_longitude", "arrival_latitude")
    return out.select(*ARRIVAL_COLUMNS)


def station_hour_events(core: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Each trip as a departure event at its departure station-hour and, when it has a
    return time, an arrival event at its return station-hour."""
    dep = core.select(
        *extra_keys,
        F.col("departure_station").alias("station"),
        F.col("departed_hour").alias("activity_hour"),
        F.lit(True).alias("is_departure"),
        "duration_sec", "distance_m", "is_electric",
    )
    arr = core.where(F.col("returned_hour_trun").isNotNull()).select(
        *extra_keys,
        F.col("return_station").alias("station"),
        F.col("returned_hour_trun").alias("activity_hour"),
        F.lit(False).alias("is_departure"),
        "duration_sec", "distance_m", F.lit(False).alias("is_electric"),
    )
    return dep.unionByName(arr)


def station_hourly(core: DataFrame) -> DataFrame:
    """Departures, arrivals and activity per station and hour on one row.

    Equivalent to a full outer join of int_departures and int_arrivals (arrivals with
    no hour left out), computed as one aggregation over departure and arrival events:
    one shuffle of partially aggregated rows instead of two aggregates and a join.
    """
    is_dep = F.col("is_departure")
    agg = station_hour_events(core).groupBy("station", "activity_hour").agg(
        F.count_if(is_dep).alias("departures"),
        F.count_if(~is_dep).alias("arrivals"),
        F.avg(F.when(is_dep, F.col("duration_sec"))).alias("avg_departure_duration_sec"),
        F.avg(F.when(is_dep, F.col("distance_m"))).alias("avg_departure_distance_m"),
        F.avg(F.when(~is_dep, F.col("duration_sec"))).alias("avg_arrival_duration_sec"),
        F.avg(F.when(~is_dep, F.col("distance_m"))).alias("avg_arrival_distance_m"),
        F.count_if(is_dep & F.col("is_electric")).alias("electric_departures"),
    )
    agg = agg.withColumn("total_activity", F.col("departures") + F.col("arrivals"))
    agg = agg.withColumns(calendar_columns(F.col("activity_hour"), ACTIVITY_CALENDAR))
    return agg.select(*STATION_HOURLY_COLUMNS)


def route_ends(core: DataFrame) -> DataFrame:
    """Adds station_a/station_b: the trip's two stations in code-point order, so a trip
    and its reverse share one undirected route."""
    a, b = F.col("departure_station"), F.col("return_station")
    return core.withColumns({"station_a": F.least(a, b), "station_b": F.greatest(a, b)})


def route_flows(core: DataFrame) -> DataFrame:
    """Trips per undirected station pair and departure hour, with means and electric trips."""
    agg = route_ends(core).groupBy("station_a", "station_b", "departed_hour").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("duration_sec").alias("avg_duration_sec"),
        F.avg("distance_m").alias("avg_distance_m"),
        F.count_if(F.col("is_electric")).alias("electric_trips"),
    )
    agg = agg.withColumn("route_key", F.concat_ws(" <-> ", "station_a", "station_b"))
    agg = agg.withColumns(calendar_columns(F.col("departed_hour"), {
        "date": "departed_date", "hour_of_day": "hour_of_day", "dow": "day_of_week",
        "month": "month_of_year", "year": "year",
    }))
    return agg.select(*ROUTE_FLOW_COLUMNS)
