"""Reporting marts over the station-hour and route-hour tables.

Windows are always partitioned (by station, hour, day or route) so no window
collects a whole table into one task; a station's history is bounded by the
hours in the time span, not by the trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.calendar import calendar_columns, day_number
from spokeflow.functions.numeric import percent_half_up

HOURLY_PATTERN_COLUMNS = [
    "departed_hour", "departed_date", "hour_of_day", "day_of_week", "month_of_year", "year",
    "total_departures", "total_arrivals", "total_activity", "avg_duration_sec", "avg_distance_m",
    "electric_departures", "active_stations", "electric_pct",
]


def hourly_patterns(station_hourly: DataFrame) -> DataFrame:
    """System totals per hour. Means are unweighted means of the station means.
    (station, activity_hour) is unique, so the row count is the distinct station count."""
    agg = station_hourly.groupBy(F.col("activity_hour").alias("departed_hour")).agg(
        F.sum("departures").alias("total_departures"),
        F.sum("arrivals").alias("total_arrivals"),
        F.sum("total_activity").alias("total_activity"),
        F.avg("avg_departure_duration_sec").alias("avg_duration_sec"),
        F.avg("avg_departure_distance_m").alias("avg_distance_m"),
        F.sum("electric_departures").alias("electric_departures"),
        F.count(F.lit(1)).alias("active_stations"),
    )
    agg = agg.withColumns(calendar_columns(F.col("departed_hour"), {
        "date": "departed_date", "hour_of_day": "hour_of_day", "dow": "day_of_week",
        "month": "month_of_year", "year": "year",
    }))
    agg = agg.withColumn("electric_pct", percent_half_up(F.col("electric_departures"), F.col("total_departures")))
    return agg.select(*HOURLY_PATTERN_COLUMNS)


def active_stations_hourly(station_hourly: DataFrame) -> DataFrame:
    """Exact number of stations with a departure or timed arrival per hour."""
    return station_hourly.groupBy("activity_hour").agg(F.count(F.lit(1)).alias("active_stations"))


def daily_patterns(station_hourly: DataFrame) -> DataFrame:
    """System totals per day; active stations counted exactly."""
    agg = station_hourly.groupBy("activity_date").agg(
        F.sum("departures").alias("total_departures"),
        F.sum("arrivals").alias("total_arrivals"),
        F.sum("total_activity").alias("total_activity"),
        F.sum("electric_departures").alias("electric_departures"),
        F.count_distinct("station").alias("active_stations"),
    )
    return agg.withColumn(
        "electric_pct", percent_half_up(F.col("electric_departures"), F.col("total_departures"))
    )


def ranked_by_trips(rows: DataFrame, within: str, name: str) -> DataFrame:
    """``rows`` with their rank by ``trip_count`` (largest first, ties share a rank) among
    rows of equal ``within``.

    Rows are counted per trip count first. Ranks follow from running sums over those few
    counts, so no task has to sort all rows of a busy period.
    """
    counts = rows.groupBy(within, "trip_count").agg(F.count(F.lit(1)).alias("_rows"))
    above = Window.partitionBy(within).orderBy(F.desc("trip_count")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        F.col(within).alias("_within"), F.col("trip_count").alias("_trips"),
        (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).cast("long").alias(name),
    )
    same = F.col(within).eqNullSafe(F.col("_within")) & (F.col("trip_count") == F.col("_trips"))
    return rows.join(ranks, same).drop("_within", "_trips")


def popular_routes(route_flows: DataFrame) -> DataFrame:
    """Ranks route-hour rows by trip count within their hour and within their day."""
    return ranked_by_trips(ranked_by_trips(route_flows, "departed_hour", "hourly_rank"), "departed_date", "daily_rank")


def route_daily_totals(route_flows: DataFrame) -> DataFrame:
    """Trips per undirected route per day, ranked within the day (ties share a rank)."""
    daily = route_flows.groupBy("station_a", "station_b", "departed_date").agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum("electric_trips").alias("electric_trips"),
    )
    return ranked_by_trips(daily, "departed_date", "daily_rank")


def station_hour_profile(station_hourly: DataFrame) -> DataFrame:
    """Total activity per station and hour of day over all history."""
    return station_hourly.groupBy("station", "hour_of_day").agg(
        F.sum("total_activity").alias("total_hourly_activity")
    )


def station_peak_hours(profile: DataFrame) -> DataFrame:
    """Every hour of day whose total equals the station's largest (ties kept)."""
    w = Window.partitionBy("station").orderBy(F.desc("total_hourly_activity"))
    return (
        profile.withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .select("station", F.col("hour_of_day").alias("peak_hour"),
                F.col("total_hourly_activity").alias("peak_hour_activity"))
    )


def station_activity(station_hourly: DataFrame, ties: str = "all") -> DataFrame:
    """Station-hour rows with the station's peak hour(s) and rolling mean activity.

    ``ties="all"`` repeats each row once per tied peak hour, and the repeats enter the
    rolling frames; ``ties="first"`` keeps the earliest tied hour only. Frames count rows:
    the current row and up to 6 earlier rows of the same station and hour of day, and
    up to 29 earlier rows of the same station, ordered by hour then peak hour.
    """
    peaks = station_peak_hours(station_hour_profile(station_hourly))
    if ties == "first":
        peaks = peaks.groupBy("station").agg(
            F.min("peak_hour").alias("peak_hour"), F.first("peak_hour_activity").alias("peak_hour_activity")
        )
    elif ties != "all":
        raise ValueError("ties must be 'all' or 'first'")
    rows = station_hourly.join(peaks, "station", "left").withColumn("trips_per_hour", F.col("total_activity"))
    order = [F.col("activity_hour"), F.col("peak_hour")]
    w7 = Window.partitionBy("station", "hour_of_day").orderBy(*order).rowsBetween(-6, 0)
    w30 = Window.partitionBy("station").orderBy(*order).rowsBetween(-29, 0)
    return rows.select(
        "station", "activity_hour", "activity_date", "hour_of_day", "day_of_week", "month_of_year",
        "year", "departures", "arrivals", "total_activity", "avg_departure_duration_sec",
        "avg_departure_distance_m", "avg_arrival_duration_sec", "avg_arrival_distance_m",
        "electric_departures", "trips_per_hour", "peak_hour", "peak_hour_activity",
        F.avg("total_activity").over(w7).alias("rolling_7d_avg_activity"),
        F.avg("total_activity").over(w30).alias("rolling_30d_avg_activity"),
    )


def station_activity_first_peak(station_hourly: DataFrame) -> DataFrame:
    """Station activity with one peak hour per station (the earliest tie): rows never multiply."""
    return station_activity(station_hourly, ties="first").select(
        "station", "activity_hour", "total_activity", "peak_hour", "peak_hour_activity",
        "rolling_7d_avg_activity", "rolling_30d_avg_activity",
    )


def station_rolling_activity_days(station_hourly: DataFrame) -> DataFrame:
    """Rolling means over real calendar windows: rows of the same station and hour of day
    dated within the last 7 days, and rows of the same station within the last 30 days."""
    day = day_number(F.col("activity_date"))
    w7 = Window.partitionBy("station", "hour_of_day").orderBy(day).rangeBetween(-6, 0)
    w30 = Window.partitionBy("station").orderBy(day).rangeBetween(-29, 0)
    return station_hourly.select(
        "station", "activity_hour", "total_activity",
        F.avg("total_activity").over(w7).alias("rolling_7d_avg_activity"),
        F.avg("total_activity").over(w30).alias("rolling_30d_avg_activity"),
    )


def station_daily_activity(station_hourly: DataFrame) -> DataFrame:
    return station_hourly.groupBy("station", "activity_date").agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        F.sum("total_activity").alias("total_activity"),
        F.sum("electric_departures").alias("electric_departures"),
    )


def station_net_flow(station_hourly: DataFrame) -> DataFrame:
    """Arrivals minus departures per station-hour and its running total within the day."""
    net = (F.col("arrivals") - F.col("departures")).alias("net_flow")
    w = (Window.partitionBy("station", "activity_date").orderBy("activity_hour")
         .rowsBetween(Window.unboundedPreceding, 0))
    return station_hourly.select(
        "station", "activity_hour", "departures", "arrivals", net,
        F.sum(F.col("arrivals") - F.col("departures")).over(w).alias("cumulative_net_flow"),
    )


def station_weekday_profile(station_hourly: DataFrame) -> DataFrame:
    """Mean departures and arrivals per station, day of week and hour over active hours."""
    return station_hourly.groupBy("station", "day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("active_hours"),
        F.avg("departures").alias("avg_departures"),
        F.avg("arrivals").alias("avg_arrivals"),
    )


def station_hourly_dense(station_hourly: DataFrame) -> DataFrame:
    """Every station on every whole hour between the first and last active hour, with
    zero counts for idle hours. The hour range comes from scalar subqueries, and each
    station row generates its own series, so no cross join is planned."""
    first = station_hourly.select(F.min("activity_hour")).scalar()
    last = station_hourly.select(F.max("activity_hour")).scalar()
    grid = station_hourly.select("station").distinct().select(
        "station",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("activity_hour"),
    )
    counts = station_hourly.select("station", "activity_hour", "departures", "arrivals", "total_activity")
    return grid.join(counts, ["station", "activity_hour"], "left").select(
        "station", "activity_hour",
        F.coalesce("departures", F.lit(0)).cast("long").alias("departures"),
        F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"),
        F.coalesce("total_activity", F.lit(0)).cast("long").alias("total_activity"),
    )
