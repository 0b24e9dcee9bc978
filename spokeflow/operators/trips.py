"""Trip-level analytics over staged trips: origin-destination counts, demand by
temperature, membership mix, per-bike usage, bike relocations and bikes in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.coerce import nan_to_null

def od_matrix_monthly(core: DataFrame) -> DataFrame:
    """Directed trip counts per month between departure and return station."""
    return core.groupBy(
        "departure_year", "departure_month",
        F.col("departure_station").alias("from_station"), F.col("return_station").alias("to_station"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("is_electric")).alias("electric_trips"),
        F.avg("duration_sec").alias("avg_duration_sec"),
    )


def demand_by_temperature(core: DataFrame) -> DataFrame:
    """Trips and means per whole degree of departure temperature, electric or not. Missing,
    infinite and absurdly large temperatures share the null degree."""
    return core.groupBy(
        F.floor(nan_to_null(F.col("departure_temp_c"))).try_cast("int").alias("temp_c"), "is_electric"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("duration_sec").alias("avg_duration_sec"),
        F.avg("distance_m").alias("avg_distance_m"),
    )


def membership_mix_monthly(core: DataFrame) -> DataFrame:
    """Trips, electric trips and mean duration per membership type (exact text) per month."""
    return core.groupBy("departure_year", "departure_month", "membership_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("is_electric")).alias("electric_trips"),
        F.avg("duration_sec").alias("avg_duration_sec"),
    )


def bike_daily_usage(core: DataFrame) -> DataFrame:
    """Trips, ride time and distance per bike per day."""
    return core.where(F.col("bike_id").isNotNull()).groupBy("bike_id", "departed_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("duration_sec").alias("total_duration_sec"),
        F.sum("distance_m").alias("total_distance_m"),
    )


def bike_relocations(core: DataFrame) -> DataFrame:
    """Consecutive trips of a bike where the next departure station differs from the
    last return station.

    A bike's trips are ordered by departure time, return time (nulls last), departure
    station and return station. To keep a heavily used bike from landing in one task,
    pairs are found in two parts: within each (bike, day) by a window, and across day
    boundaries by pairing each day's first trip with the last trip of the bike's previous
    active day, taken from a per-(bike, day) summary built with partial aggregation.
    """
    trips = core.where(F.col("bike_id").isNotNull()).select(
        "bike_id", "departed_at", "returned_at", "departure_station", "return_station", "departed_date"
    )
    order = [
        F.col("departed_at"), F.col("returned_at").asc_nulls_last(),
        F.col("departure_station"), F.col("return_station"),
    ]
    within = Window.partitionBy("bike_id", "departed_date").orderBy(*order)
    inner = (
        trips.select(
            "bike_id",
            F.lag("return_station").over(within).alias("from_station"),
            F.col("departure_station").alias("to_station"),
            F.lag("returned_at").over(within).alias("returned_at"),
            "departed_at",
        )
        .where(F.col("from_station").isNotNull())
    )

    # Sort key with nulls last for the return time, usable inside min/max of a struct.
    key = F.struct(
        F.col("departed_at"), F.col("returned_at").isNull().alias("ret_missing"), F.col("returned_at"),
        F.col("departure_station"), F.col("return_station"),
    )
    days = trips.groupBy("bike_id", "departed_date").agg(
        F.min(key).alias("first"), F.max(key).alias("last")
    )
    prev = Window.partitionBy("bike_id").orderBy("departed_date")
    boundary = (
        days.select(
            "bike_id",
            F.lag("last").over(prev).alias("prev_last"),
            F.col("first"),
        )
        .where(F.col("prev_last").isNotNull())
        .select(
            "bike_id",
            F.col("prev_last.return_station").alias("from_station"),
            F.col("first.departure_station").alias("to_station"),
            F.col("prev_last.returned_at").alias("returned_at"),
            F.col("first.departed_at").alias("departed_at"),
        )
    )
    return inner.unionByName(boundary).where(F.col("from_station") != F.col("to_station"))


def bikes_in_use_hourly(core: DataFrame) -> DataFrame:
    """How many trips are under way in each hour in which one departs or returns: at its first
    instant, at most (and since when), and on average over the hour.

    A trip is under way from its departure up to, but not including, its return; trips that
    do not return later than they depart are left out. Trips become changes of the number at
    an instant, summed map-side; what an hour carries over comes from the sums of whole hours.
    """
    trips = core.where("returned_at > departed_at")
    changes = trips.select(F.explode(F.array(
        F.struct(F.col("departed_hour").alias("activity_hour"), F.col("departed_at").alias("instant"), F.lit(1).alias("change")),
        F.struct(F.col("returned_hour_trun").alias("activity_hour"), F.col("returned_at").alias("instant"), F.lit(-1).alias("change")),
    )).alias("e")).groupBy("e.activity_hour", "e.instant").agg(F.sum("e.change").alias("change"))
    by_hour = changes.groupBy(F.col("activity_hour").alias("hour")).agg(F.sum("change").alias("change"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # one row per hour
    carried = by_hour.select("hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    # The hour's first instant counts too, with or without a change.
    firsts = by_hour.select(F.col("hour").alias("activity_hour"), F.col("hour").alias("instant"), F.lit(0).cast("long").alias("change"))
    instants = changes.unionByName(firsts).groupBy("activity_hour", "instant").agg(F.sum("change").alias("change"))
    in_hour = Window.partitionBy("activity_hour").orderBy("instant")
    second = F.extract(F.lit("MINUTE"), "instant") * 60 + F.extract(F.lit("SECOND"), "instant")
    levels = instants.join(carried, F.col("activity_hour") == F.col("hour")).select(
        "activity_hour", "instant", second.cast("double").alias("second"),
        (F.col("carried") + F.sum("change").over(in_hour)).alias("in_use"),
    ).withColumn("lasts", F.lead("second", 1, 3600.0).over(in_hour) - F.col("second"))
    return levels.groupBy("activity_hour").agg(
        F.min_by("in_use", "instant").alias("in_use_at_start"),
        F.max("in_use").alias("peak_in_use"),
        F.min_by("instant", F.struct(-F.col("in_use"), F.col("instant"))).alias("peak_at"),
        (F.sum(F.col("in_use") * F.col("lasts")) / 3600).alias("avg_in_use"),
    )
