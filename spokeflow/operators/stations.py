"""Station dimension maintenance: upserts and the coordinate history (type-2 versions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.text import station_code, strip_station_code
from spokeflow.operators.staging import station_dimension, valid_trips
from spokeflow.session import small_side

HISTORY_COLUMNS = ["station", "longitude", "latitude", "valid_from", "valid_to"]


def upsert_stations(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Labels in ``incoming`` take its coordinates; other stored labels keep theirs.
    A label stored twice counts once (lowest longitude, then latitude, nulls last).
    Applying the same incoming rows again changes nothing."""
    current = station_dimension(existing)
    kept = current.join(incoming.select("station"), "station", "left_anti")
    return incoming.select("station", "longitude", "latitude").unionByName(kept)


def coordinate_history(elements: DataFrame, responses: DataFrame, open_versions: DataFrame | None = None) -> DataFrame:
    """Versions of each label's (longitude, latitude) across feed responses.

    ``elements`` holds each response's first element per label (station, longitude,
    latitude, snapshot_id, fetched_at); ``responses`` lists all responses with elements
    (snapshot_id, fetched_at), also those without any label. A version starts where a label is present with
    a pair differing from its state in the previous response (absent counts as a
    state) and ends at the next response where the state differs. With
    ``open_versions`` (versions of an earlier history still current, ``valid_to`` null),
    the responses are merged into that history: a current version that continues keeps
    its ``valid_from``. Returns the new and changed versions (all versions when no
    earlier history is given).
    """
    snaps = responses.select("snapshot_id", "fetched_at").distinct()
    # Ordinal of each response; the snapshot list is one row per feed fetch.
    snaps = snaps.withColumn("k", F.row_number().over(Window.orderBy("fetched_at", "snapshot_id")))
    states = elements.join(small_side(snaps.select("snapshot_id", "k")), "snapshot_id").select(
        "station", "k", "longitude", "latitude", F.lit(None).cast("timestamp_ntz").alias("carried_from")
    )
    if open_versions is not None:
        states = states.unionByName(
            open_versions.select(
                "station", F.lit(0).cast("int").alias("k"), "longitude", "latitude",
                F.col("valid_from").alias("carried_from"),
            )
        )
    w = Window.partitionBy("station").orderBy("k")
    same_pair = F.col("longitude").eqNullSafe(F.lag("longitude").over(w)) & F.col("latitude").eqNullSafe(
        F.lag("latitude").over(w)
    )
    starts = F.lag("k").over(w).isNull() | (F.lag("k").over(w) != F.col("k") - 1) | ~same_pair
    flagged = states.withColumn("_start", starts.cast("int"))
    flagged = flagged.withColumn("_version", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = flagged.groupBy("station", "_version").agg(
        F.min("k").alias("k0"), F.max("k").alias("k1"),
        F.min_by("longitude", "k").alias("longitude"), F.min_by("latitude", "k").alias("latitude"),
        F.max("carried_from").alias("carried_from"),
    )
    times = small_side(snaps.select("k", "fetched_at"))
    out = (
        versions.join(times.select(F.col("k").alias("k0"), F.col("fetched_at").alias("_from")), "k0", "left")
        .join(times.select((F.col("k") - 1).alias("k1"), F.col("fetched_at").alias("valid_to")), "k1", "left")
    )
    return out.select(
        "station", "longitude", "latitude",
        F.coalesce(F.col("carried_from"), F.col("_from")).alias("valid_from"),
        "valid_to",
    )


def merge_history(history: DataFrame, elements: DataFrame, responses: DataFrame) -> DataFrame:
    """The history after merging newer responses: closed versions stay, current
    versions are continued, closed or followed by new ones."""
    closed = history.where(F.col("valid_to").isNotNull())
    current = history.where(F.col("valid_to").isNull())
    return closed.select(*HISTORY_COLUMNS).unionByName(coordinate_history(elements, responses, current))


def match_renamed_stations(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Station names in trips that ``stations`` lacks, each matched to the known name that shares
    its code at the most trip ends (of tied names the first), with that name's coordinates.

    Trips are counted per station text first, so all later steps work on one row per text."""
    ends = valid_trips(raw).select(F.explode(F.array(
        F.struct(F.col("departure_station").alias("text"), F.lit(1).alias("departs")),
        F.struct(F.col("return_station").alias("text"), F.lit(0).alias("departs")))).alias("end"))
    texts = ends.groupBy("end.text").agg(F.sum("end.departs").alias("departures"), F.sum(1 - F.col("end.departs")).alias("arrivals"))
    names = texts.select(station_code(F.col("text")).alias("station_code"), strip_station_code(F.col("text")).alias("station"),
                         "departures", "arrivals").where("station_code IS NOT NULL").groupBy("station_code", "station").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    known = station_dimension(stations).withColumnRenamed("station", "name")
    told = names.join(known, F.col("station") == F.col("name"), "left")
    best = told.where("name IS NOT NULL").groupBy(F.col("station_code").alias("code")).agg(
        F.min_by(F.struct("name", "longitude", "latitude"), F.struct(-(F.col("departures") + F.col("arrivals")), F.col("name"))).alias("best"))
    return told.where("name IS NULL").join(best, F.col("station_code") == F.col("code"), "left").select(
        "station_code", "station", F.col("best.name").alias("matched_station"), "best.longitude", "best.latitude", "departures", "arrivals")
