"""Latest known coordinates per station label while feed responses arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeflow.sources.sinks import VersionedTable
from spokeflow.sources.station_feed import first_elements
from spokeflow.streaming.sinks import run_until_caught_up, upsert_by_key

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def latest_per_label(elements: DataFrame) -> DataFrame:
    """Per label, the element of the response with the latest fetch time: a max over
    (fetched_at, snapshot_id, coordinates), so arrival order never matters."""
    return elements.where(F.col("station").isNotNull()).groupBy("station").agg(
        F.max(F.struct("fetched_at", "snapshot_id", "longitude", "latitude")).alias("latest")
    )


def stream_station_latest(spark: SparkSession, snapshots_dir: str, checkpoint: str, output: str,
                          file_glob: str = "*.parquet") -> DataFrame:
    snaps = spark.readStream.schema(SNAPSHOT_SCHEMA).option("pathGlobFilter", file_glob).parquet(snapshots_dir)
    latest = latest_per_label(first_elements(snaps))
    writer = latest.writeStream.outputMode("update").foreachBatch(upsert_by_key(spark, output, ["station"]))
    run_until_caught_up(writer, checkpoint)
    table = VersionedTable(spark, output)
    rows = table.read() if table.exists() else latest_per_label(first_elements(spark.createDataFrame([], SNAPSHOT_SCHEMA)))
    return rows.select(
        "station", F.col("latest.longitude").alias("longitude"), F.col("latest.latitude").alias("latitude"),
        F.col("latest.fetched_at").alias("seen_at"),
    )
