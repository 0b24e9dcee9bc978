"""Continuous trip ingest: export files are processed as they land.

The stream is the file listing; each micro-batch holds newly landed files, whose
lines and cells are read from the landing tables. Within a batch the first copy of
a trip by (landed_at, file_id, line_no) survives; across batches a trip key kept by
an earlier batch blocks later copies. The kept rows of every batch (with their trip
key and whether they are complete) are appended to one table in a single atomic
commit tagged with the batch id, so a replayed batch is skipped and the dedup state
can never disagree with the loaded rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokeflow.operators import coercion, dedup
from spokeflow.schemas import CORE_COLUMNS, TRIP_COLUMNS, TRIPS_SCHEMA
from spokeflow.session import checkpointed
from spokeflow.sources import exports
from spokeflow.sources.sinks import VersionedTable
from spokeflow.streaming.sinks import run_until_caught_up

FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("byte_count", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)
KEY_COLUMNS = ["_k_departure", "_k_bike_number", "_k_bike_text", "_k_departure_station"]
ARRIVAL_ORDER = ["landed_at", "file_id", "line_no"]
# Kept rows are stored in folders by the first characters of the departure text (the
# day, for ISO layouts). Equal keys always share a folder, so a batch only needs to
# read the folders of its own rows' buckets to find keys kept earlier.
BUCKET = "_k_bucket"
BUCKET_CHARS = 10


def key_bucket() -> F.Column:
    """The bucket of a trip key: its departure text's first characters, with anything
    but letters, digits and '-' replaced, so it is a safe folder name."""
    prefix = F.substring(F.col("_k_departure"), 1, BUCKET_CHARS)
    return F.coalesce(F.regexp_replace(prefix, "[^0-9A-Za-z-]", "_"), F.lit("none"))


def batch_survivors(files: DataFrame, lines: DataFrame, cells: DataFrame) -> DataFrame:
    """First copy per trip key among the rows of ``files``, in arrival order, typed,
    with the key and a completeness flag."""
    listed = files.where(exports.is_listed(F.col("path")))
    small = exports.files_fit(listed)
    ids = exports.per_file(listed.select("file_id"), small)
    lines = lines.join(ids, "file_id", "left_semi")
    cells = cells.join(ids, "file_id", "left_semi")
    encodings = checkpointed(exports.profile_csv_files(listed, lines, small))
    header_map = checkpointed(exports.trip_header_map(listed, lines, encodings, small))
    rows = exports.parse_trip_lines(listed, lines, encodings, header_map, small).unionByName(
        exports.read_trip_workbooks(listed, cells, small)
    )
    ordered = rows.join(exports.per_file(listed.select("file_id", "landed_at"), small), "file_id")
    kept = dedup.keep_first(ordered, ARRIVAL_ORDER, ["source_file"] + CORE_COLUMNS)
    typed = coercion.coerce_trip_fields(kept.select("*", *dedup.trip_key_columns()), keep=KEY_COLUMNS)
    return typed.withColumn("complete", coercion.is_complete())


def _not_seen(new: DataFrame, seen: DataFrame) -> DataFrame:
    cond = None
    for k in KEY_COLUMNS:
        c = new[k].eqNullSafe(seen[k])
        cond = c if cond is None else cond & c
    return new.join(seen, cond, "left_anti")


def ingest_files_batch(spark: SparkSession, table_path: str, lines: DataFrame, cells: DataFrame
                       ) -> Callable[[DataFrame, int], None]:
    def apply(files: DataFrame, batch_id: int) -> None:
        table = VersionedTable(spark, table_path)
        tag = f"batch-{batch_id}"
        if table.has_tag(tag):
            return
        kept = batch_survivors(files, lines, cells).withColumn(BUCKET, key_bucket())
        if table.exists():
            kept = checkpointed(kept)
            # The distinct buckets of one batch: a few values per landed file.
            buckets = [r[0] for r in kept.select(BUCKET).distinct().collect()]
            seen = table.read().where(F.col(BUCKET).isin(buckets)).select(*KEY_COLUMNS).distinct()
            kept = _not_seen(kept, seen)
        # Rows of a bucket meet before they are written, or every task would add a file to every
        # folder; a bucket too large for one task is split.
        rows = kept.drop("file_id", "line_no").hint("rebalance", F.col(BUCKET))
        table.commit(rows, mode="append", tag=tag, partition_by=[BUCKET])

    return apply


def stream_ingest_trips(spark: SparkSession, files_dir: str, lines: DataFrame, cells: DataFrame,
                        checkpoint: str, output: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest landed files continuously until caught up; returns the trips table
    (complete kept rows in the 14 stored columns)."""
    reader = spark.readStream.schema(FILES_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(files_dir).writeStream.foreachBatch(ingest_files_batch(spark, output, lines, cells))
    run_until_caught_up(writer, checkpoint)
    table = VersionedTable(spark, output)
    if not table.exists():
        return spark.createDataFrame([], TRIPS_SCHEMA)
    return table.read().where("complete").select(*TRIP_COLUMNS)

