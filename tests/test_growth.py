"""Work and files written stay in proportion to the rows, whatever the number of files or tasks."""

import json
import os

from pyspark.sql import functions as F

from spokeflow.operators import quality
from spokeflow.schemas import TRIP_COLUMNS, TRIPS_SCHEMA
from spokeflow.session import fresh_dir
from spokeflow.sources import exports
from spokeflow.sources.sinks import VersionedTable
from spokeflow.streaming.ingest import ingest_files_batch


def _trips(spark, rows: int):
    """Made-up trips: ten an hour, at seven stations, from three files."""
    n = F.col("id")
    values = {
        "departure": F.timestamp_add("MINUTE", n * 6, F.lit("2024-01-01").cast("timestamp_ntz")),
        "bike": n % 50, "departure_station": F.concat(F.lit("Station "), n % 7), "return_station": F.lit("Station 0"),
        "duration_sec": n % 900, "source_file": F.concat(F.lit("file "), n % 3),
    }
    return spark.range(rows).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TRIPS_SCHEMA.fields])


def test_a_streamed_batch_writes_few_files(spark):
    """Ninety days of made-up lines: their rows are dealt over many tasks, but a day has one file."""
    head = "Departure,Return,Bike,Electric bike,Departure station,Return station"
    day = F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 90).cast("int"))
    line = F.concat_ws(",", F.concat(day.cast("string"), F.lit(" 08:00")), F.lit(""), F.col("id"), F.lit("True"), F.lit("A"), F.lit("B"))
    lines = spark.range(1, 3001).select(F.lit(1).cast("long").alias("file_id"), F.col("id").alias("line_no"), line.cast("binary").alias("content"))
    lines = lines.unionByName(spark.createDataFrame([(1, 0, bytearray(head.encode()))], lines.schema))
    files = spark.sql("SELECT 1L AS file_id, 'trips_2024.csv' AS path, 9L AS byte_count, TIMESTAMP_NTZ'2024-04-01' AS landed_at")
    cells = spark.createDataFrame([], "file_id long, sheet_no int, sheet_name string, row_no int, col_no int, cell_type string, value string")
    target = fresh_dir(spark, "test-streamed-files")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ingest_files_batch(spark, target, lines, cells)(files, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert VersionedTable(spark, target).read().count() == 3000
    written = [name for _, _, names in os.walk(target) for name in names if name.endswith(".parquet")]
    assert len(written) == 90


def test_single_rows_are_not_grouped_by_all_columns(spark):
    """Repeats are told by value: null equals null, NaN equals NaN and zero has no sign."""
    trips = _trips(spark, 500)
    odd = trips.limit(1).withColumn("duration_sec", F.lit("NaN").cast("float")).withColumn("bike", F.lit(None).cast("long"))
    zero = trips.limit(1).withColumn("covered_distance_m", F.lit(0).cast("float"))
    rows = trips.union(odd).union(odd).union(zero).union(zero.withColumn("covered_distance_m", -F.col("covered_distance_m")))
    rows = rows.union(trips.where("bike = 7")).union(trips.where("bike = 7"))
    got = quality.repeated_raw_trips(rows)
    assert got.columns == [*TRIP_COLUMNS, "copies"]
    assert sorted(r.copies for r in got.collect()) == [2, 2] + [3] * 10
    assert "LeftSemi" in got._jdf.queryExecution().optimizedPlan().toString()


def test_lines_are_not_sorted_to_profile_files(spark):
    """Made-up lines. Lines are counted by a hash aggregation, which needs no sort."""
    lines = spark.createDataFrame([(1, 0, bytearray(b"Bike")), (1, 1, bytearray(b'"a,b",c')), (1, 2, bytearray(b"\xe9"))],
                                  "file_id long, line_no long, content binary")
    profile = exports.profile_csv_files(spark.sql("SELECT 1L AS file_id, 'trips_2024.csv' AS path"), lines, small=True)
    (row,) = profile.collect()
    assert (row.encoding, bytes(row.header_content), sorted(map(tuple, row.widths))) == ("ISO-8859-1", b"Bike", [(1, 1), (2, 1)])
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert not [step for step in plan.splitlines() if "SortAggregate" in step and "count(1)" in step]
