"""Access to the stored tables of one data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.session import spread

TABLE_NAMES = (
    "export_files",
    "export_lines",
    "workbook_cells",
    "raw_trips",
    "stations",
    "station_snapshots",
    "folder_files",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Keys that spread a small table's rows evenly when its scan has too few partitions.
SPREAD_KEYS = {
    "export_lines": ("file_id", "line_no"),
    "workbook_cells": ("file_id", "row_no", "col_no"),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a stored table; column pruning and filters reach the Parquet reader. The
    large-text landing tables are spread over the cores when their scan is too coarse."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread(df, *SPREAD_KEYS[name]) if name in SPREAD_KEYS else df


class Tables:
    """The tables of one folder, read lazily by name: ``Tables(spark, d).raw_trips``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.dir, name)
