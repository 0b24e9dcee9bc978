"""The whole run: raw trip exports and saved station responses in, every published relation out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.plans.ingest import Landing, ingest_trips
from spokeflow.plans.layers import ModelLayers
from spokeflow.plans.stations import ingest_stations
from spokeflow.session import dataset_key, fresh_dir, job_dir
from spokeflow.sources import station_feed
from spokeflow.sources.sinks import VersionedTable
from spokeflow.sources.tables import Tables, table_path


def rebuild(spark: SparkSession, landing: Landing, responses: DataFrame, folder: str) -> ModelLayers:
    """Load the trips of ``landing`` and the stations of the latest of ``responses`` into tables in
    ``folder``, then build and publish all model layers from these alone.

    The input is written down first, so that all stages see the same files even if more land
    meanwhile. Files that are empty or cannot be read are skipped and listed in the load
    report beside the trips table. An error in one stage stops the later ones."""
    snapshot = fresh_dir(spark, "landing", "snapshots")
    landing = landing.written(snapshot)
    responses.write.parquet(table_path(snapshot, "station_snapshots"))
    trips = ingest_trips(spark, landing, f"{folder}/trips").trips()
    stations = ingest_stations(Tables(spark, snapshot).station_snapshots, VersionedTable(spark, f"{folder}/stations"))
    layers = ModelLayers(spark, trips, stations, f"{folder}/models")
    layers.run_all()
    return layers


def rebuild_from_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild everything from the stored raw files and return the published departures."""
    files = Tables(spark, tables_dir).folder_files
    target = job_dir(spark, "rebuild", dataset_key(tables_dir))
    return rebuild(spark, Landing.from_files(files), station_feed.saved_responses(files), target).published("int_departures")
