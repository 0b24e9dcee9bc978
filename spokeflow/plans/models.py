"""Model layers over loaded trips: staging, intermediate flows and marts.

``run_models`` builds and publishes every layer in order, ``run_model_layer`` one of them;
the other functions are the individual models as jobs over a folder of stored tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import approx, flows, marts, quality, staging, stations, trips
from spokeflow.plans.layers import LAYERS, ModelLayers
from spokeflow.session import checkpointed, dataset_key, job_dir
from spokeflow.sources.sinks import VersionedTable, publish_view
from spokeflow.sources.tables import Tables

log = logging.getLogger(__name__)


def _core(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.staged_trips_core(Tables(spark, tables_dir).raw_trips)


def _station_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.station_hourly(_core(spark, tables_dir))


def _station_hourly_shared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """station_hourly materialised once (a reliable checkpoint) for jobs that read it
    more than once. It is bounded by stations x hours, while recomputing it would scan
    all trips again for each use."""
    return checkpointed(_station_hourly(spark, tables_dir))


def _route_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.route_flows(_core(spark, tables_dir))


def _models_dir(spark: SparkSession, tables_dir: str) -> str:
    return job_dir(spark, "models", dataset_key(tables_dir))


def _publish_table(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write a model as a table (atomically replacing the previous version) and read it back."""
    table = VersionedTable(spark, f"{_models_dir(spark, tables_dir)}/{name}")
    table.commit(df, mode="overwrite")
    return table.read()


# Staging and intermediate layers (published as views).

def stg_bike_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return publish_view(staging.stg_bike_trips(t.raw_trips, t.stations), "stg_bike_trips")


def int_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    df = flows.hourly_departures(staging.staged_trips_core(t.raw_trips), t.stations)
    return publish_view(df, "int_departures")


def int_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    df = flows.hourly_arrivals(staging.staged_trips_core(t.raw_trips), t.stations)
    return publish_view(df, "int_arrivals")


def station_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station-hour table, persisted as a table the marts can share."""
    return _publish_table(spark, tables_dir, "station_hourly", _station_hourly(spark, tables_dir))


def route_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _route_flows(spark, tables_dir)


# Marts written as tables.

def hourly_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = marts.hourly_patterns(_station_hourly(spark, tables_dir))
    return _publish_table(spark, tables_dir, "hourly_patterns", df).orderBy("departed_hour")


def popular_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = marts.popular_routes(_route_flows(spark, tables_dir))
    return _publish_table(spark, tables_dir, "popular_routes", df).orderBy("departed_hour", "hourly_rank")


def station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = marts.station_activity(_station_hourly_shared(spark, tables_dir))
    return _publish_table(spark, tables_dir, "station_activity", df).orderBy("activity_hour", "station")


def station_activity_first_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.station_activity_first_peak(_station_hourly_shared(spark, tables_dir))


# Station-hour reports.

def station_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.station_hour_profile(_station_hourly(spark, tables_dir))


def station_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.station_peak_hours(marts.station_hour_profile(_station_hourly(spark, tables_dir)))


def station_rolling_activity_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.station_rolling_activity_days(_station_hourly(spark, tables_dir))


def active_stations_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.active_stations_hourly(_station_hourly(spark, tables_dir))


def station_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.station_daily_activity(_station_hourly(spark, tables_dir))


def station_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.station_net_flow(_station_hourly(spark, tables_dir))


def route_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.route_daily_totals(_route_flows(spark, tables_dir))


def station_hourly_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.station_hourly_dense(_station_hourly_shared(spark, tables_dir))


def daily_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.daily_patterns(_station_hourly(spark, tables_dir))


def station_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.station_weekday_profile(_station_hourly(spark, tables_dir))


# Trip analytics.

def od_matrix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.od_matrix_monthly(_core(spark, tables_dir))


def demand_by_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.demand_by_temperature(_core(spark, tables_dir))


def membership_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.membership_mix_monthly(_core(spark, tables_dir))


def bike_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.bike_daily_usage(_core(spark, tables_dir))


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.bike_relocations(_core(spark, tables_dir))


def bikes_in_use_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.bikes_in_use_hourly(_core(spark, tables_dir))


def approx_active_stations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_active_stations_daily(_core(spark, tables_dir))


def approx_distinct_bikes_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_bikes_monthly(_core(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles(_core(spark, tables_dir))


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_routes(_core(spark, tables_dir))


# Quality of the stored trips table.

def raw_trip_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.raw_trip_quality(Tables(spark, tables_dir).raw_trips)


def late_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_trip_rows(Tables(spark, tables_dir).raw_trips)


def repeated_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_raw_trips(Tables(spark, tables_dir).raw_trips)


def strip_station_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.strip_station_codes(Tables(spark, tables_dir).raw_trips)


def unmatched_trip_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.unmatched_trip_stations(t.raw_trips, t.stations)


def match_renamed_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stations.match_renamed_stations(t.raw_trips, t.stations)


# Whole layers.

def model_layers(spark: SparkSession, tables_dir: str) -> ModelLayers:
    """The layers over the stored trips and stations."""
    t = Tables(spark, tables_dir)
    return ModelLayers(spark, t.raw_trips, t.stations, _models_dir(spark, tables_dir))


def run_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish staging, then intermediate, then marts. Returns name, kind and row
    count of each published relation."""
    report = model_layers(spark, tables_dir).run_all()
    return spark.createDataFrame([row[1:] for row in report], "name string, kind string, rows bigint")


def run_model_layer(spark: SparkSession, tables_dir: str, layer: str) -> DataFrame:
    """Build and publish one layer on top of those already published. Returns the layer, and
    name, kind and row count of each relation."""
    report = model_layers(spark, tables_dir).run(layer)
    return spark.createDataFrame(report, "layer string, name string, kind string, rows bigint")


def run_model_layers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports of three runs, one for each layer from the lowest up."""
    reports = [run_model_layer(spark, tables_dir, layer) for layer in LAYERS]
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


# Network analytics and forecasting.

def route_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from spokeflow.operators.graph import route_graph_components as components

    return components(_core(spark, tables_dir))


def station_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from spokeflow.operators.graph import station_flow_rank as flow_rank

    return flow_rank(_core(spark, tables_dir))


def hourly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast the final fourteen days; the test error beside the baseline is logged."""
    from spokeflow.operators.forecast import forecast_departures, forecast_report

    dense = checkpointed(marts.station_hourly_dense(_station_hourly_shared(spark, tables_dir)))
    predictions = _publish_table(spark, tables_dir, "hourly_demand_forecast", forecast_departures(dense))
    report = _publish_table(spark, tables_dir, "hourly_demand_forecast_report", forecast_report(dense, predictions))
    row = report.first()
    log.info("forecast over %d test rows: MAE %.4f, seasonal-mean baseline MAE %.4f",
             row.test_rows, row.model_mae or 0.0, row.baseline_mae or 0.0)
    return predictions
