"""Plan shape: pruned and filtered scans, broadcast coordinate joins, no Python in
model plans, no shuffle of trips for staging."""

import contextlib
import io
import re

from spokeflow.plans import models


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _trips_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and "raw_trips.parquet" in line]


def test_staging_broadcasts_coordinates_and_never_shuffles_trips(spark, small_dir):
    plan = _plan(models.stg_bike_trips(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2
    scans = _trips_scans(plan)
    assert len(scans) == 1 and "PushedFilters: [IsNotNull(departure)" in scans[0]
    # The only hash exchange aggregates the small station dimension.
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert re.search(r"hashpartitioning\(station#", line), line


def test_departures_read_only_needed_columns_and_aggregate_before_joining(spark, small_dir):
    plan = _plan(models.int_departures(spark, small_dir))
    scan = _trips_scans(plan)[0]
    read_schema = scan.split("ReadSchema: ")[1]
    fields = set(re.findall(r"[<,](\w+):", read_schema))
    assert not fields & {"membership_type", "bike", "stopover_duration_sec", "source_file", "return"}, fields
    assert "partial_count" in plan and "BroadcastHashJoin" in plan
    assert plan.index("BroadcastHashJoin") < plan.index("partial_count")


def test_model_plans_run_no_python(spark, small_dir):
    for job in (models.stg_bike_trips, models.station_hourly, models.route_flows, models.bike_relocations,
                models.od_matrix_monthly, models.station_rolling_activity_days):
        plan = _plan(job(spark, small_dir))
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan, (job.__name__, python_node)
