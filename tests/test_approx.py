"""Approximate estimators stay within their error bounds of the exact answers."""

import pytest

from spokeflow.plans import models
from spokeflow.plans.model_sql import STAGED_CORE_CTE
from tests.compare import duckdb_rows


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_stations_per_day(spark, tables_dir):
    exact = duckdb_rows(tables_dir, f"WITH {STAGED_CORE_CTE.strip()} SELECT departed_date, "
                                    "count(DISTINCT departure_station) AS n FROM core GROUP BY 1")
    want = {r.departed_date.to_pydatetime(): r.n for r in exact.itertuples()}
    got = {r.departed_date: r.approx_stations for r in models.approx_active_stations_daily(spark, tables_dir).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_distinct_bikes_per_month(spark, tables_dir):
    exact = duckdb_rows(tables_dir, f"WITH {STAGED_CORE_CTE.strip()} SELECT departure_year, departure_month, "
                                    "count(DISTINCT bike_id) AS n FROM core WHERE bike_id IS NOT NULL GROUP BY 1, 2")
    want = {(r.departure_year, r.departure_month): r.n for r in exact.itertuples()}
    got = {(r.departure_year, r.departure_month): r.approx_bikes
           for r in models.approx_distinct_bikes_monthly(spark, tables_dir).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_duration_quantiles_by_rank(spark, tables_dir):
    exact = duckdb_rows(tables_dir, f"WITH {STAGED_CORE_CTE.strip()} SELECT departure_station AS station, "
                                    "list(duration_sec ORDER BY duration_sec) AS v FROM core "
                                    "WHERE duration_sec IS NOT NULL GROUP BY 1")
    values = {r.station: list(r.v) for r in exact.itertuples()}
    got = models.approx_duration_quantiles(spark, tables_dir).collect()
    assert {r.station for r in got} == set(values)
    for r in got:
        v = values[r.station]
        n = len(v)
        assert r.trips == n
        for q, est in ((0.5, r.p50_duration_sec), (0.9, r.p90_duration_sec)):
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks, (r.station, est)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_routes_bounds(spark, tables_dir):
    exact = duckdb_rows(tables_dir, f"WITH {STAGED_CORE_CTE.strip()} SELECT least(departure_station, return_station) a, "
                                    "greatest(departure_station, return_station) b, count(*) n FROM core GROUP BY 1, 2")
    counts = {(r.a, r.b): r.n for r in exact.itertuples()}
    total = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    got = models.approx_top_routes(spark, tables_dir).collect()
    assert len(got) == min(20, len(counts))
    assert sorted(r.rank for r in got) == list(range(1, len(got) + 1))
    listed = {(r.station_a, r.station_b): r.approx_trips for r in got}
    for route, est in listed.items():
        assert abs(est - counts[route]) <= 0.001 * total
        assert counts[route] >= kth - 0.002 * total
    for route, n in counts.items():
        if n > kth + 0.002 * total:
            assert route in listed
