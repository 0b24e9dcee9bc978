"""Network analytics against direct computations on the same small folder."""

import numpy as np

from spokeflow.operators import forecast, graph, marts
from spokeflow.plans import models


def test_flow_rank_matches_dense_solution(spark, small_dir):
    core = models._core(spark, small_dir).select("departure_station", "return_station").toPandas()
    nodes = sorted(set(core.departure_station) | set(core.return_station))
    idx = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in zip(core.departure_station, core.return_station):
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for u in range(n):
        m[u] = w[u] / out[u] if out[u] > 0 else 1.0 / n
    # r = 0.15/N + 0.85 M^T r, solved directly.
    r = np.linalg.solve(np.eye(n) - 0.85 * m.T, np.full(n, 0.15 / n))
    got = {row.station: row.flow_rank for row in models.station_flow_rank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    for s in nodes:
        assert abs(got[s] - r[idx[s]]) <= 1e-6 * r[idx[s]]


def test_components_match_union_find(spark, small_dir):
    core = models._core(spark, small_dir).select("departure_station", "return_station").toPandas()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(core.departure_station, core.return_station):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for s in list(parent):
        groups.setdefault(find(s), []).append(s)
    want = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = {r.station: (r.component, r.component_size) for r in models.route_graph_components(spark, small_dir).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    names = [f"s{i:03d}" for i in range(61)]
    chain = spark.createDataFrame(list(zip(names, names[1:])), "departure_station string, return_station string")
    assert {(r.component, r.component_size) for r in graph.route_graph_components(chain).collect()} == {("s000", 61)}


def test_forecast_beats_seasonal_mean(spark, small_dir):
    dense = marts.station_hourly_dense(models._station_hourly(spark, small_dir))
    pred = forecast.forecast_departures(dense)
    n_stations = dense.select("station").distinct().count()
    assert pred.count() == n_stations * 336
    report = forecast.forecast_report(dense, pred).first()
    assert report.model_mae <= report.baseline_mae
