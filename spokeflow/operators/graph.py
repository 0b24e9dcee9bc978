"""Station network analytics: connected components and the flow rank (the
stationary share of a damped random walk over trips).

Both are iterative DataFrame jobs. An iteration is one join of the edge list with
the current node values and one aggregation, and references the previous values
once, so several iterations are unrolled into one plan and lineage is cut with a
reliable checkpoint between blocks. Edges are aggregated first: their number is
bounded by station pairs, not by trips.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.operators.components import connected_components
from spokeflow.session import checkpointed, small_side

log = logging.getLogger(__name__)


def route_graph_components(core: DataFrame) -> DataFrame:
    """Each station with the smallest station name (code-point order) reachable from
    it, and the size of that component."""
    pairs = core.select(F.col("departure_station").alias("a"), F.col("return_station").alias("b"))
    labels = connected_components(pairs).withColumnRenamed("vertex", "station")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("station", "component", "component_size")


DAMPING = 0.85
_SINK = None  # the virtual node is the row whose station is null


def station_flow_rank(core: DataFrame, tol: float = 1e-12, block: int = 10) -> DataFrame:
    """Flow rank r over the N stations: r(v) = 0.15/N + 0.85 * (sum over u with trips of
    r(u) * w(u,v) / out(u) + sum over u without trips out of r(u) / N), sum of r = 1.

    The mass of stations without outgoing trips is carried by one virtual node (null
    station) whose value is that mass; its update is linear in the ranks, so each step
    is y' = b + A y over N + 1 nodes with |E| + 2N + 1 weighted links, and no step needs
    a value collected on the driver.
    """
    d = DAMPING
    w = core.groupBy(F.col("departure_station").alias("u"), F.col("return_station").alias("v")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    w = checkpointed(w)
    nodes = checkpointed(
        w.select(F.col("u").alias("station")).unionByName(w.select(F.col("v").alias("station"))).distinct()
    )
    n_nodes = nodes.count()
    out = w.groupBy("u").agg(F.sum("w").alias("out"))
    p = w.join(out, "u").select("u", "v", (F.col("w") / F.col("out")).alias("p"))
    dangling = checkpointed(nodes.join(out.withColumnRenamed("u", "station"), "station", "left_anti"))
    n_dangling = dangling.count()
    dang = small_side(dangling.select(F.col("station").alias("v"), F.lit(True).alias("_d")))

    real_links = p.select("u", "v", (F.col("p") * d).alias("a"))
    to_sink = (
        p.join(dang, "v").groupBy("u").agg((F.sum("p") * d).alias("a"))
        .select("u", F.lit(_SINK).cast("string").alias("v"), "a")
    )
    from_sink = nodes.select(F.lit(_SINK).cast("string").alias("u"), F.col("station").alias("v"),
                             F.lit(d / n_nodes).alias("a"))
    sink_self = nodes.sparkSession.createDataFrame(
        [(None, None, d * n_dangling / n_nodes)], "u string, v string, a double"
    )
    links = checkpointed(real_links.unionByName(to_sink).unionByName(from_sink).unionByName(sink_self))
    base = nodes.select("station", F.lit((1 - d) / n_nodes).alias("b")).unionByName(
        nodes.sparkSession.createDataFrame([(None, (1 - d) * n_dangling / n_nodes)], "station string, b double")
    )
    base = checkpointed(base)
    y = checkpointed(
        nodes.select("station", F.lit(1.0 / n_nodes).alias("r")).unionByName(
            nodes.sparkSession.createDataFrame([(None, n_dangling / n_nodes)], "station string, r double")
        )
    )
    delta = None if n_nodes == 0 else float("inf")
    # Each step shrinks the distance to the answer by the damping factor, so this ends.
    while delta is not None and delta >= tol:
        nxt = y
        for _ in range(block):
            nxt = _step(links, base, nxt)
        nxt = checkpointed(nxt)
        delta = nxt.join(y.withColumnRenamed("r", "_old"), nxt["station"].eqNullSafe(y["station"])).agg(
            F.sum(F.abs(F.col("r") - F.col("_old")))
        ).first()[0]
        y = nxt
        log.info("flow rank: change %s", delta)
    return y.where(F.col("station").isNotNull()).select("station", F.col("r").alias("flow_rank"))


def _step(links: DataFrame, base: DataFrame, y: DataFrame) -> DataFrame:
    prev = y.select(F.col("station").alias("_src"), F.col("r").alias("_r"))
    contrib = links.join(prev, links["u"].eqNullSafe(prev["_src"])).groupBy(F.col("v").alias("station")).agg(
        F.sum(F.col("a") * F.col("_r")).alias("c")
    )
    return base.join(contrib, base["station"].eqNullSafe(contrib["station"]), "left").select(
        base["station"], (base["b"] + F.coalesce(contrib["c"], F.lit(0.0))).alias("r")
    )
