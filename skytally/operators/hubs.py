"""PageRank of grid cells in the graph of observed trips.

In each iteration, a cell distributes most of its score along its outgoing edges. The remainder
(the teleport mass), or the whole score for a dangling node, goes to a pool shared equally by all
cells. The pool is modelled as a virtual node whose outgoing weights are the average over all cells.
Each iteration is therefore just a join and a sum, with no global aggregation.

The grid has 361 * 181 one-degree cells, so a table with one row per cell can be broadcast. The
edge table can be much larger and stays distributed, partitioned by target.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    posexplode,
    try_divide,
    when,
)

from skytally.sources.scratch import materialize

DAMPING = 0.85
ITERATIONS = 20

_ITERATIONS_PER_CHECKPOINT = 10
_GRID_ROWS = 181
_POOL_NODE_ID = -1


def compute_hub_pagerank(
    trips: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return departures, arrivals and PageRank score for each cell in the graph. Scores sum to 1."""
    endpoints = [_cell_id("from").alias("cell"), _cell_id("to").alias("target")]
    routes = materialize(
        trips.groupBy(*endpoints).agg(count("*").alias("trips")), "routes"
    )
    cells = materialize(_count_departures_and_arrivals(routes), "hubs")
    cell_count = cells.count()
    edges = materialize(
        _build_transition_edges(routes, cells, cell_count, damping), "links"
    ).repartition("target")

    # Initial scores are uniform, so the pool holds all the mass and its edge weights are iteration 1.
    scores = (
        edges.filter(col("cell") == _POOL_NODE_ID)
        .select("target", "share")
        .toDF("cell", "score")
    )
    incoming_score = F.sum(col("share") * col("score"))
    for remaining in reversed(range(iterations - 1)):
        contributions = edges.join(broadcast(scores), "cell")
        scores = (
            contributions.groupBy("target").agg(incoming_score).toDF("cell", "score")
        )
        if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "hub-scores")

    pool_score = scores.filter(col("cell") == _POOL_NODE_ID).select("score").scalar()
    return cells.join(broadcast(scores), "cell", "left").select(
        (floor(col("cell") / _GRID_ROWS) - 180).cast("int").alias("cell_x"),
        (col("cell") % _GRID_ROWS - 90).alias("cell_y"),
        "departures",
        "arrivals",
        (coalesce("score", lit(0.0)) + try_divide(pool_score, lit(cell_count))).alias(
            "score"
        ),
    )


def _cell_id(prefix: str) -> Column:
    return (col(f"{prefix}_x") + 180) * _GRID_ROWS + col(f"{prefix}_y") + 90


def _count_departures_and_arrivals(routes: DataFrame) -> DataFrame:
    is_arrival = col("end") == 1
    return (
        routes.select("trips", posexplode(array("cell", "target")).alias("end", "cell"))
        .groupBy("cell")
        .agg(
            F.sum(when(is_arrival, 0).otherwise(col("trips"))).alias("departures"),
            F.sum(when(is_arrival, col("trips")).otherwise(0)).alias("arrivals"),
        )
    )


def _build_transition_edges(
    routes: DataFrame, cells: DataFrame, cell_count: int, damping: float
) -> DataFrame:
    """Return the transition probability (`share`) from `cell` to `target`, including the pool node."""
    trip_edges = routes.join(broadcast(cells), "cell").select(
        "cell", "target", (damping * col("trips") / col("departures")).alias("share")
    )
    teleport_share = when(col("departures") > 0, 1 - damping).otherwise(1.0)
    cell_edges = trip_edges.union(
        cells.select("cell", lit(_POOL_NODE_ID), teleport_share)
    )
    pool_edges = cell_edges.groupBy("target").agg(
        lit(_POOL_NODE_ID).alias("cell"),
        try_divide(F.sum("share"), lit(cell_count)).alias("share"),
    )
    return cell_edges.unionByName(pool_edges)
