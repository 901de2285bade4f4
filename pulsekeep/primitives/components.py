"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekeep.primitives.joins import lookup
from pulsekeep.workspace import checkpoint, checkpoint_and_measure


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Root nodes are omitted.

    `edges` has the columns `low` and `high`, with `low` < `high`. Edges are rewired until every
    component is a star, and the edge count never increases. The number of iterations grows
    logarithmically with component size, and neighbourhoods are aggregated with `min` rather
    than collected.
    """
    edges = checkpoint(edges.select("low", "high").distinct())
    while True:
        nodes, metrics = checkpoint_and_measure(
            _summarize_neighbourhoods(edges), unsettled=F.count_if("unsettled")
        )
        if not metrics["unsettled"]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        edges = _small_star(_large_star(edges, nodes))


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return one row for each node that has a smaller neighbour.

    `least` is the smallest neighbour, and `unsettled` is true if the node has more than one edge.
    """
    return (
        edges.select(F.explode(F.array("low", "high")).alias("node"), "low")
        .groupBy("node")
        .agg(F.min("low").alias("least"), (F.count("*") > 1).alias("unsettled"))
        .filter(F.col("least") < F.col("node"))
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and its neighbours."""
    min_neighbours = nodes.select(F.col("node").alias("low"), "least")
    joined = lookup(edges, min_neighbours, ["low"], "left")
    return checkpoint(
        joined.select(F.coalesce("least", "low").alias("low"), "high").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(edges, min_neighbours, ["high"])
    return checkpoint(
        joined.select(F.col("least").alias("low"), new_high.alias("high")).distinct()
    )
