"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014).

Each neighbourhood is only reduced to its minimum and joined back, so high-degree nodes benefit
from partial aggregation. Every iteration is materialized to truncate the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode

from bilanlake.llm.partitioning import skew_join_aggregate
from bilanlake.sources.location import Location
from bilanlake.sources.scratch import materialize


def connected_components(
    edge_list: DataFrame, scratch_dir: Location | None = None
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots, including isolated nodes, have no row of their own.
    """
    edges = materialize(_orient_edges(edge_list), "links", scratch_dir)
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star_step(_large_star_step(edges)), "links", scratch_dir
        )
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").filter("a != b")
    return pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = nodes.groupBy("node").agg(
        count("*").alias("links"), F.max("points").alias("points")
    )
    return degrees.filter("points AND links > 1").count() == 0


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined_df = skew_join_aggregate(edges, min_neighbours, "root", "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    endpoints = explode(array("node", "root"))
    return _orient_edges(
        skew_join_aggregate(edges, min_neighbours, "node").select(endpoints, "lowest")
    )
