"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from swellcast.llm.joins import lookup_join
from swellcast.runtime import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``node`` to the smallest in its component.

    That smallest node is the ``root`` and has no row of its own. The number of steps is
    logarithmic in the component size. No step collects a node's neighbours in one task, and each
    is materialized, so losing an executor recomputes at most one step.
    """
    edges_df = _materialize_oriented_edges(pairs_df)
    while not _is_star_forest(edges_df):
        symmetric_df = edges_df.union(edges_df.select("root", "node"))
        large_star_df = _with_min_neighbour(symmetric_df).filter("root > node")
        edges_df = _materialize_oriented_edges(
            large_star_df.selectExpr("root AS a", "lowest AS b")
        )
        small_star_df = _with_min_neighbour(edges_df)
        edges_df = _materialize_oriented_edges(
            small_star_df.selectExpr(
                "if(root = lowest, node, root) AS a", "lowest AS b"
            )
        )
    return edges_df


def _materialize_oriented_edges(pairs_df: DataFrame) -> DataFrame:
    """Materialize distinct edges, directed from the larger node to the smaller, minus self-loops."""
    edges_df = pairs_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    return materialize(edges_df.distinct(), "edges")


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum of each edge's ``node`` and that node's out-neighbours."""
    min_neighbour_df = edges_df.groupBy(col("node").alias("key")).agg(
        F.min("root").alias("lowest")
    )
    return lookup_join(
        edges_df,
        col("node"),
        materialize(min_neighbour_df, "lowest"),
        lambda match: {"lowest": least("node", match["lowest"])},
        spread=col("root"),
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (end, points)")
    degrees_df = endpoints_df.groupBy("end").agg(
        F.sum("points").alias("out"), count("*").alias("degree")
    )
    return degrees_df.filter("out > 0 AND degree > 1").isEmpty()
