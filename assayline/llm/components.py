"""Connected components by iterative graph contraction, using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.corpus import checkpoint_to_table
from assayline.operators.joins import lookup_join

CANONICAL_EDGE_EXPRS = ("greatest(one, other) AS node", "least(one, other) AS root")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own. Each iteration assigns every node its smallest neighbor
    as parent, rewires edges to the parents of their endpoints, and checkpoints the result to a
    table. The edge count never grows and path lengths halve, so the number of iterations is
    logarithmic in the component size.
    """
    pairs_df = edges_df.toDF("one", "other").filter("one != other")
    current_edges_df = checkpoint_to_table(
        pairs_df.selectExpr(*CANONICAL_EDGE_EXPRS).distinct()
    )
    while True:
        parents_df = current_edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        with_parent_df = lookup_join(current_edges_df, parents_df, "node")
        contracted_df = lookup_join(
            with_parent_df, parents_df.toDF("root", "above"), "root"
        ).selectExpr(
            "if(root = parent, node, parent) AS one",
            "coalesce(above, root) AS other",
            "root != parent OR above IS NOT NULL AS moved",
        )
        current_edges_df = checkpoint_to_table(
            contracted_df.filter("one != other")
            .selectExpr(*CANONICAL_EDGE_EXPRS, "moved")
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        converged = current_edges_df.filter("moved").isEmpty()
        current_edges_df = current_edges_df.drop("moved")
        if converged:
            return current_edges_df
