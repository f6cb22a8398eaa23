"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.scratch import MaterializedTable, Scratch
from vectorloom.operators.joins import skew_aware_join


def connected_components(edges: DataFrame, scratch: Scratch) -> MaterializedTable:
    """Map each non-root `node` to `root`, the smallest id in its component. `edges` must have two integer columns.

    Edges always point from a node to a smaller parent. No step adds edges, and the number of steps grows with the
    logarithm of the component size. Adjacency lists are never collected: the minimum parent is computed by
    aggregation and propagated with a skew-aware join that splits high-degree nodes.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    edges = scratch.save(edges.filter("node > parent"))
    while True:
        min_parents = _min_parents(edges, scratch)

        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        parent_roots = min_parents.view(lambda df: df.toDF("parent", "root"))
        large_star = skew_aware_join(
            edges.frame, parent_roots, ["parent"], "left", spread_by="node"
        )
        large_star = large_star.select(
            "node",
            F.coalesce("root", "parent").alias("parent"),
            F.isnotnull("root").alias("moved"),
        )
        large_star = scratch.save(
            large_star.coalesce(edges.tasks), moves=F.count_if("moved")
        )
        if not large_star.metrics["moves"] and min_parents.rows == edges.rows:
            return min_parents

        # Small star: connect each node and its smaller neighbours to the minimum among them.
        joined = skew_aware_join(
            large_star.frame,
            _min_parents(large_star, scratch),
            ["node"],
            spread_by="parent",
        )
        small_star = joined.selectExpr(
            "IF(parent = root, node, parent) AS node", "root AS parent"
        )
        edges = scratch.save(small_star.distinct().coalesce(edges.tasks))


def _min_parents(edges: MaterializedTable, scratch: Scratch) -> MaterializedTable:
    return scratch.save(
        edges.frame.groupBy("node")
        .agg(F.min("parent").alias("root"))
        .coalesce(edges.tasks)
    )
