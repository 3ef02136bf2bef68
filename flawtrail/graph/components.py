"""Connected components by alternating large-star and small-star operations (Kiveris et al. 2014)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.graph.kernels import link_to_roots
from flawtrail.operators.skew import join_skewed
from flawtrail.storage import IterationState

LINKS_PER_TASK = 500_000


def connected_components(
    pairs: DataFrame, task_links: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (``node``, ``root``) for a two-column edge list, where ``root`` is the component's smallest node.

    Roots and isolated nodes have no row. The number of iterations is logarithmic in the length of the longest path.
    Neighbours are only aggregated to their minimum, so a high-degree node's edges are never collected in one task.
    Between iterations each task runs union-find on its own partition, which eliminates most iterations.
    """
    oriented = (
        pairs.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    edges = oriented.distinct()
    state = IterationState()
    while True:
        edges = state.store(
            edges.mapInArrow(
                lambda batches: link_to_roots(batches, task_links), edges.schema
            )
        )
        edge_count, unconverged_count = (
            edges.selectExpr("stack(2, node, 1, root, 0) AS (id, is_leaf)")
            .groupBy("id")
            .agg(F.sum("is_leaf").alias("roots"), F.count("*").alias("links"))
            .selectExpr("sum(roots)", "count_if(roots > 0 AND links > 1)")
            .first()
        )
        if not unconverged_count:
            return edges
        edges = _small_star(_large_star(edges)).repartitionByRange(
            math.ceil(edge_count / task_links), "root", "node"
        )


def with_root(df: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
    """Add the ``root`` of ``node_col`` from the ``connected_components`` output, defaulting to the node itself."""
    joined = join_skewed(
        df, roots.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined.withColumn("root", F.coalesce("root", node_col))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    joined = join_skewed(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = join_skewed(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
