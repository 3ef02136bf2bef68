"""Propagate values along the edges of a deep directed acyclic graph in a small number of Spark jobs.

Commit histories can be millions of commits deep, so one join per hop is infeasible, and one task per repository
would have to hold the largest one in memory. Instead, nodes are numbered topologically and partitioned into blocks:

1. Each block is contracted to its boundary: entry-to-exit shortcut edges, plus the values its own seeds produce.
2. The much smaller boundary graph is solved recursively with wider blocks.
3. Each block is swept once, seeded with the incoming values at its boundary.

The number of levels is logarithmic in the depth, and no task holds more than one block.
"""

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawtrail.graph import kernels
from flawtrail.graph.kernels import BLOCK_COLUMNS, EDGE, ENTRY, EXIT, SEED
from flawtrail.operators.skew import join_skewed
from flawtrail.storage import IterationState, materialize

BLOCK_NODES = 32_768
# Contracted blocks are combined into wider ones of at most this many rows per node of a first-level block.
_WIDE_BLOCK_FACTOR = 16


@dataclass(frozen=True)
class Merge:
    """How to combine the values that reach a node, as a pairwise function within a task and as a Spark aggregate."""

    pair: Callable[[int, int], int]
    aggregate: Callable[[str], Column]


MERGE_MIN = Merge(min, F.min)
MERGE_MAX = Merge(max, F.max)
MERGE_BIT_OR = Merge(operator.or_, F.bit_or)


def propagate(
    edges: DataFrame,
    seeds: DataFrame,
    merge: Merge,
    node_count: int,
    step: int = 0,
    block_nodes: int = BLOCK_NODES,
    is_stored: bool = False,
) -> DataFrame:
    """Return the merged value at every node reachable from a seed, as (``node``, ``channel``, ``value``).

    Args:
        edges: (``source``, ``target``), with ``0 <= source < target < node_count``.
        seeds: (``node``, ``channel``, ``value``). Channels propagate independently.
        merge: How to combine the values that reach one node.
        node_count: The highest node number plus one.
        step: Added to a value on each edge. Only valid with ``MERGE_MAX``, where it computes longest paths.
        block_nodes: The number of nodes that one task processes at a time.
        is_stored: Whether edges and seeds come directly from stored tables, and can be re-read without materializing.
    """
    if step and merge is not MERGE_MAX:
        raise ValueError("A step can only be used with LARGEST.")
    edge_rows = edges.selectExpr(
        f"{EDGE}L AS role", "source AS node", "target AS other", f"{step}L AS value"
    )
    solver = _Solver(merge, node_count, max_rows=block_nodes * _WIDE_BLOCK_FACTOR)
    return solver.solve(
        edge_rows.unionByName(_to_seed_rows(seeds)), block_nodes, is_stored
    )


def _to_seed_rows(values: DataFrame) -> DataFrame:
    return values.selectExpr(
        f"{SEED}L AS role", "node", "bigint(channel) AS other", "bigint(value) AS value"
    )


def _is_cross_block_edge(width: int) -> Column:
    return F.expr(f"role = {EDGE} AND node div {width} <> other div {width}")


@dataclass(frozen=True)
class _Solver:
    merge: Merge
    node_count: int
    max_rows: int

    def solve(self, rows: DataFrame, width: int, is_stored: bool = True) -> DataFrame:
        if width >= self.node_count:
            return self._sweep(rows, width)
        rows = rows if is_stored else materialize(rows)
        local_rows = rows.filter(~_is_cross_block_edge(width))
        cross_edges = materialize(rows.filter(_is_cross_block_edge(width)))
        boundary = materialize(
            self._contract(local_rows, cross_edges, width).unionByName(cross_edges)
        )
        largest_block_size = (
            boundary.groupBy(F.expr(f"node div {width}"))
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        width_factor = self.max_rows // (largest_block_size or 1)
        incoming = (
            self.solve(boundary, width * width_factor)
            if width_factor > 1
            else self._relay(boundary, width)
        )
        return self._sweep(local_rows.unionByName(_to_seed_rows(incoming)), width)

    def _per_block(
        self, rows: DataFrame, width: int, kernel: Callable, columns: list[str]
    ) -> DataFrame:
        merge_fn = self.merge.pair

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return kernel(batches, merge_fn)

        blocks = rows.withColumn("block", F.expr(f"node div {width}")).groupBy("block")
        return blocks.applyInArrow(
            apply_kernel, ", ".join(f"{column} long" for column in columns)
        )

    def _sweep(self, rows: DataFrame, width: int) -> DataFrame:
        return self._per_block(
            rows, width, kernels.sweep_block, ["node", "channel", "value"]
        )

    def _contract(
        self, local_rows: DataFrame, cross_edges: DataFrame, width: int
    ) -> DataFrame:
        endpoints_expr = f"stack(2, {EXIT}L, node, {ENTRY}L, other) AS (role, node)"
        endpoints = cross_edges.selectExpr(
            endpoints_expr, "0L AS other", "0L AS value"
        ).distinct()
        return self._per_block(
            local_rows.unionByName(endpoints),
            width,
            kernels.contract_block,
            BLOCK_COLUMNS,
        )

    def _relay(self, rows: DataFrame, width: int) -> DataFrame:
        """Propagate within and across blocks until convergence, for graphs that contraction cannot shrink enough."""
        local_edges = rows.filter(f"role = {EDGE}").filter(~_is_cross_block_edge(width))
        cross_edges = rows.filter(_is_cross_block_edge(width))
        seeds = rows.filter(f"role = {SEED}").selectExpr(
            "node", "other AS channel", "value"
        )
        state = IterationState()
        while True:
            values = self._sweep(local_edges.unionByName(_to_seed_rows(seeds)), width)
            outgoing = join_skewed(
                cross_edges.selectExpr("node", "other", "value AS weight"),
                values,
                ["node"],
            )
            incoming = outgoing.selectExpr(
                "other AS node", "channel", "value + weight AS value", "NULL AS before"
            )
            candidates = seeds.selectExpr(
                "node", "channel", "value", "value AS before"
            ).unionByName(incoming)
            agg_exprs = (
                self.merge.aggregate(name).alias(name) for name in ("value", "before")
            )
            seeds = state.store(candidates.groupBy("node", "channel").agg(*agg_exprs))
            if seeds.filter("value IS DISTINCT FROM before").isEmpty():
                return self._sweep(local_edges.unionByName(_to_seed_rows(seeds)), width)
