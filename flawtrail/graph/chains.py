"""Bulk ancestry queries using reachability labels on first-parent chains.

Within a chain, ancestry is a comparison of positions. Each commit is therefore labelled with its *landing*, the first
commit in a chain that contains it, and its *base*, the last commit in a chain that it contains. Commit A is an ancestor
of commit B if and only if, for some chain, A's landing is no later than B's base.

Labelling every commit against every chain would be quadratic. However, a path through a long chain needs no label in
any other chain, so chains are processed in three tiers, each on the graph with the earlier tiers removed: a
repository's longest chain, other long chains such as maintenance branches, and the rest. A commit then has labels only
for the few chains it connects to without passing through a longer one (based on Yano et al. 2013).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.graph.ancestry import CommitGraph
from flawtrail.graph.propagation import MERGE_MAX, MERGE_MIN, propagate
from flawtrail.operators.skew import join_skewed, split_by_keys, with_running_aggregate
from flawtrail.storage import materialize

LONG_CHAIN_THRESHOLD = 32
_LAST_TIER = 2


@dataclass(frozen=True)
class ChainLabels:
    """The ``landings`` and ``bases`` labels of every commit in a graph, each as (``node``, ``chain``, ``position``)."""

    landings: DataFrame
    bases: DataFrame
    block_nodes: int

    @classmethod
    def of(
        cls, graph: CommitGraph, long_chain_threshold: int = LONG_CHAIN_THRESHOLD
    ) -> "ChainLabels":
        """Build the labels. Each tier is a copy of the graph with offset node IDs, so all tiers share Spark jobs."""
        edges = materialize(graph.edges)
        size = max(graph.size, 1)
        members = _assign_chains(graph.with_edges(edges), long_chain_threshold)
        for endpoint in ("child", "parent"):
            edges = join_skewed(
                edges,
                members.selectExpr(f"node AS {endpoint}", f"tier AS {endpoint}_tier"),
                [endpoint],
            )
        tiered_edges = edges.selectExpr(
            "child",
            "parent",
            "explode(sequence(0, least(child_tier, parent_tier))) AS tier",
        )
        tiered_edges = tiered_edges.selectExpr(
            f"child + tier * {size}L AS child", f"parent + tier * {size}L AS parent"
        )
        tiered_graph = replace(
            graph, edges=materialize(tiered_edges), size=size * (_LAST_TIER + 1)
        )
        seeds = members.selectExpr(
            f"node + tier * {size}L AS node",
            "chain AS channel",
            "node AS value",
            "tier",
        )

        forward_edges = tiered_graph.edges.selectExpr(
            "parent AS source", "child AS target"
        )
        bases = propagate(
            forward_edges,
            seeds,
            MERGE_MAX,
            tiered_graph.size,
            block_nodes=graph.block_nodes,
            is_stored=True,
        )
        # Every commit in the last tier is on one of that tier's chains, so its own position suffices as its landing.
        is_last_tier = F.col("tier") == _LAST_TIER
        landings = tiered_graph.to_ancestors(
            seeds.filter(~is_last_tier), MERGE_MIN, is_stored=True
        )
        landings = landings.union(seeds.filter(is_last_tier).drop("tier"))
        labels = landings.selectExpr("*", "false AS is_base").union(
            bases.selectExpr("*", "true")
        )
        columns = (
            f"node % {size} AS node",
            "channel AS chain",
            "value AS position",
            "is_base",
        )
        labels = materialize(labels.selectExpr(*columns))
        return cls(
            *(
                labels.filter(predicate).drop("is_base")
                for predicate in ("NOT is_base", "is_base")
            ),
            graph.block_nodes,
        )

    def only(self, nodes: DataFrame) -> "ChainLabels":
        """Prune the labels to a superset of ``nodes``, so that queries on a few commits do not shuffle every label."""
        labels = self.landings.selectExpr("*", "false AS is_base").union(
            self.bases.selectExpr("*", "true")
        )
        pruned = materialize(split_by_keys(labels, nodes)[0])
        return ChainLabels(
            *(
                pruned.filter(predicate).drop("is_base")
                for predicate in ("NOT is_base", "is_base")
            ),
            self.block_nodes,
        )

    def last_ancestors(
        self, queries: DataFrame, candidates: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return (``keys``, ``node``, ``found``): each query node's last ancestor among same-key candidates."""
        return self._nearest(queries, candidates, keys, self.bases, self.landings, 1)

    def last_ancestors_before(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        keys: Sequence[str],
        node_count: int,
    ) -> DataFrame:
        """Run ``last_ancestors`` on the nodes below each query's ``bound``, in a graph of ``node_count`` nodes.

        The node IDs below a bound split into one aligned range per set bit, and that range becomes an extra join key.
        If ``queries`` has a ``lowest`` column, ranges entirely below that node are skipped.
        """
        spans = f"sequence(0, {node_count.bit_length()})"
        if "lowest" in queries.columns:
            spans = f"filter({spans}, span -> shiftright(bound, span) > shiftright(lowest, span))"
        # All ancestors have lower IDs than the query node, so the widest range suffices when that node is the bound.
        required_spans = f"if(bound < node, filter({spans}, span -> bit_get(bound, span) = 1), array({node_count.bit_length()}))"
        range_queries = queries.select(
            *keys, "node", "bound", F.explode(F.expr(required_spans)).alias("span")
        )
        range_queries = materialize(
            range_queries.withColumn(
                "range", F.expr("greatest(shiftright(bound, span) - 1, 0)")
            )
        )
        range_candidates = join_skewed(
            candidates.select(*keys, "node"),
            range_queries.select(*keys, "span").distinct(),
            keys,
        )
        range_candidates = range_candidates.withColumn(
            "range", F.expr("shiftright(node, span)")
        )
        range_keys = [*keys, "span", "range"]
        matches = join_skewed(
            range_queries,
            self.last_ancestors(range_queries, range_candidates, range_keys),
            [*range_keys, "node"],
        )
        return matches.groupBy(*keys, "node", "bound").agg(
            F.max("found").alias("found")
        )

    def first_descendants(
        self, queries: DataFrame, candidates: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return (``keys``, ``node``, ``found``): each query node's first descendant among same-key candidates."""
        return self._nearest(queries, candidates, keys, self.landings, self.bases, -1)

    def _nearest(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        keys: Sequence[str],
        query_labels: DataFrame,
        candidate_labels: DataFrame,
        sign: int,
    ) -> DataFrame:
        """Find each query's nearest candidate with a running maximum along each chain, avoiding a pairwise join."""
        query_events = join_skewed(
            queries.select(*keys, "node"), query_labels, ["node"]
        )
        candidate_events = join_skewed(
            candidates.select(*keys, "node"), candidate_labels, ["node"]
        )
        events = query_events.unionByName(
            candidate_events.withColumn("offer", sign * F.col("node")),
            allowMissingColumns=True,
        )
        # At a commit's own position, sort its query row before its candidate row to prevent a self-match.
        tiebreaker = F.expr(
            "if(node = position, if(offer IS NULL, 1, 2), if(offer IS NULL, 3, 0))"
        )
        running_max = with_running_aggregate(
            materialize(
                events.withColumns(
                    {"position": sign * F.col("position"), "turn": tiebreaker}
                )
            ),
            "best",
            F.max,
            F.col("offer"),
            keys=[*keys, "chain"],
            order=["position", "turn"],
            bucket=F.expr(f"position div {self.block_nodes}"),
        )
        matches = running_max.filter("offer IS NULL AND best IS NOT NULL")
        return matches.groupBy(*keys, "node").agg((sign * F.max("best")).alias("found"))


def _assign_chains(graph: CommitGraph, long_chain_threshold: int) -> DataFrame:
    """Return (``node``, ``chain``, ``tier``). A commit's chain ends at its newest first-parent descendant."""
    seeds = graph.nodes.selectExpr("node", "0 AS channel", "node AS value")
    tips = graph.with_edges(graph.edges.filter("is_first")).to_ancestors(
        seeds, MERGE_MAX, is_stored=True
    )
    members = materialize(tips.selectExpr("node", "value AS chain"))
    chain_repos = graph.nodes.selectExpr("node AS chain", "repo_id")
    chains = materialize(members.groupBy("chain").count().join(chain_repos, "chain"))
    longest_chains = chains.groupBy("repo_id").agg(
        F.expr("max(struct(count, chain)).chain AS longest")
    )
    tier_expr = f"CASE WHEN chain = longest THEN 0 WHEN count >= {long_chain_threshold} THEN 1 ELSE {_LAST_TIER} END AS tier"
    chain_tiers = join_skewed(chains, longest_chains, ["repo_id"]).selectExpr(
        "chain", tier_expr
    )
    return materialize(join_skewed(members, chain_tiers, ["chain"]))
