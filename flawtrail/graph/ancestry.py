"""Commit ancestry queries. Traversal follows ``parents`` within one repository, through exported commits only."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.functions.dates import seconds_between
from flawtrail.graph.propagation import (
    MERGE_BIT_OR,
    BLOCK_NODES,
    MERGE_MAX,
    MERGE_MIN,
    Merge,
    propagate,
)
from flawtrail.operators.mining import COMMIT_KEY
from flawtrail.operators.skew import (
    first_per_key,
    join_skewed,
    number_rows,
    number_rows_per_group,
    with_running_aggregate,
)
from flawtrail.operators.tags import REPO_REFERENCE
from flawtrail.storage import materialize

LAST_RUN_TAG = "last_run"
IS_RELEASE = "ref_type = 'tag' AND ref_name RLIKE '^v[0-9]'"
# Sets of refs are encoded as bitmasks in non-negative 64-bit words.
WORD_BITS = 63

_IS_HEAD = "ref_type = 'head' AND ref_name = 'HEAD'"
_TIP_KEY = ["channel", "bit"]


@dataclass(frozen=True)
class CommitGraph:
    """The commit DAG, with node IDs assigned by repository and export order so that parents precede children.

    Attributes:
        nodes: ``node``, ``repo_id``, ``hash``, ``commit_seq`` and ``committer_date``.
        edges: ``child`` and ``parent`` node IDs, with ``is_first`` marking first-parent edges.
        size: The number of nodes.
        block_nodes: The number of nodes that one task processes at a time.
    """

    nodes: DataFrame
    edges: DataFrame
    size: int
    block_nodes: int

    @classmethod
    def of(
        cls, commits: DataFrame, block_nodes: int = BLOCK_NODES, strict: bool = True
    ) -> "CommitGraph":
        """Build the graph from a commit table in which every parent has a lower ``commit_seq`` than its child.

        An out-of-order parent raises an error, or is treated as missing if ``strict`` is false.
        """
        headers = commits.select(*COMMIT_KEY, "commit_seq", "committer_date", "parents")
        nodes, size = number_rows(
            headers, ["repo_id", "commit_seq", "hash"], "node", distinct=True
        )
        parent_hashes = nodes.selectExpr(
            "repo_id", "node AS child", "posexplode(parents) AS (position, hash)"
        )
        resolved = join_skewed(
            parent_hashes, nodes.selectExpr(*COMMIT_KEY, "node AS parent"), COMMIT_KEY
        )
        resolved = resolved if strict else resolved.filter("parent < child")
        order_error = (
            "raise_error(concat('Commit ', hash, ' is not exported before its child.'))"
        )
        edges = resolved.selectExpr(
            "child",
            f"if(parent < child, parent, {order_error}) AS parent",
            "position = 0 AS is_first",
        )
        return cls(nodes.drop("parents"), edges, size, block_nodes)

    def with_edges(self, edges: DataFrame) -> "CommitGraph":
        """Return a copy of the graph with its edges replaced."""
        return replace(self, edges=edges)

    def locate(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the ``node`` column by joining on (``repo_id``, ``hash``)."""
        return join_skewed(df, self.nodes.select(*COMMIT_KEY, "node"), COMMIT_KEY, how)

    def to_ancestors(
        self, seeds: DataFrame, merge: Merge = MERGE_MIN, is_stored: bool = False
    ) -> DataFrame:
        """Propagate (``node``, ``channel``, ``value``) seeds to all ancestors of their commits. See ``propagate``."""
        max_node = self.size - 1
        reversed_node = F.expr(f"{max_node} - node")
        edges = self.edges.selectExpr(
            f"{max_node} - child AS source", f"{max_node} - parent AS target"
        )
        seeds = seeds.withColumn("node", reversed_node)
        values = propagate(
            edges,
            seeds,
            merge,
            self.size,
            block_nodes=self.block_nodes,
            is_stored=is_stored,
        )
        return values.withColumn("node", reversed_node)


def _build_seeds(nodes: DataFrame, value_expr: str) -> DataFrame:
    return nodes.selectExpr("node", "0 AS channel", f"{value_expr} AS value")


def compute_generations(graph: CommitGraph) -> DataFrame:
    """Compute the length of each commit's longest ancestor path, a topological order independent of timestamps."""
    edges = graph.edges.selectExpr("parent AS source", "child AS target")
    depths = propagate(
        edges,
        _build_seeds(graph.nodes, "0"),
        MERGE_MAX,
        graph.size,
        step=1,
        block_nodes=graph.block_nodes,
    )
    return graph.nodes.join(depths, "node").selectExpr(
        *COMMIT_KEY, "value AS generation"
    )


def revision_range(
    graph: CommitGraph, git_refs: DataFrame, marker: str = LAST_RUN_TAG
) -> DataFrame:
    """Return the commits in ``marker..HEAD``: reachable from HEAD but not from the marker tag, if it exists."""
    is_marker = (F.col("ref_type") == "tag") & (F.col("ref_name") == marker)
    endpoints = graph.locate(git_refs.filter(is_marker | F.expr(_IS_HEAD)))
    head_only = graph.to_ancestors(
        _build_seeds(endpoints, "int(ref_type = 'head')")
    ).filter("value = 1")
    return graph.nodes.join(head_only, "node").select(*COMMIT_KEY, "commit_seq")


def find_reachable_commits(graph: CommitGraph, start_nodes: DataFrame) -> DataFrame:
    """Return the commit keys of ``start_nodes`` and all their ancestors."""
    return graph.nodes.join(
        graph.to_ancestors(_build_seeds(start_nodes, "0")), "node"
    ).select(*COMMIT_KEY)


def assign_commits_to_runs(graph: CommitGraph, runs: DataFrame) -> DataFrame:
    """Return (``repo_id``, ``hash``, ``run_no``) for the commits in each run's ``marker..head``, in a single pass.

    ``run_no`` is zero-based within each repository. Each run uses two bits: one for its head, one for its marker.
    """
    runs_per_word = WORD_BITS // 2
    endpoints = graph.locate(
        runs.selectExpr(
            "repo_id", "run_no", "stack(2, 1L, head, 2L, marker) AS (flag, hash)"
        )
    )
    bitmask = f"shiftleft(flag, int(run_no % {runs_per_word}) * 2) AS value"
    reachable = graph.to_ancestors(
        endpoints.selectExpr("node", f"run_no div {runs_per_word} AS channel", bitmask),
        MERGE_BIT_OR,
    )
    head_only = f"explode(filter(sequence(0, {runs_per_word - 1}), pair -> shiftright(value, pair * 2) & 3 = 1)) AS pair"
    ranges = reachable.selectExpr("node", "channel", head_only)
    return graph.nodes.join(ranges, "node").selectExpr(
        *COMMIT_KEY, f"int(channel * {runs_per_word} + pair) AS run_no"
    )


def commit_branches(graph: CommitGraph, git_refs: DataFrame) -> DataFrame:
    """Return each commit with the sorted ``branches`` containing it and ``in_main_branch`` (reachable from HEAD).

    Ref names are indexed in sort order per repository, with HEAD first, and propagated to all ancestors as bitmasks.
    """
    refs = git_refs.filter(f"ref_type = 'branch' OR ({_IS_HEAD})")
    refs = materialize(
        graph.locate(
            refs.selectExpr(
                *COMMIT_KEY, "if(ref_type = 'branch', ref_name, NULL) AS name"
            )
        )
    )
    names = number_rows_per_group(
        refs.select("repo_id", "name").distinct(), ["repo_id"], ["name"], "place"
    )
    names = materialize(names.withColumn("channel", F.expr(f"place div {WORD_BITS}")))
    seeds = join_skewed(refs, names, ["repo_id", "name"])
    reachable = graph.to_ancestors(
        seeds.withColumn("value", F.expr(f"shiftleft(1L, int(place % {WORD_BITS}))")),
        MERGE_BIT_OR,
    )
    sorted_names = F.expr("sort_array(collect_list(struct(place, name))).name AS names")
    names_by_channel = names.groupBy("repo_id", "channel").agg(sorted_names)
    return (
        join_skewed(
            graph.nodes.join(reachable, "node", "left"),
            names_by_channel,
            ["repo_id", "channel"],
            "left",
        )
        .withColumn(
            "names", F.expr("filter(names, (name, bit) -> bit_get(value, bit) = 1)")
        )
        .groupBy(*COMMIT_KEY)
        .agg(F.flatten(F.collect_list("names")).alias("names"))
        .selectExpr(
            *COMMIT_KEY,
            "sort_array(array_compact(names)) AS branches",
            "exists(names, name -> name IS NULL) AS in_main_branch",
        )
    )


def _get_head_nodes(graph: CommitGraph, git_refs: DataFrame) -> DataFrame:
    return graph.locate(git_refs.filter(_IS_HEAD)).select("repo_id", "node")


def _find_landing_commits(graph: CommitGraph, heads: DataFrame) -> DataFrame:
    """Map each ``node`` reachable from ``heads`` to its ``landing``, the oldest mainline commit that contains it."""
    mainline = graph.with_edges(graph.edges.filter("is_first")).to_ancestors(
        _build_seeds(heads, "0")
    )
    return graph.to_ancestors(_build_seeds(mainline, "node")).selectExpr(
        "node", "value AS landing"
    )


def mainline_landing(
    graph: CommitGraph, found: DataFrame, git_refs: DataFrame
) -> DataFrame:
    """Find when, and through which commit, each commit that mentions an ID landed in HEAD's first-parent history."""
    graph = graph.with_edges(materialize(graph.edges))
    mention_commits = graph.nodes.join(found.select(*COMMIT_KEY).distinct(), COMMIT_KEY)
    landings = mention_commits.join(
        _find_landing_commits(graph, _get_head_nodes(graph, git_refs)), "node", "left"
    )
    landing_details = graph.nodes.selectExpr(
        "node AS landing", "hash AS landing_hash", "committer_date AS landed_at"
    )
    wait_seconds = seconds_between("committer_date", "landed_at").alias("wait_seconds")
    return join_skewed(landings, landing_details, ["landing"], "left").select(
        *COMMIT_KEY, "landing_hash", "landed_at", wait_seconds
    )


def _get_mention_nodes(graph: CommitGraph, found: DataFrame) -> DataFrame:
    return graph.locate(found.select(*COMMIT_KEY, "reference").distinct()).select(
        *REPO_REFERENCE, "node"
    )


def first_release(
    graph: CommitGraph, found: DataFrame, git_refs: DataFrame
) -> DataFrame:
    """For each repository and ID, find the earliest ``v<digit>...`` tag that contains a commit mentioning the ID."""
    release_tags = join_skewed(git_refs.filter(IS_RELEASE), graph.nodes, COMMIT_KEY)
    releases, _ = number_rows(
        release_tags, ["repo_id", "commit_seq", "ref_name"], "release"
    )
    min_release = F.min("release").alias("release")
    node_releases = graph.to_ancestors(
        _build_seeds(releases.groupBy("node").agg(min_release), "release")
    )
    first_releases = (
        join_skewed(
            _get_mention_nodes(graph, found),
            node_releases.selectExpr("node", "value AS release"),
            ["node"],
            "left",
        )
        .groupBy("repo_id", "reference")
        .agg(min_release)
    )
    release_details = releases.selectExpr(
        "release",
        "ref_name AS release_name",
        "hash AS release_hash",
        "committer_date AS released_at",
    )
    return join_skewed(first_releases, release_details, ["release"], "left").drop(
        "release"
    )


@dataclass(frozen=True)
class Reach:
    """A reachability index for many commits (*tips*), far smaller than one row per (tip, ancestor) pair.

    A tip contains every commit that landed on the mainline at or before its *base*, the newest mainline commit
    reachable from it. Only its off-mainline ancestors are stored, as bitmasks covering 63 tips per row.

    Attributes:
        landings: (``node``, ``landing``) for every commit reachable from the mainline.
        tips: ``repo_id``, ``node``, its ``base`` (-1 if it has none), and the ``channel`` and ``bit`` that identify it.
        side: (``node``, ``channel``, ``value``): a bitmask of the tips that reach the node by an off-mainline path.
    """

    landings: DataFrame
    tips: DataFrame
    side: DataFrame

    @classmethod
    def of(cls, graph: CommitGraph, tip_nodes: DataFrame, heads: DataFrame) -> "Reach":
        """Build the index for ``tip_nodes``, using the mainlines that end at ``heads`` (one node per repository)."""
        graph = graph.with_edges(materialize(graph.edges))
        landings = materialize(_find_landing_commits(graph, heads))
        mainline = landings.filter("node = landing").select("node")
        numbered_tips, _ = number_rows(
            tip_nodes.select("repo_id", "node").dropna().distinct(), ["node"], "tip"
        )
        tips = numbered_tips.selectExpr(
            "repo_id",
            "node",
            f"tip div {WORD_BITS} AS channel",
            f"int(tip % {WORD_BITS}) AS bit",
        )
        side_graph = graph.with_edges(
            graph.edges.join(mainline.selectExpr("node AS child"), "child", "left_anti")
        )
        side_masks = materialize(
            side_graph.to_ancestors(
                tips.withColumn("value", F.expr("shiftleft(1L, bit)")), MERGE_BIT_OR
            )
        )
        base_candidates = _explode_set_bits(join_skewed(side_masks, mainline, ["node"]))
        bases = base_candidates.groupBy(*_TIP_KEY).agg(F.max("node").alias("base"))
        return cls(
            landings,
            materialize(tips.join(bases, _TIP_KEY, "left").fillna({"base": -1})),
            side_masks,
        )


def _explode_set_bits(bitmasks: DataFrame) -> DataFrame:
    """Return one row per ``bit`` that is set in ``value``."""
    bits = bitmasks.withColumn("bit", F.expr(f"explode(sequence(0, {WORD_BITS - 1}))"))
    return bits.filter("bit_get(value, bit) = 1")


def branch_reference_gaps(
    graph: CommitGraph, found: DataFrame, git_refs: DataFrame
) -> DataFrame:
    """For each branch, count the IDs it contains, those on HEAD that it lacks, and those it has that HEAD lacks.

    IDs that landed at or before a branch's base come from a running count along the mainline. Only its off-mainline
    commits are checked individually, to add the IDs that landed later or never. If HEAD cannot be resolved, it is
    treated as having no IDs and the newest branch defines the mainline.
    """
    refs = materialize(
        graph.locate(git_refs.filter(f"ref_type = 'branch' OR ({_IS_HEAD})"), "left")
    )
    branches = refs.filter("ref_type = 'branch'")
    heads = first_per_key(
        refs.dropna(), ["repo_id"], [F.expr("ref_type <> 'head'"), -F.col("node")]
    )
    reach = Reach.of(graph, branches, heads)
    mentions = materialize(_get_mention_nodes(graph, found))
    first_landing = F.min("landing").alias("landing")
    landed_ids = materialize(
        join_skewed(mentions, reach.landings, ["node"])
        .groupBy(*REPO_REFERENCE)
        .agg(first_landing)
    )

    timeline = landed_ids.selectExpr(
        "repo_id", "landing AS base", "1 AS gained"
    ).unionByName(reach.tips.selectExpr("repo_id", "base", "0 AS gained"))
    running_counts = with_running_aggregate(
        timeline.groupBy("repo_id", "base").agg(F.sum("gained").alias("gained")),
        "by_base",
        F.sum,
        F.col("gained"),
        keys=["repo_id"],
        order=["base"],
        bucket=F.expr(f"base div {graph.block_nodes}"),
    )
    grouped_masks = join_skewed(mentions, reach.side, ["node"]).groupBy(
        *REPO_REFERENCE, "channel"
    )
    side_ids = _explode_set_bits(
        join_skewed(
            grouped_masks.agg(F.bit_or("value").alias("value")),
            landed_ids,
            REPO_REFERENCE,
            "left",
        )
    )
    side_counts = (
        join_skewed(side_ids, reach.tips.select(*_TIP_KEY, "base"), _TIP_KEY)
        .groupBy(*_TIP_KEY)
        .agg(
            F.expr("count_if(landing > base) AS landed_later"),
            F.expr("count_if(landing IS NULL) AS never_landed"),
        )
    )
    tip_counts = join_skewed(reach.tips, running_counts, ["repo_id", "base"]).join(
        side_counts, _TIP_KEY, "left"
    )
    head_counts = landed_ids.groupBy("repo_id").agg(F.count("*").alias("on_head"))
    head_counts = head_counts.join(heads.filter(_IS_HEAD), "repo_id", "left_semi")
    branch_counts = join_skewed(
        join_skewed(branches, tip_counts, ["repo_id", "node"], "left"),
        head_counts,
        ["repo_id"],
        "left",
    )
    total = "by_base + landed_later + never_landed"
    shared = "if(on_head > 0, by_base + landed_later, 0)"
    return branch_counts.fillna(0).selectExpr(
        "repo_id",
        "ref_name",
        f"{total} AS held",
        f"on_head - {shared} AS behind",
        f"{total} - {shared} AS ahead",
    )
