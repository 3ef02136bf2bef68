"""Detect reverted fixes by comparing diff content rather than relying on commit messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawtrail.functions.ids import VULNERABILITY_IDS
from flawtrail.graph.ancestry import CommitGraph
from flawtrail.graph.chains import ChainLabels
from flawtrail.graph.propagation import BLOCK_NODES
from flawtrail.operators.mining import COMMIT_KEY, line_texts
from flawtrail.operators.skew import join_skewed
from flawtrail.storage import materialize

_CHANGE_KEY = ["repo_id", "added", "deleted"]


def _hash_lines(kind: str) -> Column:
    """Return the SHA-256 of the set of (path, text) pairs in a commit's ``added`` or ``deleted`` lines."""
    pair = "to_json(array(coalesce(file.new_path, file.old_path), text))"
    pairs = f"transform(modifications, file -> transform(array_compact(file.{kind}.text), text -> {pair}))"
    sorted_pairs = f"sort_array(array_distinct(flatten(array_compact({pairs}))))"
    return F.expr(f"unhex(sha2(concat_ws('', {sorted_pairs}), 256)) AS {kind}")


def _invert_changes(changes: DataFrame) -> DataFrame:
    return changes.withColumns({"added": F.col("deleted"), "deleted": F.col("added")})


def find_reverted_fixes(
    commits: DataFrame, block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Return each ID-mentioning commit that a descendant reverts exactly, and the commit that reapplies it, if any.

    A change consists of the sets of (path, text) pairs that a commit adds and deletes, hashed during the scan.
    Commits whose message starts with ``Revert `` do not count as fixes. Ancestry is only computed for repositories
    that contain both a fix and its inverse.
    """
    ids = VULNERABILITY_IDS.find_in_each(
        F.concat(F.array("msg"), F.coalesce(line_texts("added"), F.array()))
    )
    ids = F.when(F.expr("startswith(msg, 'Revert ') IS NOT TRUE"), ids).alias("ids")
    changes = materialize(
        commits.select(*COMMIT_KEY, _hash_lines("added"), _hash_lines("deleted"), ids)
    )
    changes = changes.filter("added <> deleted")
    revert_keys = (
        _invert_changes(changes.filter("size(ids) > 0"))
        .select(*_CHANGE_KEY)
        .intersect(changes.select(*_CHANGE_KEY))
    )
    candidates = materialize(
        join_skewed(
            changes,
            revert_keys.union(_invert_changes(revert_keys)),
            _CHANGE_KEY,
            "left_semi",
        ).distinct()
    )

    graph = CommitGraph.of(
        join_skewed(commits, candidates.select("repo_id").distinct(), ["repo_id"]),
        block_nodes,
    )
    labels = ChainLabels.of(graph)
    candidate_nodes = materialize(graph.locate(candidates))
    fixes = candidate_nodes.filter("size(ids) > 0")
    reverts = materialize(
        labels.first_descendants(fixes, _invert_changes(candidate_nodes), _CHANGE_KEY)
    )
    restores = labels.first_descendants(
        reverts.selectExpr(*_CHANGE_KEY, "found AS node").distinct(),
        candidate_nodes,
        _CHANGE_KEY,
    )
    result = fixes.join(reverts, [*_CHANGE_KEY, "node"]).withColumnRenamed(
        "found", "revert"
    )
    result = join_skewed(
        result,
        restores.toDF(*_CHANGE_KEY, "revert", "restored"),
        [*_CHANGE_KEY, "revert"],
        "left",
    )
    for role in ("revert", "restored"):
        commit_lookup = graph.nodes.selectExpr(
            f"node AS {role}", f"hash AS {role}_hash", f"committer_date AS {role}_date"
        )
        result = join_skewed(result, commit_lookup, [role], "left")
    return result.selectExpr(
        "repo_id",
        "hash AS fix_hash",
        "ids",
        "revert_hash",
        "revert_date AS reverted_at",
        "restored_hash",
    )
