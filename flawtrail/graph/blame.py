"""Find the commit that introduced each line deleted by a fix, matching on exact text and following renames.

A search walks back through a fix's ancestors and stops at the first one that adds the line or creates the file. At a
rename, it continues with the old path. Ancestors are never enumerated: each iteration queries the chain labels for both
the latest write and the latest creation or rename, so one iteration is needed per rename followed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.functions.text import evaluate_once
from flawtrail.graph.ancestry import CommitGraph
from flawtrail.graph.chains import ChainLabels
from flawtrail.operators.mining import COMMIT_KEY
from flawtrail.operators.skew import join_skewed, split_by_keys
from flawtrail.storage import materialize, materialize_observed

_FIX_FILE_KEY = ["node", "fpath"]
# Lookup keys for the two event types: a line added to a path, and the creation or rename of that path.
_WRITE = "xxhash64(repo_id, path, line)"
_START = "xxhash64(repo_id, path)"


def blame_deleted_lines(
    graph: CommitGraph,
    found: DataFrame,
    commits: DataFrame,
    labels: ChainLabels | None = None,
) -> DataFrame:
    """Count the lines deleted by fixes, grouped by ID, fix, old path and the commit that introduced them.

    A fix is a commit that mentions an ID and whose message does not start with ``Revert ``. Blank lines are excluded,
    and lines that no ancestor added are counted under a null origin. Lines and paths are joined on 64-bit hashes.
    """
    references = found.groupBy(*COMMIT_KEY).agg(
        F.collect_set("reference").alias("references")
    )
    mentions = materialize(references.join(graph.nodes.drop("commit_seq"), COMMIT_KEY))
    non_reverts = commits.filter("startswith(msg, 'Revert ') IS NOT TRUE")
    deleted_lines = materialize(_get_deleted_lines(non_reverts, mentions))
    writes = materialize(_get_write_events(graph, commits, deleted_lines))
    line_origins = _find_origin_nodes(
        labels or ChainLabels.of(graph), deleted_lines, writes, graph.size
    )
    line_counts = materialize(
        deleted_lines.join(line_origins, [*_FIX_FILE_KEY, "line"], "left")
        .groupBy(*_FIX_FILE_KEY, "origin")
        .agg(F.sum("times").alias("line_count"))
    )
    origin_details = graph.nodes.selectExpr(
        "node AS origin", "hash AS origin_hash", "committer_date AS introduced_at"
    )
    return (
        join_skewed(
            line_counts,
            split_by_keys(origin_details, line_counts.select("origin"))[0],
            ["origin"],
            "left",
        )
        .join(
            mentions.withColumnsRenamed(
                {"hash": "fix_hash", "committer_date": "fixed_at"}
            ),
            "node",
        )
        .withColumn("reference", F.explode("references"))
        .select(
            "repo_id",
            "reference",
            "fix_hash",
            "fpath",
            "origin_hash",
            "line_count",
            "fixed_at",
            "introduced_at",
        )
    )


def _get_deleted_lines(commits: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count how many ``times`` each ``node`` in ``mentions`` deletes each ``line`` from an ``fpath``.

    Lines stay nested during the join and are exploded only after the commit key is resolved to a node ID.
    """
    line_hashes = r"transform(own.deleted.text, text -> if(text RLIKE r'\S', xxhash64(text), NULL))"
    changes = "arrays_zip(modifications.old_path, modifications.deleted)"
    files = F.expr(
        f"transform({changes}, (own, file_no) -> struct(file_no, own.old_path, {line_hashes} AS lines))"
    )
    files_with_deletions = F.filter(files, lambda file: F.size(file["lines"]) > 0)
    deletions = commits.select(
        *COMMIT_KEY, evaluate_once(files_with_deletions).alias("files")
    ).filter("size(files) > 0")
    return (
        deletions.join(mentions.select(*COMMIT_KEY, "node"), COMMIT_KEY)
        .selectExpr(*COMMIT_KEY, "node", "inline(files) AS (file_no, fpath, lines)")
        .selectExpr("* EXCEPT (lines)", "posexplode(lines) AS (line_no, line)")
        .filter("line IS NOT NULL")
        .distinct()
        .groupBy(*COMMIT_KEY, *_FIX_FILE_KEY, "line")
        .agg(F.count("*").alias("times"))
        .drop("hash")
    )


def _get_write_events(
    graph: CommitGraph, commits: DataFrame, deleted_lines: DataFrame
) -> DataFrame:
    """Return the events where a ``node`` adds one of ``deleted_lines`` to a path, or creates or renames a path.

    Creations and renames have a null ``line``. If a commit changes a path more than once, the first change is used.
    Lines are prefiltered against a bitmap of the deleted lines before the shuffle; false positives are never queried.
    """
    # Deduplicating changes by path takes quadratic time, so only do it for commits with duplicate paths.
    has_duplicate_paths = (
        "size(array_distinct(array_compact(paths))) < size(array_compact(paths))"
    )
    first_changes = (
        "filter(modifications, (own, i) -> array_position(paths, own.new_path) > i)"
    )
    added_hashes = "coalesce(transform(array_compact(added.text), text -> xxhash64(text)), array())"
    start_marker = "if(change_type IN ('ADD', 'RENAME'), array(bigint(NULL)), array())"
    events = (
        commits.selectExpr(
            *COMMIT_KEY, "modifications.new_path AS paths", "modifications"
        )
        .selectExpr(
            *COMMIT_KEY,
            f"inline_outer(if({has_duplicate_paths}, {first_changes}, modifications))",
        )
        .filter("new_path IS NOT NULL")
        .selectExpr(
            *COMMIT_KEY,
            "new_path AS path",
            "if(change_type = 'RENAME', old_path, NULL) AS renamed_from",
            f"explode(concat({added_hashes}, {start_marker})) AS line",
        )
    )
    relevant_events = _filter_relevant_events(events, deleted_lines)
    return (
        graph.locate(relevant_events.withColumn("target", F.expr(_WRITE)).drop("path"))
        .drop("hash")
        .distinct()
    )


def _filter_relevant_events(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Return a superset of the events that add one of ``lines``, or create or rename a path in its repository."""
    return split_by_keys(
        events, lines.selectExpr("repo_id", "explode(array(line, NULL)) AS line")
    )[0]


def _find_origin_nodes(
    labels: ChainLabels, deleted_lines: DataFrame, writes: DataFrame, node_count: int
) -> DataFrame:
    """Find the ``origin`` node of each deleted line that has one.

    The first iteration shuffles only the writes and labels it queries. Each iteration then prunes them to what the
    pending searches may still need, until they would fit in one task and pruning costs more than it saves.
    """
    first_writes = (
        writes.filter("line IS NOT NULL")
        .groupBy("repo_id", "line")
        .agg(F.min("node").alias("earliest"))
    )
    searches = join_skewed(
        deleted_lines.filter("fpath IS NOT NULL").drop("times"),
        first_writes,
        ["repo_id", "line"],
    )
    searches = searches.withColumns(
        {"path": F.col("fpath"), "bound": F.col("node")}
    ).filter("earliest < bound")
    searches = materialize(searches)
    results = []
    query_keys = ["target", "node", "bound"]
    has_origin = "origin >= coalesce(start, 0)"
    can_follow_rename = "renamed_from IS NOT NULL AND earliest < start"
    should_prune = True
    while True:
        queries = searches.selectExpr(
            f"explode(array({_WRITE}, {_START})) AS target", "node", "bound", "earliest"
        )
        if results:
            # Commits before a line's earliest write cannot affect its origin.
            queries = queries.groupBy(*query_keys).agg(
                F.min("earliest").alias("lowest")
            )
            candidates = writes
            last_ancestors = labels.last_ancestors_before(
                queries, candidates, ["target"], node_count
            )
        else:
            candidates = materialize(split_by_keys(writes, queries.select("target"))[0])
            pruned_labels = labels.only(
                queries.select("node").union(candidates.select("node"))
            )
            last_ancestors = pruned_labels.last_ancestors(
                queries.select(*query_keys).distinct(), candidates, ["target"]
            )
            last_ancestors = last_ancestors.withColumn("bound", F.col("node"))
        last_ancestors = materialize(last_ancestors)
        state = searches
        for output_col, target_expr in (("origin", _WRITE), ("start", _START)):
            state = state.withColumn("target", F.expr(target_expr))
            state = state.join(
                last_ancestors.withColumnRenamed("found", output_col),
                query_keys,
                "left",
            )
        renames = (
            candidates.filter("line IS NULL")
            .selectExpr("node AS start", "target", "renamed_from")
            .dropna()
        )
        state = join_skewed(state, renames, ["start", "target"], "left").drop("target")
        state = state.withColumn(
            "goes_on", F.expr(f"({has_origin}) IS NOT TRUE AND {can_follow_rename}")
        )
        state, (pending_count,) = materialize_observed(state, "count_if(goes_on)")
        results.append(
            state.filter(has_origin).select(*_FIX_FILE_KEY, "line", "origin")
        )
        if not pending_count:
            return reduce(DataFrame.union, results)
        pending = state.filter("goes_on").withColumns(
            {"path": F.col("renamed_from"), "bound": F.col("start")}
        )
        searches = pending.select(searches.columns)
        if should_prune:
            writes, (write_count,) = materialize_observed(
                _filter_relevant_events(writes, searches), "count(*)"
            )
            labels = labels.only(searches.select("node").union(writes.select("node")))
            should_prune = write_count + pending_count > labels.block_nodes
