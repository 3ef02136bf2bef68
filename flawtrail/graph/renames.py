"""Trace file lineage across renames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.graph.propagation import BLOCK_NODES, MERGE_MAX, propagate
from flawtrail.operators.mining import COMMIT_KEY, filter_file_findings
from flawtrail.operators.skew import join_skewed, number_rows, with_running_aggregate
from flawtrail.storage import materialize

# Number of export positions that one task scans for a single path or line.
SEQ_BUCKET = 4_096

_PATH_KEY = ["repo_id", "fpath"]


def _get_path_creations(commits: DataFrame) -> tuple[DataFrame, int]:
    """Return path creation events numbered in export order, and their count. ``old_path`` is set for renames."""
    files = commits.selectExpr(
        *COMMIT_KEY,
        "commit_seq",
        "committer_date",
        "inline(arrays_zip(modifications.change_type, modifications.old_path, modifications.new_path))",
    )
    creations = files.filter(
        "change_type IN ('ADD', 'RENAME') AND new_path IS NOT NULL"
    ).selectExpr(
        *COMMIT_KEY,
        "commit_seq",
        "committer_date",
        "new_path AS fpath",
        "if(change_type = 'RENAME', old_path, NULL) AS old_path",
    )
    return number_rows(
        creations.distinct(),
        ["repo_id", "commit_seq", "hash", "fpath", "old_path"],
        "node",
    )


def _with_latest_creation(df: DataFrame, creations: DataFrame) -> DataFrame:
    """Add ``arrival``, the latest creation of each row's path at or before its ``commit_seq``, if any (as-of join)."""
    events = creations.selectExpr(*_PATH_KEY, "commit_seq", "node AS _event")
    forward_filled = with_running_aggregate(
        df.unionByName(events, allowMissingColumns=True),
        "arrival",
        F.max,
        F.col("_event"),
        keys=_PATH_KEY,
        order=["commit_seq", F.asc_nulls_last("_event")],
        bucket=F.expr(f"commit_seq div {SEQ_BUCKET}"),
    )
    return forward_filled.filter("_event IS NULL").drop("_event")


def with_file_origin(
    df: DataFrame, commits: DataFrame, block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Add ``original_path``, ``renames``, ``created_hash`` and ``created_at`` to a materialized DataFrame.

    A file is identified by ``repo_id``, ``fpath`` and ``commit_seq``, since a path can be reused. The creating
    commit is null if it predates the export.
    """
    creations, node_count = _get_path_creations(commits)
    renames = creations.filter("old_path IS NOT NULL").selectExpr(
        "repo_id", "old_path AS fpath", "commit_seq - 1 AS commit_seq", "node AS target"
    )
    edges = materialize(
        _with_latest_creation(renames, creations)
        .selectExpr("arrival AS source", "target")
        .dropna()
    )
    # Both channels increase by 1 per rename: the first counts renames, and the second minus the first is the root node.
    roots = edges.selectExpr("source AS node").subtract(edges.select("target"))
    seeds = roots.selectExpr("node", "stack(2, 0, 0L, 1, node) AS (channel, value)")
    chains = (
        propagate(edges, seeds, MERGE_MAX, node_count, step=1, block_nodes=block_nodes)
        .groupBy(F.col("node").alias("arrival"))
        .agg(F.min("value").alias("hops"), F.expr("max(value) - min(value) AS start"))
    )
    with_chain = join_skewed(
        _with_latest_creation(df, creations), chains, ["arrival"], "left"
    )
    origins = creations.selectExpr(
        "node AS start", "struct(hash, committer_date, fpath, old_path) AS first"
    )
    with_origin = join_skewed(
        with_chain.withColumn("start", F.coalesce("start", "arrival")),
        origins,
        ["start"],
        "left",
    )
    return with_origin.selectExpr(
        *df.columns,
        "coalesce(first.old_path, first.fpath, fpath) AS original_path",
        "coalesce(hops, 0) + int(first.old_path IS NOT NULL) AS renames",
        "if(first.old_path IS NULL, first.hash, NULL) AS created_hash",
        "if(first.old_path IS NULL, first.committer_date, NULL) AS created_at",
    )


def file_lineage(
    findings: DataFrame, commits: DataFrame, block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Return the original path, rename count and creating commit of each file to which a commit adds an ID."""
    files_with_ids = materialize(
        filter_file_findings(findings)
        .select(*COMMIT_KEY, "fpath", "commit_seq")
        .distinct()
    )
    return with_file_origin(files_with_ids, commits, block_nodes).drop("commit_seq")
