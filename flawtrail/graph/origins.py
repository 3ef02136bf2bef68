"""Trace the lines that a fix deletes back to the commits that introduced them (SZZ, after Sliwerski et al. 2005).

Files cannot be reconstructed from the diffs, so a line is identified by its text within its file. Its origin is the
latest ancestor of the fix that added this text to this file, following renames.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flawtrail.functions.dates import epoch_day
from flawtrail.functions.ids import VULNERABILITY_IDS
from flawtrail.functions.paths import is_index_file
from flawtrail.graph.ancestry import CommitGraph
from flawtrail.graph.chains import ChainLabels
from flawtrail.graph.renames import with_file_origin
from flawtrail.operators.diffs import explode_diff_lines
from flawtrail.operators.mining import COMMIT_KEY
from flawtrail.operators.skew import join_skewed
from flawtrail.storage import materialize

_COMMENT_PATTERN = r"\A\s*(?://|/\*|\*\s|#\s|--\s)"
_LINE_KEY = ["repo_id", "original_path", "line"]


def _get_line_events(commits: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return the lines deleted by fixes and all additions of the same text in that repository, as 64-bit hashes.

    Whitespace is ignored, and punctuation-only lines are excluded to avoid false matches. A line that a commit
    deletes and re-adds in the same file is treated as moved, and counts as neither a deletion nor an addition.
    """
    text = F.col("text")
    is_write = F.col("kind") == "added"
    lines = materialize(
        explode_diff_lines(commits, "commit_seq")
        .withColumn("fpath", F.coalesce("new_path", "old_path"))
        .filter(
            F.isnotnull("fpath") & ~is_index_file("fpath") & text.rlike(r"[\p{L}\p{N}]")
        )
        .select(
            *COMMIT_KEY,
            "commit_seq",
            "fpath",
            F.xxhash64(F.regexp_replace(text, r"\s+", "")).alias("line"),
            is_write.alias("is_write"),
            (
                ~is_write
                & ~text.rlike(_COMMENT_PATTERN)
                & ~VULNERABILITY_IDS.occurs_in(text)
            ).alias("is_code"),
        )
    )
    fix_commits = fixes.selectExpr(*COMMIT_KEY, "true AS is_fix").distinct()
    deleted_lines = (
        join_skewed(lines.filter("NOT is_write"), fix_commits, COMMIT_KEY)
        .select("repo_id", "line")
        .distinct()
    )
    net_changes = (
        join_skewed(lines, deleted_lines, ["repo_id", "line"])
        .groupBy(*COMMIT_KEY, "commit_seq", "fpath", "line")
        .agg(
            F.bool_or("is_write").alias("is_write"),
            F.bool_and("is_write").alias("only_written"),
            F.bool_or("is_code").alias("is_code"),
        )
        .filter("is_write = only_written")
    )
    return (
        join_skewed(net_changes, fix_commits, COMMIT_KEY, "left")
        .filter("is_write OR is_fix")
        .drop("only_written", "is_fix")
    )


def find_flaw_origins(
    graph: CommitGraph,
    findings: DataFrame,
    commits: DataFrame,
    labels: ChainLabels | None = None,
) -> DataFrame:
    """Return one row per ID, commit that mentions it, file and origin commit, with the count of deleted ``lines``.

    ``code_lines`` excludes comments and lines that mention an ID, which makes it the stronger evidence.
    ``is_earliest`` marks the origin that dates the flaw: the fix's oldest one with code lines, or else its oldest.
    Lines that no exported ancestor added are counted in a row with a null origin. Index files are excluded.
    """
    fixes = materialize(
        findings.filter(~is_index_file("fpath"))
        .select(*COMMIT_KEY, "reference")
        .distinct()
    )
    events = with_file_origin(
        materialize(_get_line_events(commits, fixes)), commits, graph.block_nodes
    )
    events = materialize(
        join_skewed(events.drop("commit_seq"), graph.nodes, COMMIT_KEY)
    )
    deletions = events.filter("NOT is_write").withColumnRenamed(
        "committer_date", "fixed_at"
    )
    line_origins = (labels or ChainLabels.of(graph)).last_ancestors(
        deletions, events.filter("is_write"), _LINE_KEY
    )
    blame_counts = (
        deletions.join(
            line_origins.withColumnRenamed("found", "origin"),
            [*_LINE_KEY, "node"],
            "left",
        )
        .groupBy(*COMMIT_KEY, "fixed_at", "fpath", "origin")
        .agg(F.count("*").alias("lines"), F.count_if("is_code").alias("code_lines"))
    )
    origins = graph.nodes.selectExpr(
        "node AS origin", "hash AS origin_hash", "committer_date AS introduced_at"
    )
    origin_window = Window.partitionBy(*COMMIT_KEY).orderBy(
        F.isnull("origin"), F.col("code_lines") == 0, "introduced_at", "origin", "fpath"
    )
    return (
        join_skewed(blame_counts, origins, ["origin"], "left")
        .withColumn(
            "is_earliest",
            F.isnotnull("origin") & (F.row_number().over(origin_window) == 1),
        )
        .join(fixes, COMMIT_KEY)
        .select(
            "repo_id",
            "reference",
            F.col("hash").alias("fix_hash"),
            "fixed_at",
            "fpath",
            "origin_hash",
            "introduced_at",
            "lines",
            "code_lines",
            (epoch_day("fixed_at") - epoch_day("introduced_at")).alias("days_latent"),
            "is_earliest",
        )
    )
