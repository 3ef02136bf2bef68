"""Commit diff analysis: changed lines, modified files, withdrawn IDs and backports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flawtrail.functions.dates import seconds_between
from flawtrail.functions.ids import VULNERABILITY_IDS
from flawtrail.operators.mining import (
    ADDED_LINES,
    COMMIT_KEY,
    flatten_author_and_committer,
    filter_file_findings,
    extract_matches,
)
from flawtrail.operators.skew import first_per_key, join_skewed, deduplicate_by_key
from flawtrail.storage import materialize


def explode_diff_lines(commits: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``commits`` into one row per added or deleted line, without deduplicating commits."""
    commit_columns = [*COMMIT_KEY, *extra_columns]
    file_columns = [*commit_columns, "old_path", "new_path", "change_type"]
    return (
        commits.selectExpr(*commit_columns, "inline(modifications)")
        .selectExpr(
            *file_columns,
            "stack(2, 'added', added, 'deleted', deleted) AS (kind, lines)",
        )
        .selectExpr(*file_columns, "kind", "explode(lines) AS line")
        .filter("line IS NOT NULL")
        .select(*file_columns, "kind", "line.line_no", "line.text")
    )


def changed_lines(commits: DataFrame) -> DataFrame:
    """Deduplicate commits and return one row per added or deleted line."""
    return explode_diff_lines(
        deduplicate_by_key(commits.select(*COMMIT_KEY, "modifications"), COMMIT_KEY)
    )


def summarize_commits(commits: DataFrame) -> DataFrame:
    """Return each row's message, author, committer, dates and parents, with file and added/deleted line counts."""

    def count_lines(kind: str) -> str:
        return f"bigint(coalesce(array_size(flatten(array_compact(modifications.{kind}))), 0)) AS {kind}_lines"

    return flatten_author_and_committer(commits).selectExpr(
        *COMMIT_KEY,
        "msg",
        "author_name",
        "author_email",
        "author_date",
        "committer_name",
        "committer_email",
        "committer_date",
        "parents",
        "bigint(coalesce(array_size(modifications), 0)) AS files",
        count_lines("added"),
        count_lines("deleted"),
    )


def file_first_seen(findings: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the first commit that touched each file and the date of the first commit that added an ID to it.

    "First" is by export order, which is unaffected by clock skew. Renames are not followed.
    """
    commit = F.struct("commit_seq", "hash", "author_date", "committer_date")
    paths = F.explode(F.array_union("modifications.old_path", "modifications.new_path"))
    file_changes = commits.select(
        "repo_id", commit.alias("touch"), paths.alias("fpath")
    )
    file_mentions = filter_file_findings(findings).select(
        "repo_id", commit.alias("gain"), "fpath"
    )
    return (
        file_changes.unionByName(file_mentions, allowMissingColumns=True)
        .filter("fpath IS NOT NULL")
        .groupBy("repo_id", "fpath")
        .agg(F.min("touch").alias("touch"), F.min("gain").alias("gain"))
        .selectExpr(
            "repo_id",
            "fpath",
            "touch.hash",
            "touch.author_date",
            "touch.committer_date",
            "gain.committer_date AS first_mention_date",
        )
    )


def withdrawn_references(commits: DataFrame) -> DataFrame:
    """Classify IDs that a commit deletes from a file as ``moved`` to another file, ``replaced`` or ``removed``.

    Every grouping key includes the commit key, so no group holds more data than one input row.
    """
    changes = (
        extract_matches(explode_diff_lines(commits))
        .groupBy(
            *COMMIT_KEY, F.coalesce("new_path", "old_path").alias("fpath"), "reference"
        )
        .agg(
            F.expr("bool_or(kind = 'added') AS added"),
            F.expr("bool_or(kind = 'deleted') AS deleted"),
        )
        .repartition(*COMMIT_KEY)
    )
    added_in_commit = F.bool_or("added").over(
        Window.partitionBy(*COMMIT_KEY, "reference")
    )
    files = (
        changes.withColumn("moved", added_in_commit)
        .groupBy(*COMMIT_KEY, "fpath")
        .agg(
            F.expr(
                "collect_list(struct(reference, moved)) FILTER (WHERE NOT added) AS withdrawn"
            ),
            F.expr(
                "sort_array(collect_list(reference) FILTER (WHERE NOT deleted)) AS replaced_by"
            ),
        )
    )
    return files.selectExpr("*", "inline(withdrawn)").selectExpr(
        *COMMIT_KEY,
        "fpath",
        "reference",
        "CASE WHEN moved THEN 'moved' WHEN size(replaced_by) > 0 THEN 'replaced' ELSE 'removed' END AS outcome",
        "replaced_by",
    )


def backported_fixes(commits: DataFrame) -> DataFrame:
    """Link each commit that mentions an ID to an earlier commit with the same change and a different hash.

    A change is identified by its author date and set of added (path, text) pairs. The set is hashed with SHA-256 in
    the scan, so no lines are shuffled and duplicates are found by grouping instead of pairwise comparison.
    """
    added_lines = F.expr(
        f"flatten(transform(filter({ADDED_LINES}, file -> file.added IS NOT NULL), "
        "file -> transform(array_compact(file.added), line -> array(file.new_path, line.text))))"
    )
    mentions_id = VULNERABILITY_IDS.occurs_in(F.col("msg")) | F.exists(
        added_lines, lambda pair: VULNERABILITY_IDS.occurs_in(pair[1])
    )
    pairs = F.sort_array(
        F.array_distinct(F.transform(added_lines, lambda pair: F.to_json(pair)))
    )
    has_added_lines = F.expr(
        "exists(modifications.added, lines -> exists(lines, line -> line IS NOT NULL))"
    )
    fixes = materialize(
        commits.filter(has_added_lines & mentions_id)
        .select(
            *COMMIT_KEY,
            "author_date",
            "committer_date",
            F.sha2(F.array_join(pairs, ""), 256).alias("change"),
        )
        .distinct()
    )
    change_key = ["change", "author_date"]
    originals = (
        first_per_key(
            fixes,
            change_key,
            ["committer_date", "hash", "repo_id"],
            copies=F.count("*"),
        )
        .filter("copies > 1")
        .selectExpr(
            *change_key,
            "repo_id AS original_repo_id",
            "hash AS original_hash",
            "committer_date AS original_date",
        )
    )
    delay = seconds_between("original_date", "committer_date").alias("delay_seconds")
    backports = join_skewed(fixes, originals, change_key).filter(
        "hash <> original_hash"
    )
    return backports.select(*COMMIT_KEY, "original_repo_id", "original_hash", delay)
