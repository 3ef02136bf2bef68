"""Derive commits, refs and the commits newly reachable from HEAD from parsed git dump entries.

While pages are missing, a parent may be ordered after its child. It is treated as unknown until those pages arrive.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flawtrail.graph.ancestry import (
    CommitGraph,
    commit_branches,
    assign_commits_to_runs,
)
from flawtrail.operators.mining import COMMIT_KEY, MENTION_KEY
from flawtrail.operators.skew import first_per_key, join_skewed, number_rows_per_group
from flawtrail.operators.tags import REPO_REFERENCE
from flawtrail.sources.git_dumps import DUMP_KEY, ENTRY_KEY, PAGE_KEY
from flawtrail.sources.schemas import DUMP_HEADS, GIT_REFS, PLACED_COMMITS, TAGS
from flawtrail.storage import materialize

REF_KEY = ["repo_id", "ref_type", "ref_name"]
_POSITION = ["dump_no", "page_no", "entry_no"]


def find_dumps_to_reprocess(pages: DataFrame, loaded_dumps: DataFrame) -> DataFrame:
    """Return the dumps with new pages, plus all later ``loaded_dumps`` of the same repository."""
    earliest_dumps = pages.groupBy("repo_id").agg(F.min("dump_no").alias("since"))
    later_dumps = join_skewed(loaded_dumps, earliest_dumps, ["repo_id"]).filter(
        "dump_no > since"
    )
    return pages.select(*DUMP_KEY).union(later_dumps.select(*DUMP_KEY)).distinct()


def count_page_entries(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the ``invalid_entries`` and ``valid_entries`` of each page. Duplicate pages are counted once."""
    entry_validity = entries.select(
        *ENTRY_KEY, F.isnull("rejected_text").alias("is_valid")
    ).distinct()
    count_exprs = F.expr("count_if(NOT is_valid) AS invalid_entries"), F.expr(
        "count_if(is_valid) AS valid_entries"
    )
    return (
        pages.join(entry_validity, PAGE_KEY, "left")
        .groupBy(*PAGE_KEY)
        .agg(*count_exprs)
    )


def extract_refs(valid_entries: DataFrame) -> DataFrame:
    """Extract the HEAD, local branch and tag refs from valid entries, with each entry's position and ``hash``."""
    ref_type_expr = (
        "CASE WHEN ref = 'HEAD' THEN 'head' WHEN startswith(ref, 'refs/heads/') THEN 'branch' "
        "WHEN startswith(ref, 'tag: ') THEN 'tag' END AS ref_type"
    )
    return (
        valid_entries.selectExpr(*ENTRY_KEY, "hash", "explode(refs) AS ref")
        .selectExpr(
            *ENTRY_KEY,
            "hash",
            ref_type_expr,
            "regexp_replace(ref, '^(tag: )?refs/[^/]+/', '') AS ref_name",
        )
        .filter("ref_type IS NOT NULL")
    )


def get_latest_refs(valid_entries: DataFrame) -> DataFrame:
    """Return a ``git_refs`` table with the commit that each ref last pointed to."""
    latest_hash = F.max_by("hash", F.struct(*_POSITION)).alias("hash")
    return (
        extract_refs(valid_entries)
        .groupBy(*REF_KEY)
        .agg(latest_hash)
        .select(*GIT_REFS.names)
    )


def resolve_dump_heads(dumps: DataFrame, valid_entries: DataFrame) -> DataFrame:
    """Add the ``hash`` of each dump's last HEAD entry, or null if the dump has no HEAD ref."""
    heads = extract_refs(valid_entries).filter("ref_type = 'head'").groupBy(*DUMP_KEY)
    return dumps.join(
        heads.agg(F.max_by("hash", F.struct(*_POSITION)).alias("hash")),
        DUMP_KEY,
        "left",
    )


def get_latest_heads(heads: DataFrame) -> DataFrame:
    """Return each repository's latest dump that has a HEAD ref."""
    return first_per_key(
        heads.select(*DUMP_HEADS.names).filter("hash IS NOT NULL"),
        ["repo_id"],
        [-F.col("dump_no")],
    )


def locate_new_commits(valid_entries: DataFrame, known_commits: DataFrame) -> DataFrame:
    """Return the first entry position, sequence number and branch membership of each new commit.

    A commit is new if it is in the stored ``valid_entries`` but not in ``known_commits``. ``commit_seq`` continues
    from each repository's last known commit. ``branches`` and ``in_main_branch`` indicate which refs reach the commit
    within its dump.
    """
    deduped = first_per_key(
        valid_entries.select(*ENTRY_KEY, "hash", "parents"),
        [*DUMP_KEY, "hash"],
        ["page_no", "entry_no"],
    )
    deduped = materialize(deduped)
    known_commits = known_commits.select(*COMMIT_KEY, "commit_seq")
    new_commits = first_per_key(deduped.drop("parents"), COMMIT_KEY, _POSITION).join(
        known_commits, COMMIT_KEY, "left_anti"
    )
    offsets = known_commits.groupBy("repo_id").agg(
        F.expr("max(commit_seq) + 1 AS taken")
    )
    numbered = join_skewed(
        number_rows_per_group(new_commits, ["repo_id"], _POSITION, "place"),
        offsets,
        ["repo_id"],
        "left",
    )
    numbered = materialize(
        numbered.selectExpr(
            *ENTRY_KEY, "hash", "place + coalesce(taken, 0) AS commit_seq"
        )
    )

    # Treat each dump as a separate repository so that ancestry is computed per dump.
    dump_as_repo = {"repo_id": F.struct(*DUMP_KEY)}
    graph_commits = deduped.join(
        known_commits.union(numbered.select(*known_commits.columns)), COMMIT_KEY
    )
    graph_commits = graph_commits.withColumns(
        {**dump_as_repo, "committer_date": F.lit(None).cast("timestamp")}
    )
    branches = commit_branches(
        CommitGraph.of(graph_commits, strict=False),
        extract_refs(valid_entries).withColumns(dump_as_repo),
    )
    return numbered.join(
        branches.selectExpr("repo_id.*", "* EXCEPT (repo_id)"), [*DUMP_KEY, "hash"]
    )


def build_new_commits(
    commit_positions: DataFrame, entries: DataFrame, stored_commits: DataFrame
) -> DataFrame:
    """Build full commit rows for the output of ``locate_new_commits``.

    Commit data comes from new ``entries`` or ``stored_commits``. Diffs are shuffled only once.
    """
    columns = [
        *ENTRY_KEY,
        *(
            name
            for name in PLACED_COMMITS.names
            if name not in commit_positions.columns
        ),
    ]
    return (
        entries.select(columns)
        .union(stored_commits.select(columns))
        .dropDuplicates(ENTRY_KEY)
        .join(commit_positions, ENTRY_KEY)
    )


def get_latest_tags(mined_sightings: DataFrame) -> DataFrame:
    """Return one tag per repository and ID, pointing to the earliest commit of the latest dump it was mined from.

    Each dump overwrites the tag, so earlier dumps do not affect the result.
    """
    tag_targets = first_per_key(
        mined_sightings, REPO_REFERENCE, [-F.col("dump_no"), "author_date", "hash"]
    )
    return tag_targets.select(*REPO_REFERENCE, "hash").toDF(*TAGS.names)


def compute_page_load_stats(
    page_counts: DataFrame, commits: DataFrame, mined_sightings: DataFrame
) -> DataFrame:
    """Compute per-page load statistics from the output of ``count_page_entries``.

    Valid entries are split into ``new_commits`` and ``repeated_entries``. ``sightings`` covers new commits only.
    """
    mention_counts = (
        mined_sightings.select(*MENTION_KEY).distinct().groupBy(*COMMIT_KEY).count()
    )
    commits_by_page = (
        commits.select(*PAGE_KEY, "hash")
        .join(mention_counts, COMMIT_KEY, "left")
        .groupBy(*PAGE_KEY)
    )
    commit_counts = commits_by_page.agg(
        F.count("*").alias("new_commits"), F.sum("count").alias("sightings")
    )
    return (
        page_counts.join(commit_counts, PAGE_KEY, "left")
        .fillna(0)
        .selectExpr(
            *PAGE_KEY,
            "invalid_entries",
            "new_commits",
            "valid_entries - new_commits AS repeated_entries",
            "sightings",
        )
    )


def find_commits_to_mine(
    commits: DataFrame, heads: DataFrame, markers: DataFrame
) -> DataFrame:
    """Return (``repo_id``, ``hash``, ``dump_no``) for commits reachable from a dump's head but not the previous head.

    For a repository's first dump in ``heads``, its marker (if any) serves as the previous head. The window holds only
    one row per dump.
    """
    dump_window = Window.partitionBy("repo_id").orderBy("dump_no")
    runs = heads.join(
        markers.selectExpr("repo_id", "hash AS stored"), "repo_id", "left"
    ).select(
        *DUMP_KEY,
        (F.row_number().over(dump_window) - 1).alias("run_no"),
        F.col("hash").alias("head"),
        F.coalesce(F.lag("hash").over(dump_window), "stored").alias("marker"),
    )
    runs = materialize(runs)
    run_commits = join_skewed(
        assign_commits_to_runs(CommitGraph.of(commits, strict=False), runs),
        runs,
        ["repo_id", "run_no"],
    )
    return run_commits.select(*COMMIT_KEY, "dump_no")
