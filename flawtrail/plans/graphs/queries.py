"""Queries on commit ancestry, file renames and clusters."""

from pyspark.sql import DataFrame, SparkSession

from flawtrail.graph import (
    ancestry,
    blame,
    centrality,
    clusters,
    origins,
    renames,
    reverts,
)
from flawtrail.graph.ancestry import CommitGraph
from flawtrail.graph.chains import ChainLabels
from flawtrail.jobs.mention_index import read_findings
from flawtrail.operators.mining import findings
from flawtrail.sources.schemas import CODE_COMMITS
from flawtrail.sources.tables import read_optional_table, read_table, read_tables
from flawtrail.storage import empty_table


def _read_code_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    code_commits = read_optional_table(spark, data_dir, "code_commits")
    return empty_table(spark, CODE_COMMITS) if code_commits is None else code_commits


def _read_all_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commits").unionByName(
        _read_code_commits(spark, data_dir).drop("tags")
    )


def _read_all_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_findings(spark, data_dir).unionByName(
        findings(_read_code_commits(spark, data_dir))
    )


def revision_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commits reachable from HEAD but not from the last-run marker."""
    commits, git_refs = read_tables(spark, data_dir, "commits", "git_refs")
    return ancestry.revision_range(CommitGraph.of(commits), git_refs)


def commit_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commit's generation number (its depth in the commit graph)."""
    return ancestry.compute_generations(
        CommitGraph.of(read_table(spark, data_dir, "commits"))
    )


def commit_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the git refs to find the branches that contain each commit and whether it is reachable from HEAD."""
    commits, git_refs = read_tables(spark, data_dir, "commits", "git_refs")
    return ancestry.commit_branches(CommitGraph.of(commits), git_refs)


def mainline_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when, and through which merge, each commit that mentions an ID landed on the mainline."""
    commits, git_refs = read_tables(spark, data_dir, "commits", "git_refs")
    return ancestry.mainline_landing(
        CommitGraph.of(commits), read_findings(spark, data_dir), git_refs
    )


def first_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first release that contains a mention of each ID, per repository."""
    commits, git_refs = read_tables(spark, data_dir, "commits", "git_refs")
    return ancestry.first_release(
        CommitGraph.of(commits), read_findings(spark, data_dir), git_refs
    )


def branch_reference_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch with HEAD and return the IDs that are missing from or unique to the branch."""
    commits, git_refs = read_tables(spark, data_dir, "commits", "git_refs")
    return ancestry.branch_reference_gaps(
        CommitGraph.of(commits), read_findings(spark, data_dir), git_refs
    )


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each file with an added ID back through its renames to its creation."""
    return renames.file_lineage(
        read_findings(spark, data_dir), read_table(spark, data_dir, "commits")
    )


def flaw_origin_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blame the lines deleted by each fix to determine when the flaw was introduced."""
    commits = _read_all_commits(spark, data_dir)
    return blame.blame_deleted_lines(
        CommitGraph.of(commits), _read_all_findings(spark, data_dir), commits
    )


def flaw_origin_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each flaw's likely origin, ignoring reformatting and line moves and weighting code above comments."""
    commits = _read_all_commits(spark, data_dir)
    return origins.find_flaw_origins(
        CommitGraph.of(commits), _read_all_findings(spark, data_dir), commits
    )


def reverted_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixes reverted by a later commit and flag those that were reapplied."""
    return reverts.find_reverted_fixes(_read_all_commits(spark, data_dir))


def alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IDs that refer to the same vulnerability."""
    return clusters.alias_clusters(
        read_findings(spark, data_dir), read_table(spark, data_dir, "module_catalogs")
    )


def developer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the names and emails that belong to the same developer."""
    return clusters.resolve_developer_identities(read_table(spark, data_dir, "commits"))


def fork_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories by shared history and list the IDs each is missing relative to its fork family."""
    return clusters.fork_families(
        read_findings(spark, data_dir), read_table(spark, data_dir, "commits")
    )


def family_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repositories that do and do not mention each ID, per fork family."""
    return clusters.family_references(
        read_findings(spark, data_dir), read_table(spark, data_dir, "commits")
    )


def reference_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ID's centrality in the graph of repositories and IDs."""
    return centrality.reference_rank(read_findings(spark, data_dir))
