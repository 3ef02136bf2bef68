"""Queries on first sightings, tags and the scan ledger."""

from pyspark.sql import DataFrame, SparkSession

from flawtrail.jobs import ledgers, scheduled, tagging
from flawtrail.jobs.mention_index import read_findings
from flawtrail.operators import audits, tags
from flawtrail.operators import ledger as ledger_operators
from flawtrail.operators.tags import TagPolicy
from flawtrail.sources.tables import read_tables
from flawtrail.storage import create_scratch_folder


def first_sighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest commit by author date that mentions each ID, per repository."""
    return tags.first_sightings(read_findings(spark, data_dir))


def first_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first commit in export order per repository and ID, which a run from scratch would tag."""
    return tags.get_first_mentions(read_findings(spark, data_dir))


def tag_new_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tagging job: tag the first unprocessed commit that mentions each new ID."""
    return scheduled.tag_from_tables(spark, data_dir, create_scratch_folder(spark))


def _upsert_tags(spark: SparkSession, data_dir: str, policy: TagPolicy) -> DataFrame:
    commits, ledger, git_refs = read_tables(
        spark, data_dir, "commits", "scan_ledger", "git_refs"
    )
    return tagging.upsert_first_sightings(
        commits, create_scratch_folder(spark), policy, ledger=ledger, git_refs=git_refs
    )


def first_sighting_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tags, overwriting any existing tag with the batch's earliest commit."""
    return _upsert_tags(spark, data_dir, TagPolicy.LATEST_BATCH)


def upsert_first_sighting_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tags, updating an existing tag only if the incoming commit is earlier."""
    return _upsert_tags(spark, data_dir, TagPolicy.EARLIEST)


def update_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add previously unprocessed commits to the ledger."""
    commits, ledger = read_tables(spark, data_dir, "commits", "scan_ledger")
    return ledgers.advance_ledger(commits, create_scratch_folder(spark), ledger=ledger)


def seed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the ledger from each repository's last-run marker to avoid reprocessing old commits."""
    commits, git_refs, ledger = read_tables(
        spark, data_dir, "commits", "git_refs", "scan_ledger"
    )
    return ledgers.seed_ledger(
        commits, git_refs, create_scratch_folder(spark), ledger=ledger
    )


def tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ID tag points to the first commit that mentions the ID."""
    return audits.audit_tags(
        read_findings(spark, data_dir),
        *read_tables(spark, data_dir, "commits", "git_refs")
    )


def source_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and age of each source's commit backlog and how many commits earlier runs missed."""
    return ledger_operators.source_backlog(
        *read_tables(spark, data_dir, "repos", "commits", "scan_ledger")
    )
