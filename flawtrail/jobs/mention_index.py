"""A persisted index of findings, so that diffs are scanned once and downstream analyses read only narrow rows."""

from pyspark.sql import DataFrame, SparkSession

from flawtrail import storage
from flawtrail.jobs.ledgers import Ledger
from flawtrail.operators.ledger import Batch
from flawtrail.operators.mining import COMMIT_KEY, findings
from flawtrail.sinks.output_folder import OutputFolder
from flawtrail.sources.schemas import FINDINGS
from flawtrail.sources.tables import read_table, resolve_table_paths


def _get_index_folder(spark: SparkSession, data_dir: str) -> OutputFolder:
    return OutputFolder(spark, f"{data_dir}/mention_index")


def _get_freshness_marker(spark: SparkSession, data_dir: str) -> str:
    """Return the name of the marker indicating that the index is up to date with the current commit files."""
    return f"_MATCHES_{storage.compute_listing_checksum(spark, resolve_table_paths(spark, data_dir, 'commits'))}"


def update_index(spark: SparkSession, data_dir: str) -> None:
    """Append the findings of commits that are not yet in the data folder's index."""
    folder = _get_index_folder(spark, data_dir)
    freshness_marker = _get_freshness_marker(spark, data_dir)
    batch = Batch.unprocessed(
        read_table(spark, data_dir, "commits"), Ledger.UPDATE.read(folder)
    )
    with folder.new_run() as run:
        if batch.size:
            run.append_table(
                "findings",
                batch.keep_own(findings(batch.commits_to_search()).distinct()),
            )
            Ledger.UPDATE.record(run, batch)
        if batch.status.filter("status = 'gone'").isEmpty():
            storage.create_marker(spark, run.path(freshness_marker))


def read_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings in a data folder's commits, using its index where available.

    Results are never stale. If the commit files have changed since the index was built, unindexed commits are
    scanned on read, and commits that are no longer in the table are filtered out.
    """
    folder = _get_index_folder(spark, data_dir)
    commits = read_table(spark, data_dir, "commits")
    last_run = folder.last_run()
    if last_run is None:
        return findings(commits)
    indexed_findings = folder.read_table("findings", FINDINGS)
    if storage.exists(spark, last_run.path(_get_freshness_marker(spark, data_dir))):
        return indexed_findings
    batch = Batch.unprocessed(commits, Ledger.UPDATE.read(folder))
    removed_commits = batch.status.filter("status = 'gone'")
    if not removed_commits.isEmpty():
        indexed_findings = indexed_findings.join(
            removed_commits, COMMIT_KEY, "left_anti"
        )
    return indexed_findings.unionByName(
        batch.keep_own(findings(batch.commits_to_search()))
    )
