"""Queries on mining runs, stored history and history rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawtrail.functions.dates import utc_date
from flawtrail.jobs import history_arrays, publishing, scheduled, sightings
from flawtrail.jobs.mention_index import read_findings
from flawtrail.operators import audits, history, index, rollup
from flawtrail.sources.tables import read_table, read_tables
from flawtrail.storage import create_scratch_folder


def backfill_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial backfill: mine and publish the full history of every source."""
    return sightings.backfill(
        *read_tables(spark, data_dir, "repos", "commits"), create_scratch_folder(spark)
    )


def update_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental update: mine unprocessed commits and merge the results into the stored history."""
    return scheduled.update_from_tables(spark, data_dir, create_scratch_folder(spark))


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental update per commit export year and return the run journal."""
    table_names = "repos", "commits", "stored_sightings", "scan_ledger", "git_refs"
    (repos, commits, stored, ledger, git_refs), scratch_dir = read_tables(
        spark, data_dir, *table_names
    ), create_scratch_folder(spark)
    scheduled.write_deliveries(
        commits, f"{scratch_dir}/deliveries", F.year(utc_date("exported_at"))
    )
    return scheduled.run_deliveries(
        repos,
        f"{scratch_dir}/deliveries",
        f"{scratch_dir}/state",
        stored=stored,
        ledger=ledger,
        git_refs=git_refs,
    )


def remine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade the history: re-mine processed commits and renormalize sightings whose commits no longer exist."""
    repos, commits, stored, ledger = read_tables(
        spark, data_dir, "repos", "commits", "stored_sightings", "scan_ledger"
    )
    return sightings.remine(
        repos, commits, create_scratch_folder(spark), stored=stored, ledger=ledger
    )


def publish_history_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the updated history as JSON arrays and CSV with plain file names, then read the arrays back."""
    output_dir = create_scratch_folder(spark)
    history_arrays.publish_arrays(
        read_table(spark, data_dir, "repos"),
        update_sightings(spark, data_dir),
        output_dir,
    )
    return history_arrays.read_arrays(spark, output_dir)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the incremental run's skipped, processed, found and stored counts per source."""
    return history.run_metrics(
        *read_tables(
            spark, data_dir, "repos", "commits", "scan_ledger", "stored_sightings"
        )
    )


def load_stored_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records from all history files into one typed table."""
    return history.parse_stored_history(read_table(spark, data_dir, "stored_sightings"))


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each source's history files into one and report on every input file."""
    return sightings.compact(
        *read_tables(spark, data_dir, "repos", "stored_sightings"),
        create_scratch_folder(spark),
    )


def history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored and newly mined sightings, classifying each as confirmed, missing, stale or orphaned."""
    commits, stored = read_tables(spark, data_dir, "commits", "stored_sightings")
    return audits.reconcile_history(read_findings(spark, data_dir), commits, stored)


def outdated_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored references that use an outdated format, along with their normalized forms."""
    return audits.find_unnormalized_references(
        read_table(spark, data_dir, "stored_sightings")
    )


def rollup_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleanup job: export the earliest stored commit for each ID and project."""
    return publishing.export_rollup(
        load_stored_sightings(spark, data_dir), create_scratch_folder(spark)
    )


def rollup_earliest_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest stored commit for each ID across all projects."""
    return rollup.get_earliest_commits(
        rollup.rollup_by_project(load_stored_sightings(spark, data_dir))
    )


def reference_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a combined index of the IDs in commits, stored history, patch logs and module catalogs."""
    other_tables = read_tables(
        spark, data_dir, "stored_sightings", "patch_logs", "module_catalogs"
    )
    references = index.reference_index(read_findings(spark, data_dir), *other_tables)
    return publishing.publish_table(
        references, create_scratch_folder(spark), "reference_index"
    )
