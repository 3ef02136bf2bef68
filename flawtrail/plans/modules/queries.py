"""Queries on exploit-module catalogs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flawtrail.graph.ancestry import CommitGraph, first_release
from flawtrail.jobs import modules
from flawtrail.jobs.mention_index import read_findings
from flawtrail.jobs.publishing import publish_table
from flawtrail.operators import catalogs, exploits, survival, weaknesses
from flawtrail.sources.tables import read_table, read_tables
from flawtrail.storage import create_scratch_folder


def module_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each readable catalog into one typed row per module."""
    return catalogs.module_records(read_table(spark, data_dir, "module_catalogs"))


def get_module_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unreadable catalogs and records with missing fields or invalid dates."""
    rejects = catalogs.catalog_problems(read_table(spark, data_dir, "module_catalogs"))
    return publish_table(rejects, create_scratch_folder(spark), "catalog_problems")


def export_module_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metadata job: export one row per module and reference, in raw and normalized form."""
    return modules.export_module_mentions(
        read_table(spark, data_dir, "module_catalogs"), create_scratch_folder(spark)
    )


def build_recent_cve_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the CVEs of modules changed in the week before each fetch."""
    return modules.report_recent_cves(
        read_table(spark, data_dir, "module_catalogs"), create_scratch_folder(spark)
    )


def cve_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a digest of CVEs with commit or module activity in the last week of 2025, flagging new ones."""
    findings = read_findings(spark, data_dir)
    snapshots = read_table(spark, data_dir, "module_catalogs")
    return modules.publish_cve_digest(
        findings,
        snapshots,
        create_scratch_folder(spark),
        days=7,
        as_of=date(2025, 12, 31),
    )


def module_reference_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each module's IDs, recording when each was first listed and whether it is still listed."""
    return exploits.build_listing_index(read_table(spark, data_dir, "module_catalogs"))


def module_reference_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs added to or removed from each module between consecutive catalog snapshots."""
    return exploits.compute_listing_changes(
        read_table(spark, data_dir, "module_catalogs")
    )


def module_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of mentioned CVEs that have an exploit module, by CVE year."""
    return exploits.compute_module_coverage(
        read_findings(spark, data_dir), read_table(spark, data_dir, "module_catalogs")
    )


def exploit_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in days from each CVE's disclosure and first commit to its first exploit module."""
    return exploits.compute_exploit_lag(
        read_findings(spark, data_dir), read_table(spark, data_dir, "module_catalogs")
    )


def exploit_availability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of CVEs that have an exploit module, by days since first mention."""
    snapshots = read_table(spark, data_dir, "module_catalogs")
    return survival.compute_availability_curve(
        survival.compute_days_to_exploit(read_findings(spark, data_dir), snapshots)
    )


def get_module_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the commit that first added each listed ID to its module's file."""
    return exploits.find_module_provenance(
        read_findings(spark, data_dir), read_table(spark, data_dir, "module_catalogs")
    )


def exploit_known_at_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sources with an exploit module for a CVE as of each commit that mentions it."""
    snapshots = read_table(spark, data_dir, "module_catalogs")
    return exploits.exploit_known_at_commit(read_findings(spark, data_dir), snapshots)


def exposure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long a CVE had an exploit module before each repository's first release that mentions the CVE."""
    commits, git_refs, snapshots = read_tables(
        spark, data_dir, "commits", "git_refs", "module_catalogs"
    )
    releases = first_release(
        CommitGraph.of(commits), read_findings(spark, data_dir), git_refs
    )
    return exploits.exposure_windows(releases, snapshots)


def cve_weakness_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each CVE to the weakness classes (CWE) cited for it in commit messages and modules."""
    return weaknesses.map_cves_to_cwes(
        *read_tables(spark, data_dir, "commits", "module_catalogs")
    )
