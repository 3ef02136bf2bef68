"""Queries on the trends, spread and overlap of mentions."""

from pyspark.sql import DataFrame, SparkSession

from flawtrail.jobs.mention_index import read_findings
from flawtrail.jobs.publishing import summarize_months
from flawtrail.operators import containment, estimates, overlap, spread, trends
from flawtrail.sources.tables import read_table
from flawtrail.storage import create_scratch_folder


def known_reference_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly counts of mentioned, new and cumulative IDs."""
    return trends.compute_reference_growth(read_findings(spark, data_dir))


def compute_reference_type_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions, IDs and commits by reference type and month, with subtotals."""
    return trends.compute_reftype_trend(read_findings(spark, data_dir))


def top_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most widely mentioned IDs per year."""
    return trends.top_references(read_findings(spark, data_dir))


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weeks in which an ID's mention count is far above its historical baseline."""
    return trends.mention_spikes(read_findings(spark, data_dir))


def contributor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-author statistics on commits that mention IDs and on first mentions."""
    return trends.compute_contributor_stats(read_findings(spark, data_dir))


def compute_directory_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mention counts through each repository's directory tree."""
    return trends.find_directory_hotspots(read_findings(spark, data_dir))


def reference_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank repositories by when they first mention each ID and compute their lags."""
    return spread.reference_spread(read_findings(spark, data_dir))


def source_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IDs that each source mentions exclusively or first, and compute its lag on the rest."""
    return spread.source_scoreboard(
        read_table(spark, data_dir, "repos"), read_findings(spark, data_dir)
    )


def co_mention_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of co-occurring IDs with their association strength."""
    return overlap.co_mention_pairs(read_findings(spark, data_dir))


def co_mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct set of co-occurring IDs with its frequency, one row per member."""
    return overlap.co_mention_groups(read_findings(spark, data_dir))


def cve_alias_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each non-CVE ID to the CVE it most likely refers to."""
    return overlap.build_cve_alias_map(read_findings(spark, data_dir))


def similar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of repositories with highly similar ID sets."""
    return overlap.find_similar_sources(read_findings(spark, data_dir))


def mirror_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories with identical ID sets and map each to its group's representative."""
    return overlap.mirror_groups(
        read_findings(spark, data_dir).select("repo_id", "reference").distinct()
    )


def redundant_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that can be dropped without losing any IDs, each with the retained source that covers it."""
    return containment.find_redundant_sources(read_findings(spark, data_dir))


def approx_distinct_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ID and commit counts per period from persisted monthly sketches."""
    return summarize_months(
        read_findings(spark, data_dir), create_scratch_folder(spark)
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag before repositories first mention an ID."""
    return estimates.estimate_lag_quantiles(read_findings(spark, data_dir))


def approx_frequent_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that account for at least 0.5% of all mentions."""
    return estimates.find_frequent_references(read_findings(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 mentions per reference type for manual precision review."""
    return estimates.review_sample(read_findings(spark, data_dir))
