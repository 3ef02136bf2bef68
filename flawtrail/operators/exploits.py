"""Track which IDs have exploit modules over time and correlate them with the commits that mention them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.functions.dates import epoch_day
from flawtrail.functions.ids import is_cve
from flawtrail.operators.catalogs import CATALOG_HEADER, listed_ids, module_records
from flawtrail.operators.mining import COMMIT_KEY, filter_file_findings
from flawtrail.operators.skew import first_per_key, join_skewed, with_running_aggregate
from flawtrail.storage import materialize

MODULE_KEY = ["repo_id", "module_key"]
LISTING_KEY = [*MODULE_KEY, "reference"]
# Sort key for a source's catalogs; the maximum is its current catalog.
CATALOG_ORDER = "struct(fetched_at, catalog_id)"


def listings(catalogs: DataFrame, *fields: str) -> DataFrame:
    """Return one row per readable catalog, module and listed ID, with the module's ``fields``."""
    return _listings_with_placeholders(catalogs, *fields).filter(
        "reference IS NOT NULL"
    )


def _listings_with_placeholders(catalogs: DataFrame, *fields: str) -> DataFrame:
    """Return ``listings`` plus null-reference placeholder rows, so that catalogs listing no IDs are not dropped."""
    reference = F.explode_outer(listed_ids()).alias("reference")
    return module_records(catalogs, keep_empty=True).select(
        *CATALOG_HEADER, "module_key", *fields, reference
    )


def get_current_catalogs(df: DataFrame) -> DataFrame:
    """Return the (``repo_id``, ``catalog_id``) of each source's latest catalog in ``df``."""
    return df.groupBy("repo_id").agg(
        F.expr(f"max({CATALOG_ORDER}).catalog_id AS catalog_id")
    )


def filter_to_current_catalogs(df: DataFrame) -> DataFrame:
    """Keep the rows of each source's latest catalog in ``df``, which is read twice and should be materialized."""
    return join_skewed(
        df, get_current_catalogs(df), ["repo_id", "catalog_id"], "left_semi"
    )


def get_current_listings(catalogs: DataFrame, *fields: str) -> DataFrame:
    """Return the ``listings`` of each source's latest readable catalog."""
    all_listings = materialize(_listings_with_placeholders(catalogs, *fields))
    return filter_to_current_catalogs(all_listings).filter("reference IS NOT NULL")


def flag_current_listings(catalogs: DataFrame, *fields: str) -> DataFrame:
    """Return all ``listings``, with ``is_current`` set for those in each source's latest readable catalog."""
    all_listings = materialize(_listings_with_placeholders(catalogs, *fields))
    current_catalogs = get_current_catalogs(all_listings).withColumnRenamed(
        "catalog_id", "current_id"
    )
    joined = join_skewed(
        all_listings.filter("reference IS NOT NULL"), current_catalogs, ["repo_id"]
    )
    return joined.withColumn("is_current", F.expr("catalog_id = current_id")).drop(
        "current_id"
    )


def get_current_modules(catalogs: DataFrame, *fields: str) -> DataFrame:
    """Return the modules of each source's latest readable catalog, with their ``fields``."""
    records = module_records(catalogs, keep_empty=True).select(
        *CATALOG_HEADER, "module_key", *fields
    )
    return (
        filter_to_current_catalogs(materialize(records))
        .filter("module_key IS NOT NULL")
        .select(*MODULE_KEY, *fields)
    )


def build_listing_index(catalogs: DataFrame) -> DataFrame:
    """Return every ID that each module has ever listed, with its first and last listing time and ``is_current``."""
    all_listings = materialize(_listings_with_placeholders(catalogs))
    listing_periods = (
        all_listings.filter("reference IS NOT NULL")
        .groupBy(*LISTING_KEY)
        .agg(
            F.min("fetched_at").alias("first_listed_at"),
            F.expr(f"max({CATALOG_ORDER}) AS last"),
        )
    )
    return join_skewed(
        listing_periods, get_current_catalogs(all_listings), ["repo_id"]
    ).selectExpr(
        *LISTING_KEY,
        "first_listed_at",
        "last.fetched_at AS last_listed_at",
        "last.catalog_id = catalog_id AS is_current",
    )


def _diff_catalogs(df: DataFrame, item_key: Sequence[str]) -> DataFrame:
    """Return the items added (``step`` 1) or removed (-1) in each catalog relative to its source's previous one.

    Each item emits +1 for its own catalog and -1 for the next, so unchanged items cancel out.
    """
    successors = with_running_aggregate(
        df.select(*CATALOG_HEADER).distinct(),
        "previous",
        F.max,
        F.expr(CATALOG_ORDER),
        keys=["repo_id"],
        order=["fetched_at", "catalog_id"],
        bucket=epoch_day("fetched_at"),
        include_current=False,
    )
    successors = successors.filter("previous IS NOT NULL").selectExpr(
        "previous.catalog_id", f"{CATALOG_ORDER} AS next"
    )
    deltas = join_skewed(
        df.filter("reference IS NOT NULL"), successors, ["catalog_id"], "left"
    ).selectExpr(
        "repo_id",
        *item_key,
        "stack(2, catalog_id, fetched_at, 1, next.catalog_id, next.fetched_at, -1) AS (catalog_id, fetched_at, vote)",
    )
    return (
        deltas.filter("catalog_id IS NOT NULL")
        .groupBy(*CATALOG_HEADER, *item_key)
        .agg(F.expr("(max(vote) + min(vote)) div 2 AS step"))
        .filter("step <> 0")
    )


def compute_listing_changes(catalogs: DataFrame) -> DataFrame:
    """Return the change feed of IDs ``added`` to or ``removed`` from a module between successive readable catalogs."""
    changes = _diff_catalogs(
        materialize(_listings_with_placeholders(catalogs)), ["module_key", "reference"]
    )
    change_expr = "if(step > 0, 'added', 'removed') AS change"
    return changes.selectExpr(
        "catalog_id", "module_key", "reference", "repo_id", "fetched_at", change_expr
    )


def compute_module_coverage(findings_df: DataFrame, catalogs: DataFrame) -> DataFrame:
    """For each CVE year, count the CVEs mentioned in commits, the subset with a module, and those only in modules."""
    mentioned = findings_df.selectExpr(
        "reference", "true AS mentioned", "false AS covered"
    )
    covered = get_current_listings(catalogs).selectExpr(
        "reference", "false AS mentioned", "true AS covered"
    )
    cve_year = F.regexp_extract("reference", "(?s)^CVE-([0-9]{4})-.", 1).try_cast("int")
    return (
        mentioned.unionByName(covered)
        .groupBy("reference")
        .agg(
            F.bool_or("mentioned").alias("in_commit"),
            F.bool_or("covered").alias("in_module"),
        )
        .groupBy(cve_year.alias("cve_year"))
        .agg(
            F.expr("count_if(in_commit) AS mentioned"),
            F.expr("count_if(in_commit AND in_module) AS with_module"),
            F.expr("count_if(NOT in_commit) AS module_only"),
        )
        .filter("cve_year IS NOT NULL")
        .withColumn("coverage", F.try_divide("with_module", "mentioned"))
    )


def compute_exploit_lag(findings_df: DataFrame, catalogs: DataFrame) -> DataFrame:
    """For each CVE with a module, compute the days from its disclosure and its first commit to its first listing."""
    first_listings = (
        listings(catalogs, "disclosure_date")
        .filter(is_cve("reference"))
        .groupBy("reference")
        .agg(
            F.min("fetched_at").alias("first_listed_at"),
            F.min("disclosure_date").alias("disclosed_at"),
        )
    )
    first_commits = findings_df.groupBy("reference").agg(
        F.min("committer_date").alias("first_commit_at")
    )
    first_listed_day = epoch_day("first_listed_at")
    return first_listings.join(first_commits, "reference", "left").withColumns(
        {
            "days_from_disclosure": first_listed_day - epoch_day("disclosed_at"),
            "days_from_commit": first_listed_day - epoch_day("first_commit_at"),
        }
    )


def find_module_provenance(findings_df: DataFrame, catalogs: DataFrame) -> DataFrame:
    """For each ID that a module currently lists, find the commit and author that first added it to the module's file."""
    join_key = ["repo_id", "fpath", "reference"]
    commit_columns = ["hash", "author_email", "committer_date"]
    first_commits = first_per_key(
        filter_file_findings(findings_df).select(
            *join_key, "commit_seq", *commit_columns
        ),
        join_key,
        ["commit_seq", "hash"],
    )
    current_listings = get_current_listings(catalogs, "path").withColumn(
        "fpath", F.regexp_replace("path", "^/", "")
    )
    return join_skewed(current_listings, first_commits, join_key, "left").select(
        *LISTING_KEY, "fpath", *commit_columns
    )


def exploit_known_at_commit(findings_df: DataFrame, catalogs: DataFrame) -> DataFrame:
    """For each commit and CVE, count the sources that listed a module for the CVE as of the commit time.

    To avoid joining commits to every source of their CVE, listing additions and removals are merged with the commit
    times into one timeline, where a running sum gives the number of active sources.
    """
    timeline_key = ["reference", "committer_date"]
    commit_cves = materialize(
        findings_df.filter(is_cve("reference"))
        .select(*COMMIT_KEY, *timeline_key)
        .distinct()
    )
    catalog_references = materialize(
        _listings_with_placeholders(catalogs).drop("module_key").distinct()
    )
    changes = _diff_catalogs(catalog_references, ["reference"]).filter(
        is_cve("reference")
    )
    timeline = materialize(
        changes.selectExpr("reference", "fetched_at AS committer_date", "step")
        .unionByName(commit_cves.selectExpr(*timeline_key, "0L AS step"))
        .groupBy(*timeline_key)
        .agg(F.sum("step").alias("step"))
    )
    source_counts = with_running_aggregate(
        timeline,
        "sources_with_module",
        F.sum,
        F.col("step"),
        keys=["reference"],
        order=["committer_date"],
        bucket=epoch_day("committer_date"),
    )
    return join_skewed(commit_cves, source_counts.drop("step"), timeline_key)


def exposure_windows(releases: DataFrame, catalogs: DataFrame) -> DataFrame:
    """For each repository and CVE with a module, report whether the CVE's first release preceded its first module.

    ``releases`` are ``first_release`` rows. ``status`` is ``released_first``, ``exploited_first`` or
    ``unreleased``, and ``days_exposed`` counts the UTC days for which there was a module and no release.
    """
    cve_listings = listings(catalogs).filter(is_cve("reference"))
    first_listings = cve_listings.groupBy("reference").agg(
        F.min("fetched_at").alias("first_listed_at")
    )
    status_expr = (
        "CASE WHEN released_at IS NULL THEN 'unreleased' WHEN released_at <= first_listed_at THEN 'released_first' "
        "ELSE 'exploited_first' END"
    )
    days_exposed = epoch_day("released_at") - epoch_day(
        F.least("released_at", "first_listed_at")
    )
    return join_skewed(releases, first_listings, ["reference"]).select(
        "repo_id",
        "reference",
        "first_listed_at",
        "release_name",
        "released_at",
        F.expr(status_expr).alias("status"),
        days_exposed.alias("days_exposed"),
    )
