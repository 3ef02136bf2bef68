"""Summarize recent CVE activity in commits and exploit modules across all sources."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawtrail.functions.dates import epoch_day
from flawtrail.functions.ids import is_cve
from flawtrail.operators.exploits import flag_current_listings
from flawtrail.storage import materialize


def cve_digest(
    findings: DataFrame, catalogs: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Return one row per CVE mentioned in a recent commit or listed by a recently changed current module.

    The lookback window starts at UTC midnight ``days`` before ``as_of`` and has no upper bound; if ``days`` is 0 or
    less, any non-null timestamp is recent. ``new_repos`` counts the repositories whose first mention is recent.
    ``status`` is ``new_id`` if no commit or catalog before the window mentions the CVE, ``new_exploit`` if a current
    module lists it and no catalog before the window did, and ``known`` otherwise.
    """

    def is_recent(time_col: str) -> Column:
        return (
            epoch_day(time_col) >= F.unix_date(F.lit(as_of)) - days
            if days > 0
            else F.isnotnull(time_col)
        )

    mentions = materialize(
        findings.filter(is_cve("reference")).select(
            "reference", "repo_id", "hash", "committer_date"
        )
    )
    commit_stats = (
        mentions.filter(is_recent("committer_date"))
        .groupBy("reference")
        .agg(
            F.count_distinct("hash").alias("recent_commits"),
            F.max("committer_date").alias("last_commit"),
        )
    )
    repo_stats = (
        mentions.groupBy("reference", "repo_id")
        .agg(F.min("committer_date").alias("first"))
        .groupBy("reference")
        .agg(
            F.count_if(is_recent("first")).alias("new_repos"),
            F.bool_or(~is_recent("first")).alias("was_mentioned"),
        )
    )
    is_active = F.col("is_current") & is_recent("mod_time")
    module_stats = (
        flag_current_listings(catalogs, "mod_time")
        .filter(is_cve("reference"))
        .groupBy("reference")
        .agg(
            F.count_distinct(
                F.when(is_active, F.struct("repo_id", "module_key"))
            ).alias("recent_modules"),
            F.max(F.when(is_active, F.col("mod_time"))).alias("last_change"),
            F.bool_or("is_current").alias("is_offered"),
            F.bool_or(~is_recent("fetched_at")).alias("was_listed"),
        )
    )
    status = (
        "CASE WHEN NOT (was_mentioned OR was_listed) THEN 'new_id' "
        "WHEN is_offered AND NOT was_listed THEN 'new_exploit' ELSE 'known' END AS status"
    )
    last_activity = "greatest(last_commit, last_change) AS last_activity"
    return (
        commit_stats.join(module_stats, "reference", "full")
        .join(repo_stats, "reference", "left")
        .fillna(0)
        .fillna(False)
        .filter("recent_commits + recent_modules > 0")
        .selectExpr(
            "reference",
            status,
            "recent_commits",
            "recent_modules",
            "new_repos",
            last_activity,
        )
    )
