"""Aggregate mentions by time period, contributor and directory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flawtrail.functions.dates import utc_date, utc_month
from flawtrail.functions.paths import enclosing_directories, is_index_file
from flawtrail.operators.mining import (
    COMMIT_KEY,
    MESSAGE_PATH,
    filter_file_findings,
    mentions,
)
from flawtrail.operators.skew import first_per_key, join_skewed
from flawtrail.storage import materialize


def compute_reference_growth(findings: DataFrame) -> DataFrame:
    """Count the distinct, new and cumulative IDs per export month, including months with no data.

    Both windows operate on monthly rows, so their partitions are bounded by the number of months.
    """
    monthly_references = findings.select(
        "reference", utc_month("exported_at").alias("month")
    ).distinct()
    month_window = Window.orderBy("month")
    monthly_counts = (
        monthly_references.withColumn(
            "first_month", F.min("month").over(Window.partitionBy("reference"))
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("seen"), F.expr("count_if(month = first_month) AS fresh")
        )
        .withColumns(
            {
                "known": F.sum("fresh").over(month_window),
                "next": F.lead("month").over(month_window),
            }
        )
    )
    month_offsets = "explode(sequence(0, coalesce(int(months_between(next, month)), 1) - 1)) AS later"
    return monthly_counts.selectExpr("*", month_offsets).selectExpr(
        "add_months(month, later) AS month",
        "if(later = 0, seen, 0) AS seen",
        "if(later = 0, fresh, 0) AS fresh",
        "known",
    )


def compute_reftype_trend(findings: DataFrame) -> DataFrame:
    """Count mentions, distinct IDs and distinct commits by reference type and month. Null keys mark subtotals."""
    return (
        mentions(findings, "committer_date")
        .withColumn("month", utc_month("committer_date"))
        .cube("reftype", "month")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if(F.col("fpath") == MESSAGE_PATH).alias("message_mentions"),
            F.count_distinct("reference").alias("reference_count"),
            F.count_distinct("hash").alias("commit_count"),
        )
    )


def top_references(findings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` IDs per year by repository count, then commit count, excluding index files.

    Spark applies the limit within each task before the window's shuffle, so no task sorts an entire year.
    """
    rank_window = Window.partitionBy("year").orderBy(
        F.desc("repo_count"), F.desc("commit_count"), "reference"
    )
    return (
        findings.filter(~is_index_file("fpath"))
        .groupBy(F.year(utc_date("committer_date")).alias("year"), "reference")
        .agg(
            F.count_distinct("repo_id").alias("repo_count"),
            F.count_distinct("hash").alias("commit_count"),
        )
        .select(
            "year",
            F.row_number().over(rank_window).alias("place"),
            "reference",
            "repo_count",
            "commit_count",
        )
        .filter(F.col("place") <= top_n)
    )


def mention_spikes(
    findings: DataFrame, min_commits: int = 3, factor: int = 4, weeks: int = 12
) -> DataFrame:
    """Find weeks where an ID's commit count is at least ``factor`` times its average over the preceding ``weeks``.

    Each window partition holds one row per week for an ID, regardless of how many commits mention it.
    """
    trailing_window = (
        Window.partitionBy("reference")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * weeks, -7)
    )
    trailing_count = F.col("earlier")
    commit_count = F.col("commit_count")
    return (
        findings.groupBy(
            "reference", F.trunc(utc_date("committer_date"), "week").alias("week_start")
        )
        .agg(F.count_distinct("hash").alias("commit_count"))
        .withColumn(
            "earlier", F.coalesce(F.sum("commit_count").over(trailing_window), F.lit(0))
        )
        .filter(
            (commit_count >= min_commits)
            & (commit_count * weeks >= trailing_count * factor)
        )
        .select(
            "reference",
            "week_start",
            "commit_count",
            (trailing_count / weeks).alias("baseline"),
        )
    )


def compute_contributor_stats(findings: DataFrame) -> DataFrame:
    """Aggregate mentions by author email, including how many IDs each author mentioned before anyone else."""
    contributor = "nullif(lower(trim(author_email)), '') AS contributor"
    contributions = materialize(
        findings.selectExpr(
            *COMMIT_KEY, "reference", "committer_date", contributor
        ).distinct()
    )
    totals = contributions.groupBy("contributor").agg(
        F.count_distinct("hash").alias("commit_count"),
        F.count_distinct("repo_id").alias("repo_count"),
        F.count_distinct("reference").alias("reference_count"),
        F.min("committer_date").alias("first_date"),
        F.max("committer_date").alias("last_date"),
    )
    first_mentions = first_per_key(
        contributions, ["reference"], ["committer_date", "hash", "repo_id"]
    )
    return join_skewed(
        totals, first_mentions.groupBy("contributor").count(), ["contributor"], "left"
    ).selectExpr(
        "contributor",
        "commit_count",
        "repo_count",
        "reference_count",
        "coalesce(count, 0) AS firsts",
        "first_date",
        "last_date",
    )


def find_directory_hotspots(findings: DataFrame) -> DataFrame:
    """Count the distinct files, IDs and commits with mentions under each directory, recursively; '' is the root."""
    return (
        filter_file_findings(findings)
        .withColumn("directory", F.explode(enclosing_directories(F.col("fpath"))))
        .groupBy("repo_id", "directory")
        .agg(
            F.count_distinct("fpath").alias("file_count"),
            F.count_distinct("reference").alias("reference_count"),
            F.count_distinct("hash").alias("commit_count"),
        )
    )
