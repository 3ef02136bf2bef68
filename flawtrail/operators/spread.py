"""Measure how IDs propagate across repositories and which sources report them early."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.functions.dates import SECONDS_PER_DAY, epoch_day, seconds_between
from flawtrail.operators.skew import join_skewed, with_running_aggregate
from flawtrail.storage import materialize


def get_first_mention_dates(findings: DataFrame) -> DataFrame:
    """Return the earliest committer date for each ID and repository as a materialized DataFrame."""
    return materialize(
        findings.groupBy("reference", "repo_id").agg(
            F.min("committer_date").alias("first_date")
        )
    )


def with_lag(dates: DataFrame) -> DataFrame:
    """Add each ID's overall ``earliest`` date, ``repo_count`` and ``lag_seconds`` to ``get_first_mention_dates``."""
    totals = dates.groupBy("reference").agg(
        F.min("first_date").alias("earliest"), F.count("*").alias("repo_count")
    )
    lag = seconds_between("earliest", "first_date")
    return join_skewed(dates, totals, ["reference"]).withColumn("lag_seconds", lag)


def reference_spread(findings: DataFrame) -> DataFrame:
    """Rank repositories by their first mention of each ID, with the lag behind the earliest. Ties share a rank."""
    first_mentions = get_first_mention_dates(findings)
    rank_key = ["reference", "first_date"]
    ranks = with_running_aggregate(
        first_mentions.groupBy(*rank_key).count(),
        "so_far",
        F.sum,
        F.col("count"),
        keys=["reference"],
        order=["first_date"],
        bucket=epoch_day("first_date"),
    ).selectExpr(*rank_key, "so_far - count + 1 AS arrival_rank")
    ranked = join_skewed(with_lag(first_mentions), ranks, rank_key)
    return ranked.select(
        "reference",
        "repo_id",
        "first_date",
        "arrival_rank",
        "lag_seconds",
        "repo_count",
    )


def _median_lag_days(lags: DataFrame) -> DataFrame:
    """Compute each repository's exact median lag from cumulative counts, so no task holds all its values."""
    running_counts = with_running_aggregate(
        lags.groupBy("repo_id", "lag_seconds").count(),
        "so_far",
        F.sum,
        F.col("count"),
        keys=["repo_id"],
        order=["lag_seconds"],
        bucket=F.expr(f"lag_seconds div {SECONDS_PER_DAY}"),
    )
    totals = lags.groupBy("repo_id").agg(F.count("*").alias("total"))
    middle = join_skewed(running_counts, totals, ["repo_id"]).filter(
        "total BETWEEN 2 * (so_far - count) AND 2 * so_far"
    )
    return middle.groupBy("repo_id").agg(
        (F.avg("lag_seconds") / SECONDS_PER_DAY).alias("median_lag_days")
    )


def source_scoreboard(repos: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each source's total, exclusive and first-reported ID counts, and its median lag on shared IDs."""
    lags = materialize(
        with_lag(get_first_mention_dates(findings)).selectExpr(
            "repo_id",
            "lag_seconds",
            "repo_count > 1 AS shared",
            "first_date = earliest AS first",
        )
    )
    counts = lags.groupBy("repo_id").agg(
        F.count("*").alias("reference_count"),
        F.expr("count_if(NOT shared) AS only_here"),
        F.expr("count_if(shared AND first) AS first_here"),
    )
    sources = repos.select("repo_id").join(counts, "repo_id", "left").fillna(0)
    return sources.join(_median_lag_days(lags.filter("shared")), "repo_id", "left")
