"""Sketches and samples for approximate queries that do not need a full scan each time."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flawtrail.functions.dates import utc_date
from flawtrail.functions.ids import reference_type
from flawtrail.operators.mining import mentions
from flawtrail.operators.skew import join_skewed
from flawtrail.operators.spread import get_first_mention_dates, with_lag

# 2^14 buckets: about 8 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def monthly_sketches(findings_df: DataFrame) -> DataFrame:
    """Compute each month's mention count and mergeable HyperLogLog sketches of its IDs and commit hashes."""
    commit_date = utc_date("committer_date")
    return (
        mentions(findings_df, "committer_date")
        .groupBy(F.year(commit_date).alias("year"), F.month(commit_date).alias("month"))
        .agg(
            F.count("*").alias("mentions"),
            F.hll_sketch_agg("reference", SKETCH_BITS).alias("reference_sketch"),
            F.hll_sketch_agg("hash", SKETCH_BITS).alias("commit_sketch"),
        )
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct IDs and commits by month, by year and overall. For other periods, filter the sketches first."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(f"{entity}_sketch")).alias(
            f"{entity}_estimate"
        )
        for entity in ("reference", "commit")
    )
    return sketches.rollup("year", "month").agg(
        F.sum("mentions").alias("mentions"), *estimates
    )


def estimate_lag_quantiles(findings_df: DataFrame) -> DataFrame:
    """Estimate lag quantiles per reference type, from an ID's earliest mention to its first in each later repository."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "lag_seconds", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        with_lag(get_first_mention_dates(findings_df))
        .filter("first_date > earliest")
        .groupBy(reference_type("reference").alias("reftype"))
        .agg(F.count("*").alias("pickups"), quantiles.alias("lags"))
        .selectExpr(
            "reftype",
            "pickups",
            *(f"lags[{i}] AS p{pct}_seconds" for i, pct in enumerate(percentiles)),
        )
    )


def find_frequent_references(
    findings_df: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the IDs with at least ``min_share`` of all mentions, using one fixed-size frequent-items sketch.

    The count error is at most ``tolerance`` of all mentions, so IDs within that margin below ``min_share`` may be
    included.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("tolerance must lie between 0 and min_share.")
    # A sketch tracking m items has an error below 3.5 / m of the total; this size limits it to half the tolerance.
    max_items_tracked = math.ceil(7 / tolerance)
    cutoff = min_share - tolerance / 2
    top_k = F.expr(
        f"approx_top_k(reference, {math.ceil(1 / (min_share - tolerance))}, {max_items_tracked})"
    )
    return (
        mentions(findings_df)
        .agg(top_k.alias("top"), F.count("*").alias("total_mentions"))
        .selectExpr("inline(top) AS (reference, mention_estimate)", "total_mentions")
        .filter(F.col("mention_estimate") >= F.col("total_mentions") * cutoff)
    )


def review_sample(findings_df: DataFrame, size: int = 20) -> DataFrame:
    """Return a deterministic sample of (commit, ID) pairs, stratified by reference type, with sampling weights.

    Pairs are sampled in SHA-256 order, so new data displaces few of those already reviewed. Spark keeps only each
    task's first ``size`` rows before the window's shuffle.
    """
    pairs = findings_df.select("hash", "reference").distinct()
    pairs = pairs.withColumn("reftype", reference_type("reference"))
    draw_no = F.row_number().over(Window.partitionBy("reftype").orderBy("lot"))
    sample = (
        pairs.withColumn("lot", F.sha2(F.concat_ws("|", "hash", "reference"), 256))
        .select("reftype", draw_no.alias("draw_no"), "hash", "reference")
        .filter(F.col("draw_no") <= size)
    )
    stratum_sizes = pairs.groupBy("reftype").agg(F.count("*").alias("population"))
    weight = F.col("population") / F.least("population", F.lit(size))
    return join_skewed(sample, stratum_sizes, ["reftype"]).withColumn("weight", weight)
