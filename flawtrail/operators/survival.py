"""Estimate the time until a CVE has an exploit module, using the Kaplan-Meier estimator (1958).

A simple proportion would treat recent CVEs as never exploited. Instead, CVEs without a module are right-censored
at the end of the observation period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flawtrail.functions.dates import epoch_day
from flawtrail.functions.ids import is_cve, filter_cves
from flawtrail.operators.catalogs import listed_ids, module_records
from flawtrail.storage import materialize_observed


def compute_days_to_exploit(findings: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Return each mentioned CVE's first mention date (``started``), ``is_exploited`` flag and duration in ``days``.

    A module that predates the first mention counts as 0 days. CVEs without a module are censored at the fetch date
    of the last readable catalog. CVEs first mentioned after that date are excluded.
    """
    listed_cve = F.explode_outer(filter_cves(listed_ids())).alias("reference")
    fetches = module_records(catalogs, keep_empty=True).select(
        listed_cve, epoch_day("fetched_at").alias("day")
    )
    listing_periods = fetches.groupBy("reference").agg(
        F.min("day").alias("listed_on"), F.max("day").alias("last_day")
    )
    listing_periods, (last_day,) = materialize_observed(
        listing_periods, "max(last_day)"
    )
    start = F.col("start")
    end = F.lit(last_day).cast("int")
    mentions_by_cve = findings.filter(is_cve("reference")).groupBy("reference")
    first_mentions = mentions_by_cve.agg(
        F.min(epoch_day("committer_date")).alias("start")
    )
    return (
        first_mentions.filter(start <= end)
        .join(listing_periods, "reference", "left")
        .select(
            "reference",
            F.date_from_unix_date(start).alias("started"),
            F.isnotnull("listed_on").alias("is_exploited"),
            F.greatest(F.coalesce("listed_on", end) - start, F.lit(0)).alias("days"),
        )
    )


def compute_availability_curve(durations: DataFrame) -> DataFrame:
    """Compute the cumulative ``exploited_share`` from ``compute_days_to_exploit``, per start year and for ``all``.

    CVEs are pre-aggregated by day, so each window partition is bounded by the number of days observed.
    """
    cohort = F.explode(F.array(F.year("started").cast("string"), F.lit("all")))
    counts = F.count_if("is_exploited").alias("exploited"), F.count_if(
        ~F.col("is_exploited")
    ).alias("censored")
    asc_window, desc_window = (
        Window.partitionBy("cohort").orderBy(order("days")) for order in (F.asc, F.desc)
    )
    return (
        durations.withColumn("cohort", cohort)
        .groupBy("cohort", "days")
        .agg(*counts)
        .withColumn("at_risk", F.sum(F.expr("exploited + censored")).over(desc_window))
        .withColumn(
            "exploited_share",
            1 - F.product(F.expr("1 - exploited / at_risk")).over(asc_window),
        )
        .select("cohort", "days", "at_risk", "exploited", "censored", "exploited_share")
    )
