"""Map CVEs to CWE weakness classes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawtrail.functions.ids import VULNERABILITY_IDS, WEAKNESS_CLASSES, filter_cves
from flawtrail.functions.text import evaluate_once
from flawtrail.operators.catalogs import module_records


def _extract_cve_cwe_pairs(
    df: DataFrame, texts: Column, *source_cols: str
) -> DataFrame:
    """Extract (CVE, CWE) pairs from rows that mention exactly one CVE, since rows with several are ambiguous."""
    return (
        df.filter(F.exists(texts, WEAKNESS_CLASSES.occurs_in))
        .withColumn(
            "cves", evaluate_once(filter_cves(VULNERABILITY_IDS.find_in_each(texts)))
        )
        .filter("size(cves) = 1")
        .withColumn("weakness", F.explode(WEAKNESS_CLASSES.find_in_each(texts)))
        .selectExpr("get(cves, 0) AS reference", "weakness", *source_cols)
    )


def map_cves_to_cwes(commits: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Return one row per (CVE, CWE) pair, with counts of the distinct commits and modules that link them."""
    message_pairs = _extract_cve_cwe_pairs(commits, F.array("msg"), "hash")
    module_pairs = _extract_cve_cwe_pairs(
        module_records(catalogs), F.col("refs"), "repo_id", "module_key"
    )
    return (
        message_pairs.unionByName(module_pairs, allowMissingColumns=True)
        .distinct()
        .groupBy("reference", "weakness")
        .agg(
            F.count("hash").alias("commit_count"),
            F.count("module_key").alias("module_count"),
        )
    )
