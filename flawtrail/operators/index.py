"""Index of all known IDs, with the inputs they appear in and their shard paths."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.functions.paths import id_path
from flawtrail.operators.exploits import listings
from flawtrail.operators.history import parse_stored_history
from flawtrail.operators.patch_log import extract_file_occurrences


def reference_index(
    findings_df: DataFrame,
    stored_records: DataFrame,
    pages: DataFrame,
    catalogs: DataFrame,
) -> DataFrame:
    """Return one row per ID in any input, with its earliest date and distinct commit or module count per input."""
    history = (
        parse_stored_history(stored_records)
        .filter("reference IS NOT NULL")
        .withColumn("reference", F.upper("reference"))
    )
    inputs = {
        "mined_commits": (findings_df, "hash", "committer_date"),
        "stored_commits": (history, "hash", "committer_date"),
        "log_commits": (
            extract_file_occurrences(pages),
            "commit_hash",
            "committer_date",
        ),
        "modules": (
            listings(catalogs),
            "concat(repo_id, ':', module_key)",
            "fetched_at",
        ),
    }
    projections = (
        df.selectExpr(
            "reference",
            f"'{kind}' AS kind",
            f"{key_expr} AS unit",
            f"{date_column} AS seen_at",
        )
        for kind, (df, key_expr, date_column) in inputs.items()
    )
    count_exprs = (
        F.expr(f"count(unit) FILTER (WHERE kind = '{kind}') AS {kind}")
        for kind in inputs
    )
    return (
        reduce(DataFrame.unionByName, projections)
        .groupBy("reference", "kind", "unit")
        .agg(F.min("seen_at").alias("seen_at"))
        .groupBy("reference")
        .agg(F.min("seen_at").alias("first_seen"), *count_exprs)
    )


def build_shard_paths(
    findings_df: DataFrame, stored_records: DataFrame, strict: bool = False
) -> DataFrame:
    """Return the shard path of every mined or stored ID.

    With ``strict``, an ID that has no path fails the query with an error naming the ID.
    """
    known_ids = (
        findings_df.select("reference")
        .union(stored_records.select("reference").dropna())
        .distinct()
    )
    return known_ids.withColumn("shard_path", id_path(F.col("reference"), strict))
