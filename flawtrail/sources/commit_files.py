"""Commit exports: JSON Lines files with one commit per line, including its diffs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawtrail.functions.text import evaluate_once, parse_strict_json
from flawtrail.sources.schemas import COMMITS


def read_commit_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per line of the export, with its ``file_path``, parsed ``commit`` and any rejection ``reason``.

    Missing fields are null. The reason is ``damaged`` if the line is not one complete JSON object matching
    the commit schema, and ``missing_key`` if ``repo_id`` or ``hash`` is null. Only rejected lines keep
    their raw text, in ``line``.
    """
    parsed = spark.read.text(path).select(
        "_metadata.file_path",
        "value",
        evaluate_once(parse_strict_json(F.col("value"), COMMITS)).alias("commit"),
    )
    reason = F.expr(
        "CASE WHEN commit IS NULL THEN 'damaged' "
        "WHEN commit.repo_id IS NULL OR commit.hash IS NULL THEN 'missing_key' END"
    )
    line = F.when(reason.isNotNull(), F.col("value"))
    return parsed.select(
        "file_path", "commit", reason.alias("reason"), line.alias("line")
    )
