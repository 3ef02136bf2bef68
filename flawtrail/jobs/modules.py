"""Module metadata jobs: export exploit module references and report recently changed CVEs."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.jobs.steps import run_concurrently
from flawtrail.operators import catalogs as ops
from flawtrail.operators.digest import cve_digest
from flawtrail.sinks.exports import write_csv, write_json, write_text
from flawtrail.sinks.output_folder import OutputFolder, Run
from flawtrail.sinks.plain_files import write_arrays_and_csv


def _export_mentions(run: Run, catalogs: DataFrame, as_arrays: bool) -> DataFrame:
    parsed = run.write_table(
        "mentions_and_problems", ops.mentions_and_problems(catalogs)
    )
    mentions = parsed.filter("problem IS NULL").select(
        "catalog_id", "fetched_at", *ops.MENTION_FIELDS
    )
    problems = parsed.filter("problem IS NOT NULL").select(*ops.PROBLEM_FIELDS)
    sort_cols = [F.asc_nulls_last("mod_time"), "reference", "path"]
    catalog_id = F.col("catalog_id").cast("string")
    write_export = write_arrays_and_csv if as_arrays else write_json
    run_concurrently(
        run.spark,
        lambda: write_export(
            mentions, run.path("module_json"), sort_cols, catalog_id, ops.MENTION_FIELDS
        ),
        lambda: run.write_table("catalog_problems", problems),
        lambda: run.write_table("problem_counts", ops.problem_counts(problems)),
    )
    return mentions


def export_module_mentions(
    catalogs: DataFrame, output_dir: str, as_arrays: bool = False
) -> DataFrame:
    """Export and return one row per module and reference.

    Rows are written to ``module_json``, partitioned by catalog and sorted by ``mod_time``. Unreadable catalogs and
    incomplete records are listed in ``catalog_problems`` and aggregated in ``problem_counts``. With ``as_arrays``,
    each catalog is exported as a JSON array (``<catalog_id>.json``) and a CSV file instead of JSON Lines.
    """
    with OutputFolder(catalogs.sparkSession, output_dir).new_run() as run:
        return _export_mentions(run, catalogs, as_arrays).drop("fetched_at")


def report_recent_cves(
    catalogs: DataFrame,
    output_dir: str,
    days: int = ops.THIS_WEEK,
    as_of: date | None = None,
    as_arrays: bool = False,
) -> DataFrame:
    """Write the full export and a text ``cve_report`` per catalog, and return the report's fields and values.

    The report covers CVEs of modules changed within ``days`` of ``as_of``, which defaults to the fetch date. Set
    ``days`` to 1 for today, 7 for this week, or 0 or less for no date filter.
    """
    with OutputFolder(catalogs.sparkSession, output_dir).new_run() as run:
        records = run.write_table(
            "cve_records",
            ops.build_report_records(
                _export_mentions(run, catalogs, as_arrays), days, as_of
            ),
        )
        catalog_id = F.col("catalog_id").cast("string")
        write_text(
            records,
            run.path("cve_report"),
            ops.format_report_paragraph(),
            ["record_no"],
            catalog_id,
        )
    return ops.build_report_lines(records)


def publish_cve_digest(
    findings: DataFrame,
    catalogs: DataFrame,
    output_dir: str,
    days: int = ops.THIS_WEEK,
    as_of: date | None = None,
) -> DataFrame:
    """Write and return the CVEs that were active within ``days`` of ``as_of``, which defaults to today.

    The digest is written to the ``cve_digest`` table and to ``cve_digest_csv``, sorted by ascending ``last_activity``.
    """
    with OutputFolder(findings.sparkSession, output_dir).new_run() as run:
        digest = run.write_table(
            "cve_digest",
            cve_digest(findings, catalogs, as_of or datetime.now(UTC).date(), days),
        )
        write_csv(digest, run.path("cve_digest_csv"), ["last_activity", "reference"])
    return digest
