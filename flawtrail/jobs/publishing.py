"""Jobs that compute a single result from their inputs and overwrite the previously published version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.jobs.steps import run_concurrently
from flawtrail.operators import estimates, rollup
from flawtrail.sinks.exports import write_csv
from flawtrail.sinks.output_folder import OutputFolder


def publish_table(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Write ``df`` to ``table_name``, replacing any previous version, and return the written table."""
    with OutputFolder(df.sparkSession, output_dir).new_run() as run:
        return run.write_table(table_name, df)


def export_rollup(sightings: DataFrame, output_dir: str) -> DataFrame:
    """Aggregate sightings by ID and project, and export the ``all`` and ``cve`` CSVs sorted by ``min_date``."""
    sort_cols = [F.asc_nulls_last("min_date"), "reference", "hash"]
    with OutputFolder(sightings.sparkSession, output_dir).new_run() as run:
        project_rollup = run.write_table("rollup", rollup.rollup_by_project(sightings))
        run_concurrently(
            run.spark,
            lambda: write_csv(project_rollup, run.path("all"), sort_cols),
            lambda: write_csv(
                rollup.filter_by_reftype(project_rollup, "CVE"),
                run.path("cve"),
                sort_cols,
            ),
        )
    return project_rollup


def summarize_months(findings: DataFrame, output_dir: str) -> DataFrame:
    """Write ``monthly_sketches`` and return monthly, yearly and total estimates computed from the sketches alone."""
    sketches = publish_table(
        estimates.monthly_sketches(findings), output_dir, "monthly_sketches"
    )
    return estimates.estimate_distinct_by_period(sketches)
