"""Job that mines sightings from patch log dumps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.jobs.steps import run_concurrently
from flawtrail.operators.patch_log import extract_sightings_and_rejects
from flawtrail.sinks.exports import write_json
from flawtrail.sinks.output_folder import OutputFolder
from flawtrail.sinks.plain_files import write_arrays_and_csv


def mine_patch_logs(
    pages: DataFrame, output_dir: str, as_arrays: bool = False
) -> DataFrame:
    """Mine patch log pages, read from the table or with ``read_patch_dumps``, and return the sightings.

    Sightings are written to the ``log_sightings`` table and as JSON named ``parsed-<origin>`` under ``log_json``.
    Fragments that cannot be mined do not fail the job; they go to ``rejected_pieces`` with their reason and text.
    With ``as_arrays``, the export is a JSON array (``parsed-<origin>.json``) and a CSV file instead of JSON Lines.
    """
    sightings, rejects = extract_sightings_and_rejects(pages)
    with OutputFolder(pages.sparkSession, output_dir).new_run() as run:
        log_sightings, _ = run_concurrently(
            run.spark,
            lambda: run.write_table("log_sightings", sightings),
            lambda: run.write_table("rejected_pieces", rejects),
        )
        write_export = write_arrays_and_csv if as_arrays else write_json
        write_export(
            log_sightings,
            run.path("log_json"),
            ["commit_hash", "vul_id"],
            F.concat(F.lit("parsed-"), "origin"),
        )
    return log_sightings
