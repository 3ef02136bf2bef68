"""Track the input files that a job has processed, so that its next run reads only new or modified files.

Each processed file gets a receipt keyed by path, size and modification time, so a rewritten file is read again. If a
file has rows from an unconfigured source, its receipt is invalidated when that source is added. Receipts are only an
optimization: deduplication is still per commit, so an old commit in a new file is mined and a redelivered one is not.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawtrail.operators.skew import join_skewed
from flawtrail.sinks.output_folder import OutputFolder, Run
from flawtrail.sources.files import source_path
from flawtrail.sources.schemas import FILE_RECEIPTS
from flawtrail.storage import escape_glob_paths, materialize_if_any

_FILE_KEY = ["path", "size", "modified_at"]


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List (``path``, ``size``, ``modified_at``) for files Spark would read under ``paths``, without opening them."""
    files = spark.read.format("binaryFile").load(
        escape_glob_paths(paths), recursiveFileLookup=True
    )
    return files.select(source_path(), "length", "modificationTime").toDF(*_FILE_KEY)


@dataclass(frozen=True)
class ProcessedFileTracker:
    """Tracks the files processed by one ``job``, using a receipts table in an output folder."""

    folder: OutputFolder
    job: str

    @property
    def _table(self) -> str:
        return f"{self.job}_receipts"

    def unread(
        self, files: DataFrame, repos: DataFrame | None = None
    ) -> DataFrame | None:
        """Materialize and return the ``list_files`` rows that have no valid receipt, or None if there are none."""
        receipts = self.folder.read_table(self._table, FILE_RECEIPTS)
        if repos is not None:
            invalidated = receipts.join(
                repos.selectExpr("repo_id AS waiting"), "waiting"
            ).select("path", "run")
            receipts = receipts.join(invalidated, ["path", "run"], "left_anti")
        return materialize_if_any(files.join(receipts, _FILE_KEY, "left_anti"))

    def acknowledge(
        self, run: Run, files: DataFrame, skipped_sources: DataFrame | None = None
    ) -> None:
        """Mark files as processed. ``skipped_sources`` lists the (``path``, ``repo_id``) of unprocessed sources."""
        if skipped_sources is not None:
            files = files.join(
                skipped_sources.selectExpr("path", "repo_id AS waiting"), "path", "left"
            )
        run.append_table(
            self._table,
            files.withColumn("run", F.lit(run.number)).to(FILE_RECEIPTS),
            fold=_newest,
        )

    def forget(self, run: Run) -> None:
        """Clear all receipts, for a run that overwrites the output derived from those files."""
        run.declare(self._table, [])


def _newest(receipts: DataFrame) -> DataFrame:
    return join_skewed(
        receipts,
        receipts.groupBy("path").agg(F.max("run").alias("run")),
        ["path", "run"],
        "left_semi",
    )
