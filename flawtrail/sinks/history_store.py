"""Incremental storage for all sightings, where a run's cost scales with its input rather than the table size.

The history is keyed by commit. A run compares its sightings only with stored rows for the same commits, inserts new
rows, and rewrites a file only if one of its rows changes. Each run also records a row count delta per source, so
row counts and changed sources can be determined without scanning the history.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawtrail.operators.history import SIGHTING_KEY, compute_sighting_changes
from flawtrail.operators.mining import COMMIT_KEY
from flawtrail.sinks.keyed_table import KeyedTable
from flawtrail.sinks.output_folder import OutputFolder, Run
from flawtrail.sources.schemas import HISTORY_GROWTH, SIGHTINGS
from flawtrail.storage import empty_table, materialize_observed

HISTORY_TABLE = "history"
_GROWTH_TABLE = "history_growth"


@dataclass(frozen=True)
class HistoryStore:
    """Reads and writes the ``history`` table in an output folder."""

    folder: OutputFolder

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.folder, HISTORY_TABLE, SIGHTINGS, "hash")

    def is_new(self) -> bool:
        """Return True if no completed run has written the history table."""
        return self._table.is_new()

    def read(self) -> DataFrame:
        """Read all sightings."""
        return self._table.read()

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Look up sightings by source, commit or mention keys, skipping files that cannot contain a match."""
        return self._table.rows_for(keys)

    def growth(self) -> DataFrame:
        """Return (``repo_id``, ``run``, ``growth``) for runs that changed a source. Older runs may be aggregated."""
        return self.folder.read_table(_GROWTH_TABLE, HISTORY_GROWTH)

    def sizes(self) -> DataFrame:
        """Return (``repo_id``, ``changed_in``, ``stored_rows``) for each source that has ever had a sighting."""
        return _sum_growth(self.growth()).toDF("repo_id", "changed_in", "stored_rows")

    def replace(self, run: Run, rows: DataFrame) -> DataFrame:
        """Overwrite the entire history and return the written rows."""
        written = self._table.replace(run, rows)
        run.write_table(_GROWTH_TABLE, _compute_run_growth(run, written, F.lit(1)))
        return written

    def merge(
        self,
        run: Run,
        upserts: DataFrame | None,
        insert_only: DataFrame | None = None,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Merge materialized sightings into the history, skipping the write if nothing changes.

        ``upserts`` rows update ``branches`` and ``parents`` on existing sightings; ``insert_only`` rows do not.
        ``withdrawn`` sightings are deleted unless they also appear in either of the other inputs.
        """
        empty = empty_table(run.spark, SIGHTINGS)
        upserts, insert_only, withdrawn = (
            empty if rows is None else rows
            for rows in (upserts, insert_only, withdrawn)
        )
        commit_keys = (
            upserts.select(*COMMIT_KEY)
            .union(insert_only.select(*COMMIT_KEY))
            .union(withdrawn.select(*COMMIT_KEY))
        )
        changes = compute_sighting_changes(
            upserts, self.rows_for(commit_keys), insert_only, withdrawn
        )
        changes, (change_count, stale_count) = materialize_observed(
            changes, "count(*)", "count_if(growth < 1)"
        )
        if change_count:
            stale_keys = (
                changes.filter("growth < 1").select(*SIGHTING_KEY)
                if stale_count
                else None
            )
            self._table.change(run, changes.filter("growth >= 0"), stale_keys)
            run.append_table(
                _GROWTH_TABLE,
                _compute_run_growth(run, changes, F.col("growth")),
                fold=_sum_growth,
            )


def _compute_run_growth(run: Run, rows: DataFrame, growth: Column) -> DataFrame:
    return rows.groupBy("repo_id").agg(
        F.lit(run.number).alias("run"), F.sum(growth).alias("growth")
    )


def _sum_growth(growth: DataFrame) -> DataFrame:
    return growth.groupBy("repo_id").agg(
        F.max("run").alias("run"), F.sum("growth").alias("growth")
    )
