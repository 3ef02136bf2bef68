"""Ledgers of processed commits in a state folder. Each job has its own, since tagging a commit does not mine it."""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.graph.ancestry import LAST_RUN_TAG, CommitGraph, find_reachable_commits
from flawtrail.operators.ledger import Batch
from flawtrail.operators.mining import COMMIT_KEY
from flawtrail.operators.tags import select_tags
from flawtrail.sinks.keyed_table import KeyedTable
from flawtrail.sinks.output_folder import OutputFolder, Run
from flawtrail.sources.schemas import SCAN_LEDGER
from flawtrail.storage import materialize


class Ledger(Enum):
    """The jobs that maintain a ledger, each mapped to its table name."""

    UPDATE = "ledger"
    TAG = "tag_ledger"

    def table(self, folder: OutputFolder) -> KeyedTable:
        """Return the ledger table stored in the folder, with one row per commit."""
        return KeyedTable(folder, self.value, SCAN_LEDGER, "hash")

    def read(
        self, folder: OutputFolder, external_ledger: DataFrame | None = None
    ) -> DataFrame:
        """Return the union of the folder's full ledger and ``external_ledger``. A missing ledger counts as empty."""
        return _union_ledgers(self.table(folder).read(), external_ledger)

    def unprocessed(
        self,
        folder: OutputFolder,
        commits: DataFrame,
        external_ledger: DataFrame | None = None,
        repos: DataFrame | None = None,
    ) -> Batch:
        """Return the commits in neither ledger. Stored ledger files that cannot contain them are skipped."""
        keys = commits.select(*COMMIT_KEY)
        stored_ledger = self.table(folder).rows_for(
            keys
            if external_ledger is None
            else keys.union(external_ledger.select(*COMMIT_KEY))
        )
        return Batch.unprocessed(
            commits, _union_ledgers(stored_ledger, external_ledger), repos
        )

    def record(self, run: Run, batch: Batch) -> None:
        """Record a batch's commits and any found only in an external ledger. If there are none, nothing is written."""
        if batch.unrecorded:
            self.table(run.earlier).change(
                run, batch.ledger_after().filter("NOT is_recorded")
            )


def _union_ledgers(
    stored_ledger: DataFrame, external_ledger: DataFrame | None
) -> DataFrame:
    stored_ledger = stored_ledger.withColumn("is_recorded", F.lit(True))
    return (
        stored_ledger
        if external_ledger is None
        else stored_ledger.union(
            external_ledger.select(*SCAN_LEDGER.names, F.lit(False))
        )
    )


def advance_ledger(
    commits: DataFrame,
    state_dir: str,
    *,
    ledger: DataFrame | None = None,
    job: Ledger = Ledger.UPDATE,
) -> DataFrame:
    """Record every exported commit as processed by ``job``, and return each commit's status before this run."""
    folder = OutputFolder(commits.sparkSession, state_dir)
    with folder.new_run() as run:
        batch = Batch.unprocessed(commits, job.read(run.earlier, ledger))
        job.record(run, batch)
    return batch.status.select(*COMMIT_KEY, "status", "first_scanned_at")


def seed_ledger(
    commits: DataFrame,
    git_refs: DataFrame,
    state_dir: str,
    *,
    ledger: DataFrame | None = None,
    marker: str = LAST_RUN_TAG,
    job: Ledger = Ledger.UPDATE,
) -> DataFrame:
    """Bootstrap the ledger from another tool's last-run tag, so that ``job`` skips all commits reachable from it.

    Returns the new ledger, where ``known_from`` gives each commit's source: ``marker``, ``ledger`` or ``both``.
    Repositories whose marker is ``missing`` or ``dangling`` are listed in ``marker_problems`` and are mined in full.
    """
    folder = OutputFolder(commits.sparkSession, state_dir)
    graph = CommitGraph.of(commits)
    markers = graph.locate(
        select_tags(git_refs).filter(F.col("ref_name") == marker), "left"
    )
    reachable = find_reachable_commits(graph, markers.dropna()).withColumn(
        "is_marked", F.lit(True)
    )
    scanned = job.read(folder, ledger).withColumn("is_marked", F.lit(False))
    known_from = "CASE WHEN bool_and(is_marked) THEN 'marker' WHEN bool_or(is_marked) THEN 'both' ELSE 'ledger' END"
    seeded_ledger = materialize(
        reachable.unionByName(scanned, allowMissingColumns=True)
        .groupBy(*COMMIT_KEY)
        .agg(
            F.expr(known_from).alias("known_from"),
            F.min("scanned_at").alias("scanned_at"),
        )
    )
    repo_ids = (
        graph.nodes.select("repo_id").union(git_refs.select("repo_id")).distinct()
    )
    unmarked_repos = repo_ids.join(markers, "repo_id", "left").filter("node IS NULL")
    problem_expr = "if(hash IS NULL, 'missing', 'dangling') AS problem"
    with folder.new_run() as run:
        run.write_table(
            "marker_problems",
            unmarked_repos.selectExpr("repo_id", problem_expr, "hash"),
        )
        job.table(folder).replace(run, seeded_ledger)
    return seeded_ledger.withColumnRenamed("scanned_at", "first_scanned_at")
