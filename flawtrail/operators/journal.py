"""Mining run metrics, computed from the narrow tables that runs already store, without rescanning commits."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.operators.mining import COMMIT_KEY
from flawtrail.sources.schemas import JOURNAL

COUNT_COLUMNS = [
    name for name in JOURNAL.names if name not in ("run", "delivery", "repo_id")
]


def compute_run_counts(
    run: int,
    status: DataFrame,
    growth: DataFrame,
    new_sightings: DataFrame | None,
    imported_files: DataFrame | None,
    tag_changes: DataFrame | None,
) -> DataFrame:
    """Return ``repo_id`` and the ``COUNT_COLUMNS`` for each source with a commit or an imported record in this run.

    ``status`` is the ledger status of the commits, and ``growth`` holds the history's row count changes up to this
    run. ``new_sightings``, ``imported_files`` (with a ``records`` count per file) and ``tag_changes`` may be None if
    the run had none.
    """
    exported_commits = status.filter("status <> 'gone'")
    partial_counts = [
        exported_commits.selectExpr(
            "repo_id",
            "int(status = 'done') commits_skipped",
            "int(status = 'new') commits_processed",
        ),
        growth.selectExpr(
            "repo_id",
            "growth AS stored_rows",
            f"if(run = {run}, growth, 0) AS rows_added",
        ),
    ]
    if new_sightings is not None:
        sighting_counts = new_sightings.groupBy(*COMMIT_KEY).agg(
            F.count("*").alias("new_rows")
        )
        partial_counts.append(
            sighting_counts.selectExpr("repo_id", "new_rows", "1 AS commits_matched")
        )
    if imported_files is not None:
        partial_counts.append(
            imported_files.selectExpr("repo_id", "records AS old_rows")
        )
    if tag_changes is not None:
        action_exprs = (
            f"int(action = '{action}') AS tags_{action}"
            for action in ("inserted", "moved")
        )
        partial_counts.append(tag_changes.selectExpr("repo_id", *action_exprs))
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        partial_counts,
    )
    sum_exprs = (
        F.expr(f"coalesce(sum({name if name in combined.columns else 0}), 0) AS {name}")
        for name in COUNT_COLUMNS
    )
    return (
        combined.groupBy("repo_id")
        .agg(*sum_exprs)
        .filter("commits_skipped + commits_processed + old_rows > 0")
    )


def aggregate_by_delivery(journal: DataFrame) -> DataFrame:
    """Aggregate the journal to one row per delivery and source.

    A delivery is rerun when files are added to it. A rerun counts only the commits that it processed, so
    redelivering the same commits leaves the totals unchanged.
    """
    agg_overrides = {
        "commits_skipped": "min_by(commits_skipped, run)",
        "stored_rows": "max_by(stored_rows, if(commits_processed > 0, run, -run))",
    }
    agg_exprs = (
        F.expr(agg_overrides.get(name, f"sum({name})")).alias(name)
        for name in COUNT_COLUMNS
        if name != "old_rows"
    )
    return (
        journal.filter("delivery IS NOT NULL")
        .groupBy("delivery", "repo_id")
        .agg(*agg_exprs)
    )
