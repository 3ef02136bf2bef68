"""The ledger of processed commits, which lets incremental runs select only new commits, even late-arriving ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.operators.mining import COMMIT_KEY
from flawtrail.operators.skew import BROADCAST_ROWS, join_skewed
from flawtrail.storage import materialize_observed


def compute_ledger_status(commits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each commit in either input as ``new``, ``done`` or ``gone``, with its first scan and export times.

    The ledger's optional ``is_recorded`` column flags rows that need not be written again, and is passed through.
    """
    is_recorded = (
        "is_recorded" if "is_recorded" in ledger.columns else "false AS is_recorded"
    )
    exported = commits.selectExpr(
        *COMMIT_KEY, "true AS exported", "exported_at", "false AS is_recorded"
    )
    scanned = ledger.selectExpr(
        *COMMIT_KEY, "false AS exported", "scanned_at", is_recorded
    )
    status_expr = "CASE WHEN bool_and(exported) THEN 'new' WHEN bool_or(exported) THEN 'done' ELSE 'gone' END"
    return (
        exported.unionByName(scanned, allowMissingColumns=True)
        .groupBy(*COMMIT_KEY)
        .agg(
            F.expr(status_expr).alias("status"),
            F.min("scanned_at").alias("first_scanned_at"),
            F.min("exported_at").alias("exported_at"),
            F.bool_or("is_recorded").alias("is_recorded"),
        )
    )


def to_ledger_rows(status: DataFrame) -> DataFrame:
    """Convert ``compute_ledger_status`` rows for storage; new commits get the current time as ``scanned_at``."""
    scanned_at = F.expr("if(status = 'new', current_timestamp(), first_scanned_at)")
    return status.withColumn("scanned_at", scanned_at).drop("exported_at")


def source_backlog(
    repos: DataFrame, commits: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Report each source's backlog of exported but unprocessed commits.

    ``pending`` commits are not in the ledger. ``overlooked`` is the subset delivered before the source's last scan,
    which a run relying only on a marker or a date watermark would never process.
    """
    last_scans = ledger.groupBy("repo_id").agg(
        F.max("scanned_at").alias("last_scanned_at")
    )
    sources = repos.select("repo_id").join(last_scans, "repo_id", "left")
    exported = commits.select(*COMMIT_KEY, "exported_at").distinct()
    pending = exported.join(
        ledger.select(*COMMIT_KEY).distinct(), COMMIT_KEY, "left_anti"
    )
    counts = (
        join_skewed(pending, sources, ["repo_id"])
        .groupBy("repo_id")
        .agg(
            F.count("*").alias("pending"),
            F.expr("count_if(exported_at < last_scanned_at) AS overlooked"),
            F.min("exported_at").alias("waiting_since"),
        )
    )
    return sources.join(counts, "repo_id", "left").fillna(0)


@dataclass(frozen=True)
class Batch:
    """A batch of commits that no run has processed yet.

    Diffs are never shuffled for the ledger join, and file statistics prune files delivered before the batch's oldest
    commit. The keys of a small batch are broadcast, so only its commits are searched. For a large batch, the narrow
    findings are filtered after the search instead. Callers must therefore search ``commits_to_search()`` and pass the
    findings through ``keep_own()``. ``unrecorded`` counts the rows of ``status`` missing from the stored ledger.
    """

    commits: DataFrame
    status: DataFrame
    size: int
    unrecorded: int
    is_small: bool

    @classmethod
    def unprocessed(
        cls,
        commits: DataFrame,
        ledger: DataFrame,
        repos: DataFrame | None = None,
        broadcast_rows: int = BROADCAST_ROWS,
    ) -> "Batch":
        """Create a batch of the commits missing from the ledger.

        If ``repos`` is given, commits from other sources are deferred until their source is added.
        """
        keys = commits.select(*COMMIT_KEY, "exported_at")
        if repos is not None:
            keys = join_skewed(keys, repos.select("repo_id"), ["repo_id"], "left_semi")
        return cls._of(commits, compute_ledger_status(keys, ledger), broadcast_rows)

    @classmethod
    def listed(cls, commits: DataFrame, keys: DataFrame) -> "Batch":
        """Create a batch from explicit commit keys, for runs that identify new commits without a ledger."""
        exported = commits.select(*COMMIT_KEY, "exported_at").join(
            keys, COMMIT_KEY, "left_semi"
        )
        status = exported.distinct().withColumns(
            {"status": F.lit("new"), "is_recorded": F.lit(False)}
        )
        return cls._of(commits, status, BROADCAST_ROWS)

    @classmethod
    def _of(cls, commits: DataFrame, status: DataFrame, broadcast_rows: int) -> "Batch":
        export_micros = "if(status = 'new', unix_micros(exported_at), NULL)"
        status, (size, unrecorded, timestamped_count, min_export_micros) = (
            materialize_observed(
                status,
                "count_if(status = 'new')",
                "count_if(NOT is_recorded)",
                f"count({export_micros})",
                f"min({export_micros})",
            )
        )
        if size == 0:
            commits = commits.limit(0)
        elif timestamped_count == size:
            commits = commits.filter(
                f"exported_at >= timestamp_micros({min_export_micros})"
            )
        return cls(commits, status, size, unrecorded, is_small=size <= broadcast_rows)

    def keys(self) -> DataFrame:
        """Return the key of each commit in the batch."""
        return self.status.filter("status = 'new'").select(*COMMIT_KEY)

    def commits_to_search(self) -> DataFrame:
        """Return the batch's commits, or a superset of them if the batch is too large to broadcast."""
        if self.is_small:
            return self.commits.join(F.broadcast(self.keys()), COMMIT_KEY, "left_semi")
        return self.commits

    def keep_own(self, findings_df: DataFrame) -> DataFrame:
        """Filter the findings from ``commits_to_search()`` to those that belong to the batch."""
        return (
            findings_df
            if self.is_small
            else join_skewed(findings_df, self.keys(), COMMIT_KEY)
        )

    def ledger_after(self) -> DataFrame:
        """Return the ledger with this batch recorded, one row per commit."""
        return to_ledger_rows(self.status)
