"""Scheduled incremental jobs, whose cost scales with the data that arrived since the last run.

Processed input files are tracked, so a call with no new input opens no commit, ledger, history or tag file.
"""

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flawtrail import storage
from flawtrail.jobs import sightings, tagging
from flawtrail.jobs.inbox import ProcessedFileTracker, list_files
from flawtrail.jobs.ledgers import Ledger
from flawtrail.jobs.steps import run_concurrently
from flawtrail.operators.journal import aggregate_by_delivery
from flawtrail.operators.tags import TagPolicy
from flawtrail.sinks.history_store import HistoryStore
from flawtrail.sinks.output_folder import OutputFolder
from flawtrail.sources.files import source_path
from flawtrail.sources.schemas import COMMITS
from flawtrail.sources.tables import read_table, read_table_files, resolve_table_paths

_DELIVERY_PATH_PATTERN = r".*/delivery=(-?[0-9]+)/"


def write_deliveries(
    commits: DataFrame, deliveries_dir: str, delivery_col: Column
) -> None:
    """Append commits to ``deliveries_dir``, partitioned as ``delivery=<number>`` by the given expression."""
    with_delivery = commits.select(
        *COMMITS.names, delivery_col.cast("int").alias("delivery")
    )
    with_delivery.write.options(**storage.RAW_LOCAL_FS_OPTIONS).partitionBy(
        "delivery"
    ).parquet(deliveries_dir, mode="append")


def run_deliveries(
    repos: DataFrame,
    deliveries_dir: str,
    state_dir: str,
    *,
    stored: DataFrame | None = None,
    ledger: DataFrame | None = None,
    git_refs: DataFrame | None = None,
) -> DataFrame:
    """Run one update per delivery with unprocessed files, in ascending order, and return the journal by delivery.

    ``deliveries_dir`` holds Parquet files of commits in ``delivery=<number>`` partitions. Only the first call imports
    the ``stored`` sightings, ``ledger`` and ``git_refs`` of a previous deployment. Each run commits its history, ledger
    and tags atomically with its counts and processed-file records, so it is safe to retry after a failure.
    Exports of the changed sources are refreshed once, at the end.
    """
    spark = repos.sparkSession
    folder = OutputFolder(repos.sparkSession, state_dir)
    tracker = ProcessedFileTracker(folder, Ledger.UPDATE.value)
    if not folder.manifest().written_in(sightings.JOURNAL_TABLE):
        with storage.scratch_scope(spark), folder.new_run() as run:
            empty_commits = storage.empty_table(spark, COMMITS)
            sightings.mine_batch(
                run,
                repos,
                empty_commits,
                stored=stored,
                ledger=ledger,
                git_refs=git_refs,
                export=False,
            )
    for delivery, files in _iter_unread_deliveries(tracker, deliveries_dir, repos):
        with storage.scratch_scope(spark), folder.new_run() as run:
            commits = storage.read_parts(
                spark, COMMITS, [path for (path,) in files.select("path").collect()]
            )
            run_concurrently(
                spark,
                lambda: tracker.acknowledge(
                    run, files, _find_unregistered_sources(commits, repos)
                ),
                lambda: sightings.mine_batch(
                    run, repos, commits, delivery=delivery, export=False
                ),
            )
    if sightings.exports_are_stale(folder):
        with storage.scratch_scope(spark), folder.new_run() as run:
            sightings.renew_exports(run, repos)
    return aggregate_by_delivery(sightings.journal(folder).read())


def update_from_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    policy: TagPolicy = TagPolicy.LATEST_BATCH,
    commits_dir: str | None = None,
) -> DataFrame:
    """Apply ``sightings.update`` to the unprocessed files in ``data_dir`` and return the full history.

    Set ``commits_dir`` to read commits from another directory, such as the output of ``ingest``.
    """
    folder = OutputFolder(spark, output_dir)
    repos = read_table(spark, data_dir, "repos")
    table_dirs = {"commits": commits_dir or data_dir}
    table_dirs |= dict.fromkeys(
        ("stored_sightings", "scan_ledger", "git_refs"), data_dir
    )
    tracker = ProcessedFileTracker(folder, Ledger.UPDATE.value)
    all_commits = read_table(spark, table_dirs["commits"], "commits")
    with storage.scratch_scope(spark):
        if (
            files := tracker.unread(_list_table_files(spark, table_dirs), repos)
        ) is not None:
            commits, stored, ledger, git_refs = _read_table_files(files, table_dirs)
            unregistered_sources = (
                None if commits is None else _find_unregistered_sources(commits, repos)
            )
            commits = all_commits.limit(0) if commits is None else commits
            external_state = {"stored": stored, "ledger": ledger, "git_refs": git_refs}
            with folder.new_run() as run:
                run_concurrently(
                    spark,
                    lambda: tracker.acknowledge(run, files, unregistered_sources),
                    lambda: sightings.mine_batch(
                        run,
                        repos,
                        commits,
                        **external_state,
                        policy=policy,
                        dated_by=all_commits,
                    ),
                )
    return HistoryStore(folder).read()


def tag_from_tables(
    spark: SparkSession, data_dir: str, state_dir: str, commits_dir: str | None = None
) -> DataFrame:
    """Apply ``tagging.tag_new_references`` to the unprocessed files in ``data_dir`` and return the new tags."""
    table_dirs = {
        "commits": commits_dir or data_dir,
        "scan_ledger": data_dir,
        "git_refs": data_dir,
    }
    folder = OutputFolder(spark, state_dir)
    empty_commits = read_table(spark, table_dirs["commits"], "commits").limit(0)
    tracker = ProcessedFileTracker(folder, Ledger.TAG.value)
    with storage.scratch_scope(spark), folder.new_run() as run:
        if (files := tracker.unread(_list_table_files(spark, table_dirs))) is None:
            return tagging.tag_batch(run, empty_commits)
        commits, ledger, git_refs = _read_table_files(files, table_dirs)
        new_tags, _ = run_concurrently(
            spark,
            lambda: tagging.tag_batch(
                run, empty_commits if commits is None else commits, ledger, git_refs
            ),
            lambda: tracker.acknowledge(run, files),
        )
        return new_tags


def _iter_unread_deliveries(
    tracker: ProcessedFileTracker, deliveries_dir: str, repos: DataFrame
) -> Iterator[tuple[int, DataFrame]]:
    spark = tracker.folder.spark
    if storage.exists(spark, deliveries_dir):
        delivery_col = F.regexp_extract("path", _DELIVERY_PATH_PATTERN, 1).try_cast(
            "int"
        )
        files = tracker.unread(
            list_files(spark, [deliveries_dir]).withColumn("delivery", delivery_col),
            repos,
        )
        sample_paths = (
            {}
            if files is None
            else dict(files.groupBy("delivery").agg(F.min("path")).collect())
        )
        if None in sample_paths:
            raise ValueError(
                f"{sample_paths[None]} is in no subfolder delivery=<number>."
            )
        yield from (
            (delivery, files.filter(F.col("delivery") == delivery))
            for delivery in sorted(sample_paths)
        )


def _list_table_files(spark: SparkSession, table_dirs: Mapping[str, str]) -> DataFrame:
    """List each table's files, given a mapping from table name to data directory."""
    table_paths = {
        name: paths
        for name, data_dir in table_dirs.items()
        if (paths := resolve_table_paths(spark, data_dir, name))
    }
    return reduce(
        DataFrame.union,
        (
            list_files(spark, table_paths[name]).withColumn("table", F.lit(name))
            for name in table_paths
        ),
    )


def _read_table_files(
    files: DataFrame, table_dirs: Mapping[str, str]
) -> list[DataFrame | None]:
    """Read each table's listed files (None if it has none). Only paths are collected, as in any Spark scan."""
    spark = files.sparkSession
    table_paths = {name: [] for name in table_dirs}
    for name, path in files.select("table", "path").collect():
        table_paths[name].append(path)
    return [
        read_table_files(spark, table_dirs[name], name, paths) if paths else None
        for name, paths in table_paths.items()
    ]


def _find_unregistered_sources(commits: DataFrame, repos: DataFrame) -> DataFrame:
    return (
        commits.select(source_path().alias("path"), "repo_id")
        .distinct()
        .join(repos, "repo_id", "left_anti")
    )
