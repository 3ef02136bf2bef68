"""Incremental refresh from raw clones: ingest git dump pages and mine the commits each dump makes reachable from HEAD.

Pages may arrive out of order. A dump's results depend only on its own and earlier pages, so a new page triggers
reprocessing of its repository from that dump onward. Those dumps are recomputed from their stored entries, without
parsing any page twice, and only changed results are rewritten. Usually only the new dump is affected.

In addition to the outputs of the mining runs, the state folder contains:

* ``commits`` and ``git_refs``, so that it can serve as a data folder for all other jobs and queries.
* ``dump_pages`` and ``dump_entries``: every ingested page, and the metadata of its valid entries.
* ``dumps``: each dump with its head. ``rejected_entries``: invalid entries with their text.
* ``mined_mentions``: the mentions mined for each dump. ``markers``: each repository's last mined head.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawtrail.jobs.inbox import ProcessedFileTracker, list_files
from flawtrail.jobs.sightings import exports_are_stale, renew_exports
from flawtrail.jobs.steps import run_concurrently
from flawtrail.jobs.tagging import get_tag_table
from flawtrail.operators import dumps
from flawtrail.operators.history import HISTORY_FILE_PREFIX, with_basename
from flawtrail.operators.ledger import Batch
from flawtrail.operators.mining import COMMIT_KEY, MENTION_KEY, sightings
from flawtrail.operators.skew import broadcast_if_small, first_per_key, join_skewed
from flawtrail.operators.tags import REPO_REFERENCE, TAG_KEY
from flawtrail.sinks.history_store import HistoryStore
from flawtrail.sinks.keyed_table import KeyedTable
from flawtrail.sinks.output_folder import OutputFolder, Run
from flawtrail.sources import schemas
from flawtrail.sources.git_dumps import (
    DUMP_KEY,
    ENTRY_KEY,
    PAGE_KEY,
    extract_repo_id,
    parse_entries,
    read_dump_files,
)
from flawtrail.storage import (
    empty_table,
    escape_glob_paths,
    materialize,
    materialize_if_any,
    scratch_scope,
)


class _StateTables:
    """The state tables that the refresh cycle maintains in a folder."""

    def __init__(self, folder: OutputFolder):
        self.pages = KeyedTable(folder, "dump_pages", schemas.LOADED_PAGES, "dump_no")
        self.entries = KeyedTable(
            folder, "dump_entries", schemas.LISTED_ENTRIES, "dump_no"
        )
        self.commits = KeyedTable(folder, "commits", schemas.PLACED_COMMITS, "dump_no")
        self.refs = KeyedTable(folder, "git_refs", schemas.GIT_REFS, "ref_name")
        self.mined = KeyedTable(
            folder, "mined_mentions", schemas.MINED_MENTIONS, "dump_no"
        )
        self.dumps = _get_latest_dumps(folder.read_table("dumps", schemas.LOADED_DUMPS))


def load_dumps(pages: DataFrame, state_dir: str) -> DataFrame:
    """Ingest the pages that have not been loaded yet, and return the full commit table.

    A dump may arrive in parts, even after later dumps, and yields the same commits as a complete, in-order load.
    Loading a dump newer than all loaded ones does not modify any stored commit.
    """
    folder = OutputFolder(pages.sparkSession, state_dir)
    with scratch_scope(folder.spark):
        page_keys = pages.select(*PAGE_KEY)
        new_keys = materialize_if_any(
            page_keys.subtract(
                _StateTables(folder).pages.rows_for(page_keys).select(*PAGE_KEY)
            )
        )
        if new_keys is not None:
            entries = materialize(
                parse_entries(
                    pages.join(broadcast_if_small(new_keys), PAGE_KEY, "left_semi")
                )
            )
            with folder.new_run() as run:
                _ingest_pages(run, new_keys, entries)
    return folder.read_table("commits", schemas.DUMPED_COMMITS)


def load_dump_files(
    spark: SparkSession, path: str, repos: DataFrame, state_dir: str
) -> None:
    """Run ``load_dumps`` on new or modified files under ``path``, such as one that was still being written."""
    tracker = ProcessedFileTracker(OutputFolder(spark, state_dir), "dumps")
    with scratch_scope(spark):
        repo_files = list_files(spark, [path]).withColumn(
            "repo_id", extract_repo_id(F.col("path"))
        )
        if (
            files := tracker.unread(repo_files.join(repos, "repo_id", "left_semi"))
        ) is not None:
            paths = escape_glob_paths(file.path for file in files.collect())
            load_dumps(read_dump_files(spark, paths, repos), state_dir)
            with tracker.folder.new_run() as run:
                tracker.acknowledge(run, files)


def refresh(
    pages: DataFrame,
    state_dir: str,
    repos: DataFrame | None = None,
    export: bool = True,
) -> DataFrame:
    """Run ``load_dumps`` followed by ``mine_loaded_dumps``."""
    load_dumps(pages, state_dir)
    return mine_loaded_dumps(pages.sparkSession, state_dir, repos, export)


def mine_loaded_dumps(
    spark: SparkSession,
    state_dir: str,
    repos: DataFrame | None = None,
    export: bool = True,
) -> DataFrame:
    """Mine each new or reprocessed dump from the marker to its head; return the history with each row's ``dump_no``.

    A commit is included once it is reachable from HEAD, and stays in the history even if a force push drops it.
    Mining several dumps in one call is equivalent to mining them one at a time. Sources with no basename in ``repos``
    are exported as ``vul_sightings_<repo_id>``. Markers are written last and incomplete runs are ignored, so an
    interrupted call is safe to retry. If ``export`` is false, exports are deferred to a later ``export_history``.
    """
    folder = OutputFolder(spark, state_dir)
    with scratch_scope(spark), folder.new_run() as run:
        state = _StateTables(run.earlier)
        last_mined_run = run.base.written_in("markers")
        if run.base.written_in("dumps") > last_mined_run:
            _mine_dumps(
                run,
                state,
                materialize(
                    state.dumps.filter(F.col("run") > last_mined_run).drop("run")
                ),
            )
            if export:
                renew_exports(run, _get_sources_with_basename(state.dumps, repos))
        run.write_table("markers", dumps.get_latest_heads(state.dumps))
    first_dumps = (
        _StateTables(folder)
        .mined.read()
        .groupBy(*COMMIT_KEY)
        .agg(F.min("dump_no").alias("dump_no"))
    )
    return (
        HistoryStore(folder)
        .read()
        .join(first_dumps, COMMIT_KEY, "left")
        .select(*schemas.SIGHTINGS.names, "dump_no")
    )


def export_history(
    spark: SparkSession, state_dir: str, repos: DataFrame | None = None
) -> None:
    """Re-export the sources whose history has changed since the last export. If there are none, nothing is written."""
    folder = OutputFolder(spark, state_dir)
    if exports_are_stale(folder):
        with scratch_scope(spark), folder.new_run() as run:
            renew_exports(
                run, _get_sources_with_basename(_StateTables(run.earlier).dumps, repos)
            )


def get_page_load_status(
    spark: SparkSession, state_dir: str, sources: DataFrame | None = None
) -> DataFrame:
    """Return load statistics for each ingested page, optionally filtered to the ``repo_id`` values in ``sources``.

    The counts are ``invalid_entries``, ``new_commits`` with their ``sightings``, and ``repeated_entries``.
    """
    state = _StateTables(OutputFolder(spark, state_dir))
    tables = state.pages, state.commits, state.mined
    return dumps.compute_page_load_stats(
        *(
            table.read() if sources is None else table.rows_for(sources)
            for table in tables
        )
    )


def _ingest_pages(run: Run, pages: DataFrame, entries: DataFrame) -> None:
    state = _StateTables(run.earlier)
    valid_entries = entries.filter("rejected_text IS NULL")
    affected_dumps = materialize(dumps.find_dumps_to_reprocess(pages, state.dumps))
    new_metadata = valid_entries.select(*schemas.LISTED_ENTRIES.names).distinct()
    entry_metadata = materialize(
        new_metadata.union(state.entries.rows_for(affected_dumps))
    )
    rejected_entries = (
        entries.select(*ENTRY_KEY, "rejected_text")
        .filter("rejected_text IS NOT NULL")
        .distinct()
    )
    heads = dumps.resolve_dump_heads(affected_dumps, entry_metadata).withColumn(
        "run", F.lit(run.number)
    )

    def store_commits() -> None:
        unaffected = state.commits.rows_for(affected_dumps.select("repo_id")).join(
            affected_dumps, DUMP_KEY, "left_anti"
        )
        existing = state.commits.rows_for(affected_dumps)
        updated = materialize(dumps.locate_new_commits(entry_metadata, unaffected))
        inserts = dumps.build_new_commits(
            updated.subtract(existing.select(updated.columns)), valid_entries, existing
        )
        state.commits.change(
            run,
            inserts,
            materialize_if_any(existing.select(updated.columns).subtract(updated)),
        )

    def store_refs() -> None:
        refs = materialize(dumps.get_latest_refs(entry_metadata))
        state.refs.change(run, refs, refs.select(*dumps.REF_KEY))

    run_concurrently(
        run.spark,
        store_commits,
        store_refs,
        lambda: state.entries.change(run, new_metadata),
        lambda: state.pages.change(run, dumps.count_page_entries(pages, entries)),
        lambda: run.append_table(
            "rejected_entries", rejected_entries, fold=DataFrame.distinct
        ),
        lambda: run.append_table("dumps", heads, fold=_get_latest_dumps),
    )


def _mine_dumps(run: Run, state: _StateTables, opened: DataFrame) -> None:
    """Mine the new or reprocessed dumps in ``opened``, replacing any previous results for them."""
    sources = opened.select("repo_id")
    commits = state.commits.rows_for(sources).drop("dump_no")
    existing_mentions = state.mined.rows_for(sources)
    markers = dumps.get_latest_heads(state.dumps.join(opened, DUMP_KEY, "left_anti"))
    commits_to_mine = materialize(
        dumps.find_commits_to_mine(commits, opened.filter("hash IS NOT NULL"), markers)
    )
    batch = Batch.listed(commits, commits_to_mine)
    new_sightings = materialize(
        batch.keep_own(sightings(batch.commits_to_search(), repos=None))
    )
    mined = materialize(
        join_skewed(new_sightings, commits_to_mine, COMMIT_KEY).select(
            *schemas.MINED_MENTIONS.names
        )
    )
    retained, superseded = (
        existing_mentions.join(opened, DUMP_KEY, how)
        for how in ("left_anti", "left_semi")
    )

    def store_history() -> None:
        store = HistoryStore(run.earlier)
        stale_keys = materialize_if_any(
            superseded.select(*MENTION_KEY).subtract(retained.select(*MENTION_KEY))
        )
        store.merge(
            run,
            new_sightings,
            withdrawn=(
                None if stale_keys is None else materialize(store.rows_for(stale_keys))
            ),
        )

    def store_tags() -> None:
        table = get_tag_table(run.earlier)
        affected_keys = materialize(
            mined.union(superseded).select(*REPO_REFERENCE).distinct()
        )
        existing = table.rows_for(affected_keys.toDF(*TAG_KEY))
        updated = materialize(
            dumps.get_latest_tags(
                mined.union(retained).join(affected_keys, REPO_REFERENCE, "left_semi")
            )
        )
        table.change(
            run,
            updated.subtract(existing),
            materialize_if_any(existing.subtract(updated)),
        )

    run_concurrently(
        run.spark,
        store_history,
        store_tags,
        lambda: state.mined.change(run, mined, opened.select(*DUMP_KEY)),
    )


def _get_latest_dumps(loaded: DataFrame) -> DataFrame:
    return first_per_key(loaded, DUMP_KEY, [-F.col("run")])


def _get_sources_with_basename(loaded: DataFrame, repos: DataFrame | None) -> DataFrame:
    repos = empty_table(loaded.sparkSession, schemas.REPOS) if repos is None else repos
    sources = with_basename(
        loaded.select("repo_id").union(repos.select("repo_id")).distinct(),
        repos,
        "left",
    )
    basename = F.coalesce(
        "outfile_basename", F.format_string(f"{HISTORY_FILE_PREFIX}%d", "repo_id")
    )
    return materialize(sources.withColumn("outfile_basename", basename))
