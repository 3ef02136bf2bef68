"""Jobs that mine sightings and maintain the sightings history.

The jobs share output names, so ``update`` can continue in a folder written by ``backfill`` or ``restore``:

* ``history``: the sightings of all sources, read through ``HistoryStore``.
* ``history_json`` and ``history_csv``: the same rows, partitioned by source basename and sorted by author date. A run
  exports only the sources that changed; ``list_export_paths`` returns the current location of each source's files.
* ``tags``: the commit that each ID points to, per repository.
* ``journal``: per-source counts for each update run.
* ``ledger``: the commits that have been processed.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawtrail.functions.paths import folder_name
from flawtrail.jobs.inbox import ProcessedFileTracker
from flawtrail.jobs.ledgers import Ledger
from flawtrail.jobs.steps import run_concurrently
from flawtrail.jobs.tagging import get_tag_table, upsert_tags
from flawtrail.operators import history, tags
from flawtrail.operators.journal import COUNT_COLUMNS, compute_run_counts
from flawtrail.operators.ledger import Batch
from flawtrail.operators.mining import COMMIT_KEY, sightings
from flawtrail.operators.skew import join_skewed
from flawtrail.operators.tags import TagPolicy
from flawtrail.sinks.exports import write_json_and_csv
from flawtrail.sinks.history_store import HISTORY_TABLE, HistoryStore
from flawtrail.sinks.keyed_table import KeyedTable
from flawtrail.sinks.output_folder import REPLACE_SUFFIX, OutputFolder, Run
from flawtrail.sources.history_files import scan_history_files
from flawtrail.sources.schemas import JOURNAL, SIGHTINGS, STORED_SIGHTINGS
from flawtrail.storage import (
    empty_table,
    materialize,
    materialize_if_any,
    materialize_observed,
    scratch_scope,
)

JOURNAL_TABLE = "journal"
_EXPORTS_NAME = "history_exports"
_FILE_KEY = ["repo_id", "file_name"]

logger = logging.getLogger(__name__)


def journal(folder: OutputFolder) -> KeyedTable:
    """Return the journal table, which holds one row of counts per update run and source seen in that run."""
    return KeyedTable(folder, JOURNAL_TABLE, JOURNAL, "run")


def list_export_paths(
    spark: SparkSession, output_dir: str, kind: str = "json"
) -> DataFrame:
    """Return the ``name`` and current directory ``path`` of each source's ``json`` or ``csv`` export."""
    partitions = (
        OutputFolder(spark, output_dir)
        .pieces(_EXPORTS_NAME)
        .filter(F.col("output") == f"history_{kind}")
    )
    return partitions.selectExpr("substring_index(piece, '=', -1) AS name", "path")


def exports_are_stale(folder: OutputFolder) -> bool:
    """Return whether the history has changed since it was last exported. Reads only the manifest."""
    return folder.manifest().written_in(HISTORY_TABLE) > folder.pieces_written_in(
        _EXPORTS_NAME
    )


def renew_exports(run: Run, repos: DataFrame) -> None:
    """Export the sources whose history has changed since their last export, in this run or an earlier one."""
    folder = run.so_far
    store = HistoryStore(folder)
    last_export_run = folder.pieces_written_in(_EXPORTS_NAME)
    if not last_export_run:
        _write_exports(run, store.read(), repos)
    elif exports_are_stale(folder):
        changed_repos = repos.join(
            store.sizes().filter(F.col("changed_in") > last_export_run), "repo_id"
        )
        repos_to_export = materialize(
            repos.join(
                changed_repos.select("outfile_basename"),
                "outfile_basename",
                "left_semi",
            )
        )
        _write_exports(
            run,
            materialize(store.rows_for(repos_to_export.select("repo_id"))),
            repos_to_export,
            REPLACE_SUFFIX,
        )


def _write_exports(
    run: Run, history_rows: DataFrame, repos: DataFrame, suffix: str = ""
) -> None:
    export_rows = history.with_basename(history_rows, repos)
    basename = F.col("outfile_basename")
    sort_cols = history.export_order()
    repo_sizes = repos.join(HistoryStore(run.so_far).sizes(), "repo_id")
    partitions = repo_sizes.groupBy(
        F.concat(F.lit("name="), folder_name(basename)).alias("piece")
    )
    partitions = partitions.agg(
        F.expr("if(sum(stored_rows) > 0, max(changed_in), NULL) AS version")
    )
    json_output = f"history_json{suffix}"
    csv_output = f"history_csv{suffix}"
    run_concurrently(
        run.spark,
        lambda: write_json_and_csv(
            export_rows,
            run.path(json_output),
            run.path(csv_output),
            sort_cols,
            basename,
            SIGHTINGS.names,
        ),
        lambda: run.list_pieces(_EXPORTS_NAME, [json_output, csv_output], partitions),
    )


def _compute_file_checksums(records: DataFrame) -> DataFrame:
    checksum = F.sum(
        F.xxhash64(F.to_json(F.struct(*SIGHTINGS.names), {"timeZone": "UTC"})).cast(
            "decimal(28, 0)"
        )
    )
    return records.groupBy(*_FILE_KEY).agg(
        checksum.alias("checksum"), F.count("*").alias("records")
    )


def _register_new_imports(
    run: Run, records: DataFrame
) -> tuple[DataFrame, DataFrame] | tuple[None, None]:
    """Mark files not yet merged with their current content as imported, and return them with their records."""
    files = _compute_file_checksums(records)
    files = materialize_if_any(
        files.subtract(run.earlier.read_table("imported_files", files.schema))
    )
    if files is None:
        return None, None
    run.append_table("imported_files", files, fold=DataFrame.distinct)
    return files, materialize(
        join_skewed(records, files.select(*_FILE_KEY), _FILE_KEY, "left_semi")
    )


def merge_into_history(
    run: Run,
    repos: DataFrame,
    new_sightings: DataFrame | None,
    stored: DataFrame | None,
) -> DataFrame | None:
    """Merge materialized ``new_sightings`` and ``stored`` records into the history, and return the imported files."""
    store = HistoryStore(run.earlier)
    empty_sightings = empty_table(run.spark, SIGHTINGS)
    records = None if stored is None else history.get_source_history(stored, repos)
    if store.is_new():
        merged = history.merge_sightings(
            *(empty_sightings if df is None else df for df in (new_sightings, records))
        )
        _, imported_files = run_concurrently(
            run.spark,
            lambda: store.replace(run, merged),
            lambda: (
                None
                if records is None
                else run.write_table("imported_files", _compute_file_checksums(records))
            ),
        )
        return imported_files
    imported_files, records = (
        (None, None) if records is None else _register_new_imports(run, records)
    )
    if new_sightings is not None or records is not None:
        store.merge(run, new_sightings, records)
    return imported_files


def _publish_first_sightings(run: Run, all_sightings: DataFrame) -> None:
    first_sightings = run.write_table(
        "first_sighting", tags.first_sightings(all_sightings)
    )
    get_tag_table(run.earlier).replace(
        run, first_sightings.withColumnRenamed("reference", "ref_name")
    )


def backfill(repos: DataFrame, commits: DataFrame, output_dir: str) -> DataFrame:
    """Mine all commits of every source, overwrite any existing history, and return the sightings.

    The earliest commit of each ID is also written to ``first_sighting``. The ledger is written last and nothing takes
    effect before then, so the job is safe to rerun after a failure.
    """
    folder = OutputFolder(commits.sparkSession, output_dir)
    with folder.new_run() as run:
        all_sightings = HistoryStore(folder).replace(run, sightings(commits, repos))
        run_concurrently(
            run.spark,
            lambda: _write_exports(run, all_sightings, repos),
            lambda: _publish_first_sightings(run, all_sightings),
        )
        run.declare("imported_files", [])
        ProcessedFileTracker(folder, Ledger.UPDATE.value).forget(run)
        scanned_keys = join_skewed(
            commits.select(*COMMIT_KEY).distinct(), repos.select("repo_id"), ["repo_id"]
        )
        Ledger.UPDATE.table(folder).replace(
            run, scanned_keys.withColumn("scanned_at", F.current_timestamp())
        )
    return all_sightings


def update(
    repos: DataFrame,
    commits: DataFrame,
    output_dir: str,
    *,
    stored: DataFrame | None = None,
    ledger: DataFrame | None = None,
    git_refs: DataFrame | None = None,
    policy: TagPolicy = TagPolicy.LATEST_BATCH,
) -> DataFrame:
    """Mine the unprocessed commits of every source, merge the results into the history, and return the history.

    State from previous runs is kept in ``output_dir``. External ``stored`` sightings, ``ledger`` and ``git_refs`` are
    imported into it and never modified. Only the state files relevant to the input rows are opened, so pass only new
    data, or let ``scheduled.update_from_tables`` detect it. History, tags, journal and ledger are committed
    atomically, so after a failure the next run reprocesses the same commits without creating duplicates.
    """
    folder = OutputFolder(commits.sparkSession, output_dir)
    with scratch_scope(folder.spark), folder.new_run() as run:
        mine_batch(
            run,
            repos,
            commits,
            stored=stored,
            ledger=ledger,
            git_refs=git_refs,
            policy=policy,
        )
    return HistoryStore(folder).read()


def mine_batch(
    run: Run,
    repos: DataFrame,
    commits: DataFrame,
    *,
    stored: DataFrame | None = None,
    ledger: DataFrame | None = None,
    git_refs: DataFrame | None = None,
    policy: TagPolicy = TagPolicy.LATEST_BATCH,
    dated_by: DataFrame | None = None,
    delivery: int | None = None,
    export: bool = True,
) -> None:
    """Perform ``update`` within an existing run, and record it in the journal under ``delivery``.

    ``dated_by`` supplies the commits that existing tags point to, when ``commits`` lacks them and the policy needs
    their dates. If ``export`` is false, exports are deferred to a later ``renew_exports`` call.
    """
    batch = Ledger.UPDATE.unprocessed(run.earlier, commits, ledger, repos)
    new_sightings = (
        materialize_if_any(batch.keep_own(sightings(batch.commits_to_search(), repos)))
        if batch.size
        else None
    )
    imported_files, tag_changes = run_concurrently(
        run.spark,
        lambda: merge_into_history(run, repos, new_sightings, stored),
        lambda: upsert_tags(
            run,
            new_sightings,
            commits if dated_by is None else dated_by,
            policy,
            git_refs,
        ),
    )
    counts = compute_run_counts(
        run.number,
        batch.status,
        HistoryStore(run.so_far).growth(),
        new_sightings,
        imported_files,
        tag_changes,
    )
    run_concurrently(
        run.spark,
        lambda: _write_journal_entry(run, counts, delivery),
        lambda: export and renew_exports(run, repos),
    )
    Ledger.UPDATE.record(run, batch)


def _write_journal_entry(run: Run, counts: DataFrame, delivery: int | None) -> None:
    entries = counts.withColumns(
        {"run": F.lit(run.number), "delivery": F.lit(delivery).cast("int")}
    )
    entries, (source_count, *totals) = materialize_observed(
        entries, "count(*)", *(f"sum({name})" for name in COUNT_COLUMNS)
    )
    journal(run.earlier).change(run, entries)
    logger.info(
        "Run %d, %d sources: %s",
        run.number,
        source_count,
        dict(zip(COUNT_COLUMNS, (total or 0 for total in totals))),
    )


def restore(repos: DataFrame, files_dir: str, output_dir: str) -> DataFrame:
    """Rebuild each source's history from its JSON files so that ``update`` can resume, and return the history.

    Reads both legacy JSON arrays and this library's JSON Lines exports. A file that is not fully valid in either
    format is listed in ``rejected_files`` and left in place. A missing directory is treated as empty, and restoring
    again creates no duplicates.
    """
    folder = OutputFolder(repos.sparkSession, output_dir)
    with scratch_scope(folder.spark):
        stored, rejected_files = scan_history_files(folder.spark, files_dir, repos)
        with folder.new_run() as run:
            run_concurrently(
                run.spark,
                lambda: merge_into_history(run, repos, None, stored),
                lambda: run.write_table(
                    "rejected_files", history.filter_source_files(rejected_files, repos)
                ),
            )
            renew_exports(run, repos)
    return HistoryStore(folder).read()


def compact(repos: DataFrame, stored: DataFrame, output_dir: str) -> DataFrame:
    """Compact each source's stored files into one deduplicated history, and return a per-file report.

    The run writes a single history per source, merged with any existing history in ``output_dir``. Once complete, it
    supersedes the input files, which are listed in the report. The report is also written to ``compacted_files``.
    """
    folder = OutputFolder(stored.sparkSession, output_dir)
    store = HistoryStore(folder)
    with folder.new_run() as run:
        deduplicated = materialize(history.deduplicate_source_records(stored, repos))
        merged = (
            deduplicated
            if store.is_new()
            else history.merge_sightings(store.read(), deduplicated)
        )
        _write_exports(run, store.replace(run, merged), repos)
        return run.write_table(
            "compacted_files",
            history.build_compaction_report(stored, repos, deduplicated),
        )


def remine(
    repos: DataFrame,
    commits: DataFrame,
    output_dir: str,
    *,
    stored: DataFrame | None = None,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Reprocess the history with the current ID rules, and return it with the ``action`` that produced each row.

    Existing rows come from the history in ``output_dir`` and any ``stored`` files not yet imported. Exported commits
    that were already processed or have existing rows are mined again, and the results replace their rows. In the
    remaining rows of the configured sources, references that are IDs are normalised. Existing rows absent from the new
    history are appended unchanged to ``superseded_sightings``, and the result is written to ``remined_sightings``.
    The ledger and tags are not modified.
    """
    folder = OutputFolder(commits.sparkSession, output_dir)
    with scratch_scope(folder.spark), folder.new_run() as run:
        store = HistoryStore(run.earlier)
        stored_records = history.get_source_history(
            empty_table(run.spark, STORED_SIGHTINGS) if stored is None else stored,
            repos,
        )
        _, new_records = _register_new_imports(run, stored_records)
        existing = store.read().unionByName(
            stored_records.limit(0) if new_records is None else new_records,
            allowMissingColumns=True,
        )
        known_keys = (
            Ledger.UPDATE.read(run.earlier, ledger)
            .select(*COMMIT_KEY)
            .union(existing.select(*COMMIT_KEY))
            .distinct()
        )
        batch = Batch.listed(
            commits,
            join_skewed(known_keys, repos.select("repo_id"), ["repo_id"], "left_semi"),
        )
        remined = batch.keep_own(sightings(batch.commits_to_search(), repos))
        new_history = run.write_table(
            "remined_sightings",
            history.apply_remined_sightings(existing, remined, batch.keys(), repos),
        )
        superseded = join_skewed(
            existing, new_history.drop("action"), SIGHTINGS.names, "left_anti"
        )
        run_concurrently(
            run.spark,
            lambda: _write_exports(run, store.replace(run, new_history), repos),
            lambda: run.append_table(
                "superseded_sightings", superseded.withColumn("run", F.lit(run.number))
            ),
        )
    return new_history
