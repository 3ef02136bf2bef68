"""Parse, merge, compact and report on stored sighting histories."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawtrail.functions.dates import parse_iso_instant
from flawtrail.functions.ids import is_id, normalize_id
from flawtrail.operators.ledger import Batch
from flawtrail.operators.mining import COMMIT_KEY, sightings
from flawtrail.operators.skew import first_per_key, join_skewed
from flawtrail.sources.schemas import SIGHTINGS

HISTORY_FILE_PREFIX = "vul_sightings_"

# Deduplication key: all columns except ``branches`` and ``parents``, which change as a repository evolves.
# The hash comes first because it resolves most comparisons when rows are sorted by these columns.
SIGHTING_KEY = [
    "hash",
    *(name for name in SIGHTINGS.names if name not in ("hash", "branches", "parents")),
]

_IS_SOURCE_FILE = (
    "startswith(file_name, outfile_basename) AND endswith(file_name, '.json')"
)


def export_order() -> list[Column | str]:
    """Return the sort order for a source's exported sightings."""
    return [F.asc_nulls_last("author_date"), "reference", "hash", "fpath"]


def with_parsed_dates(records: DataFrame) -> DataFrame:
    """Parse every string column named ``*_date`` as a timestamp; unparseable values become null."""
    date_columns = [
        name
        for name, data_type in records.dtypes
        if name.endswith("_date") and data_type == "string"
    ]
    return records.withColumns(
        {name: parse_iso_instant(F.col(name)) for name in date_columns}
    )


def parse_stored_history(stored_records: DataFrame) -> DataFrame:
    """Parse the records of all history files, regardless of source. Other files are ignored."""
    is_history_file = f"startswith(file_name, '{HISTORY_FILE_PREFIX}') AND endswith(file_name, '.json')"
    return with_parsed_dates(stored_records.filter(is_history_file))


def with_basename(df: DataFrame, repos: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``outfile_basename`` of each row's source."""
    return join_skewed(
        df, repos.select("repo_id", "outfile_basename"), ["repo_id"], how
    )


def filter_source_files(df: DataFrame, repos: DataFrame) -> DataFrame:
    """Keep the rows whose ``file_name`` starts with their configured source's basename and ends in ``.json``."""
    return with_basename(df, repos).filter(_IS_SOURCE_FILE).drop("outfile_basename")


def get_source_history(stored_records: DataFrame, repos: DataFrame) -> DataFrame:
    """Return the parsed records from the JSON files that match each configured source's basename."""
    return with_parsed_dates(filter_source_files(stored_records, repos))


def merge_sightings(*histories: DataFrame) -> DataFrame:
    """Union the histories and deduplicate them to one row per sighting.

    ``branches`` and ``parents`` come from the first history that has the sighting, and within stored records from
    the lowest ``record_id``. Dates are compared as timestamps, so the merge is idempotent.
    """
    return _deduplicate_sightings(*histories).select(*SIGHTINGS.names)


def compute_sighting_changes(
    incoming: DataFrame, existing: DataFrame, older: DataFrame, retracted: DataFrame
) -> DataFrame:
    """Merge ``incoming``, ``existing`` and ``older``, in that order of precedence, and diff against ``existing``.

    ``growth`` is 1 for an inserted sighting, 0 for one with updated ``branches`` or ``parents``, and -1 for a deleted
    one. An existing sighting is deleted if it is in ``retracted`` and in neither ``incoming`` nor ``older``.
    """
    mutable_fields = F.struct("branches", "parents")
    merged = _deduplicate_sightings(
        incoming,
        existing,
        older,
        retracted,
        kept_lists=F.max(F.when(F.col("rank") == 1, mutable_fields)),
        is_gone=F.expr("bool_or(rank = 3) AND bool_and(rank IN (1, 3))"),
    )
    is_existing = F.isnotnull("kept_lists")
    is_deleted = F.col("is_gone")
    changed = merged.filter(
        F.when(is_deleted, is_existing).otherwise(
            ~mutable_fields.eqNullSafe(F.col("kept_lists"))
        )
    )
    return changed.select(
        *SIGHTINGS.names,
        F.when(is_deleted, -1).when(is_existing, 0).otherwise(1).alias("growth"),
    )


def apply_remined_sightings(
    existing: DataFrame,
    mined_sightings: DataFrame,
    remined_commits: DataFrame,
    repos: DataFrame,
) -> DataFrame:
    """Replace the ``existing`` rows of ``remined_commits`` with ``mined_sightings`` and add each row's ``action``.

    In the other existing rows of ``repos``, a reference that is a single ID is normalized. The action is ``kept`` if
    the same sighting already existed, and otherwise ``mined`` or ``respelled``. Among duplicate existing rows,
    ``branches`` and ``parents`` come from the lowest ``record_id``, nulls first.
    """
    flagged = join_skewed(
        existing,
        remined_commits.withColumn("is_redone", F.lit(True)),
        COMMIT_KEY,
        "left",
    )
    flagged = join_skewed(
        flagged,
        repos.selectExpr("repo_id", "true AS is_configured"),
        ["repo_id"],
        "left",
    )
    raw_id = F.col("reference")
    is_retained = F.isnull("is_redone")
    normalized_id = F.when(
        is_retained & F.col("is_configured") & is_id(raw_id), normalize_id(raw_id)
    ).otherwise(raw_id)
    # Mined rows take precedence over retained rows; replaced rows only indicate that a sighting already existed.
    versions = flagged.withColumns(
        {
            "reference": normalized_id,
            "was_there": normalized_id.eqNullSafe(raw_id),
            "rank": F.when(is_retained, 1).otherwise(2),
        }
    ).select(*SIGHTINGS.names, "was_there", "rank", "record_id")
    versions = versions.union(
        mined_sightings.selectExpr(*SIGHTINGS.names, "false", "0", "NULL")
    )
    deduped = first_per_key(
        versions, SIGHTING_KEY, ["rank", "record_id"], is_kept=F.bool_or("was_there")
    )
    action_expr = "CASE WHEN is_kept THEN 'kept' WHEN rank = 0 THEN 'mined' ELSE 'respelled' END AS action"
    return deduped.filter("rank < 2").selectExpr(*SIGHTINGS.names, action_expr)


def _deduplicate_sightings(*histories: DataFrame, **aggregates: Column) -> DataFrame:
    def with_rank(rank: int, history: DataFrame) -> DataFrame:
        record_id = "record_id" if "record_id" in history.columns else "0L AS record_id"
        return history.selectExpr(*SIGHTINGS.names, f"{rank} AS rank", record_id)

    combined = reduce(
        DataFrame.unionByName, (with_rank(*entry) for entry in enumerate(histories))
    )
    return first_per_key(combined, SIGHTING_KEY, ["rank", "record_id"], **aggregates)


def deduplicate_source_records(
    stored_records: DataFrame, repos: DataFrame
) -> DataFrame:
    """Return the first record of each sighting across a source's files, including its file name."""
    return first_per_key(
        get_source_history(stored_records, repos), SIGHTING_KEY, ["record_id"]
    )


def build_compaction_report(
    stored_records: DataFrame, repos: DataFrame, retained_records: DataFrame
) -> DataFrame:
    """Report each stored file's action (``rewritten``, ``folded`` or ``ignored``) and retained record count."""
    file_key = ["repo_id", "file_name"]
    files = with_basename(
        stored_records.groupBy(*file_key).agg(F.count("*").alias("records")),
        repos,
        "left",
    )
    retained_counts = retained_records.groupBy(*file_key).agg(
        F.count("*").alias("kept")
    )
    return files.join(retained_counts, file_key, "left").selectExpr(
        *file_key,
        "CASE WHEN file_name = concat(outfile_basename, '.json') THEN 'rewritten' "
        f"WHEN {_IS_SOURCE_FILE} THEN 'folded' ELSE 'ignored' END AS action",
        "records",
        f"CASE WHEN {_IS_SOURCE_FILE} THEN coalesce(kept, 0) END AS kept",
    )


def run_metrics(
    repos: DataFrame, commits: DataFrame, ledger: DataFrame, stored_records: DataFrame
) -> DataFrame:
    """Compute dry-run metrics: what an incremental run would skip, process, find and store for each source."""
    batch = Batch.unprocessed(commits, ledger)
    commit_counts = batch.status.groupBy("repo_id").agg(
        F.expr("count_if(status = 'done') AS commits_skipped"),
        F.expr("count_if(status = 'new') AS commits_processed"),
    )
    new_sightings = batch.keep_own(sightings(batch.commits_to_search(), repos))
    old_sightings = get_source_history(stored_records, repos)
    row_counts = (
        new_sightings.selectExpr(*SIGHTING_KEY, "true AS is_new")
        .unionByName(old_sightings.selectExpr(*SIGHTING_KEY, "false AS is_new"))
        .groupBy(*SIGHTING_KEY)
        .agg(
            F.expr("count_if(is_new) AS new_rows"),
            F.expr("count_if(NOT is_new) AS old_rows"),
        )
        .groupBy("repo_id")
        .agg(
            F.expr("count(DISTINCT if(new_rows > 0, hash, NULL)) AS commits_matched"),
            F.sum("new_rows").alias("new_rows"),
            F.sum("old_rows").alias("old_rows"),
            F.count("*").alias("stored_rows"),
        )
    )
    sources = repos.select("repo_id")
    return (
        sources.join(commit_counts, "repo_id", "left")
        .join(row_counts, "repo_id", "left")
        .fillna(0)
    )
