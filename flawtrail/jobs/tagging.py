"""Jobs that maintain the ``tags`` table of a state folder.

A run looks up only the tags its commits mention, inserts new ones, and rewrites a file only if a tag in it changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.jobs.ledgers import Ledger
from flawtrail.jobs.steps import run_concurrently
from flawtrail.operators import tags
from flawtrail.operators.mining import findings
from flawtrail.operators.tags import TAG_KEY, TagPolicy
from flawtrail.sinks.exports import write_text
from flawtrail.sinks.keyed_table import KeyedTable
from flawtrail.sinks.output_folder import OutputFolder, Run
from flawtrail.sources.schemas import FINDINGS, TAGS
from flawtrail.storage import (
    empty_table,
    materialize,
    materialize_if_any,
    materialize_observed,
)


def get_tag_table(folder: OutputFolder) -> KeyedTable:
    """Return the ``tags`` table of a state folder."""
    return KeyedTable(folder, "tags", TAGS, "ref_name")


def _load_known_tags(
    table: KeyedTable, mentions: DataFrame, git_refs: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the stored tags matching ``mentions`` or ``git_refs``, and the ``git_refs`` tags not yet stored."""
    external_tags = (
        empty_table(mentions.sparkSession, TAGS)
        if git_refs is None
        else tags.select_tags(git_refs)
    )
    stored_tags = table.rows_for(
        external_tags.select(*TAG_KEY).union(mentions.select(*tags.REPO_REFERENCE))
    )
    return stored_tags, external_tags.join(stored_tags, TAG_KEY, "left_anti")


def upsert_tags(
    run: Run,
    mentions: DataFrame | None,
    commits: DataFrame,
    policy: TagPolicy,
    git_refs: DataFrame | None = None,
) -> DataFrame | None:
    """Import the tags in ``git_refs``, then upsert the earliest commit of each ID in the materialized ``mentions``.

    Returns the written tags with their ``old_hash`` and ``action``, or None if there was nothing to process.
    """
    table = get_tag_table(run.earlier)
    if mentions is None and git_refs is None and not table.is_new():
        return None
    mentions = empty_table(run.spark, FINDINGS) if mentions is None else mentions
    stored_tags, external_tags = _load_known_tags(table, mentions, git_refs)
    known_tags = stored_tags.withColumn("is_stored", F.lit(True)).unionByName(
        external_tags, allowMissingColumns=True
    )
    changes = tags.upsert_tags(known_tags, mentions, commits, policy).filter(
        "action <> 'kept' OR is_stored IS NULL"
    )
    changes, (change_count, update_count) = materialize_observed(
        changes, "count(*)", "count(is_stored)"
    )
    if change_count or table.is_new():
        table.change(
            run,
            changes,
            changes.filter("is_stored").select(*TAG_KEY) if update_count else None,
        )
    return changes.drop("is_stored")


def tag_new_references(
    commits: DataFrame,
    state_dir: str,
    *,
    ledger: DataFrame | None = None,
    git_refs: DataFrame | None = None,
) -> DataFrame:
    """Tag the first unprocessed commit, in export order, that mentions each untagged ID, and return the new tags.

    Existing tags are never updated. ``new_ids`` is overwritten with a text list of each repository's new IDs.
    The job uses a separate ledger, so it does not cause a mining run in the same folder to skip commits.
    """
    with OutputFolder(commits.sparkSession, state_dir).new_run() as run:
        return tag_batch(run, commits, ledger, git_refs)


def tag_batch(
    run: Run,
    commits: DataFrame,
    ledger: DataFrame | None = None,
    git_refs: DataFrame | None = None,
) -> DataFrame:
    """Perform ``tag_new_references`` within an existing run."""
    batch = Ledger.TAG.unprocessed(run.earlier, commits, ledger)
    table = get_tag_table(run.earlier)
    first_mentions = tags.get_first_mentions(
        batch.keep_own(findings(batch.commits_to_search()))
    )
    first_mentions = first_mentions if table.is_new() else materialize(first_mentions)
    stored_tags, external_tags = _load_known_tags(table, first_mentions, git_refs)
    new_tags = run.write_table(
        "new_tags",
        tags.filter_untagged(first_mentions, stored_tags.unionByName(external_tags)),
    )
    tags_to_insert = external_tags.union(
        new_tags.select("repo_id", "reference", "hash")
    )
    repo_id = F.col("repo_id").cast("string")
    run_concurrently(
        run.spark,
        lambda: (table.is_new() or not tags_to_insert.isEmpty())
        and table.change(run, tags_to_insert),
        lambda: write_text(
            new_tags,
            run.path("new_ids"),
            F.col("reference"),
            ["commit_seq", "reference"],
            repo_id,
        ),
    )
    Ledger.TAG.record(run, batch)
    return new_tags


def upsert_first_sightings(
    commits: DataFrame,
    state_dir: str,
    policy: TagPolicy = TagPolicy.EARLIEST,
    *,
    ledger: DataFrame | None = None,
    git_refs: DataFrame | None = None,
) -> DataFrame:
    """Upsert the earliest-authored unprocessed commit of each ID into the tag table, and return that table.

    Each tag includes its ``old_hash`` and this run's ``action``. The ledger is left for the mining run to advance.
    The upsert is idempotent: reapplying the same batch changes no tags.
    """
    folder = OutputFolder(commits.sparkSession, state_dir)
    with folder.new_run() as run:
        batch = Ledger.UPDATE.unprocessed(run.earlier, commits, ledger)
        mentions = batch.keep_own(findings(batch.commits_to_search()))
        first_mentions = materialize_if_any(
            tags.get_first_mentions(mentions, by="author_date")
        )
        changes = upsert_tags(run, first_mentions, commits, policy, git_refs)
    current_tags = (
        get_tag_table(folder)
        .read()
        .withColumns({"old_hash": F.col("hash"), "action": F.lit("kept")})
    )
    return current_tags if changes is None else tags.merge_tags(changes, current_tags)
