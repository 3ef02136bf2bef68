"""Streaming jobs over incoming commit files.

Each job processes all available files, stores its table and checkpoint under ``output_dir``, and returns the table.
Commits can arrive years late and must not be dropped, so there are no watermarks. Instead, state is kept narrow and
holds only commits that mention an ID. Results do not depend on arrival order, batch boundaries or restarts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawtrail.functions.dates import MICROS_PER_HOUR, micros_between, utc_date
from flawtrail.functions.ids import reference_type
from flawtrail.operators.history import merge_sightings, get_source_history
from flawtrail.operators.mining import (
    find_commits_with_mentions,
    occurrences,
    sightings,
)
from flawtrail.operators.skew import STREAM_SALTS
from flawtrail.operators.tags import REPO_REFERENCE, select_tags, filter_untagged
from flawtrail.sinks.history_store import HistoryStore
from flawtrail.sinks.output_folder import OutputFolder
from flawtrail.sources.schemas import BURSTS, SIGHTINGS
from flawtrail.storage import empty_table, materialize, scratch_scope
from flawtrail.streaming.feeds import Feed, run_available_now
from flawtrail.streaming.live_table import LiveTable, get_table_folder


def get_live_table(
    feed: Feed, output_dir: str, schema: StructType, key: Sequence[str]
) -> LiveTable:
    """Return the table that a job maintains under ``output_dir``."""
    return LiveTable(
        OutputFolder(feed.spark, get_table_folder(output_dir)), schema, key
    )


def append_rows(stream_df: DataFrame, feed: Feed, output_dir: str) -> DataFrame:
    """Append all available rows to a Parquet table using Spark's file sink, which commits each batch exactly once."""
    path = get_table_folder(output_dir)
    run_available_now(
        stream_df.writeStream.format("parquet").option("path", path), feed, output_dir
    )
    return feed.spark.read.schema(stream_df.schema).parquet(path)


def _upsert_aggregates(
    aggregated: DataFrame, key: Sequence[str], feed: Feed, output_dir: str
) -> DataFrame:
    table = get_live_table(feed, output_dir, aggregated.schema, key)
    run_available_now(
        aggregated.writeStream.outputMode("update").foreachBatch(table.replace),
        feed,
        output_dir,
    )
    return table.read()


def _deduplicate_stream(
    stream_df: DataFrame, key: Sequence[str], salt_by: str
) -> DataFrame:
    """Emit one row per key, in the batch where the key first appears.

    Deduplicating in one stage would send every row of a hot key to one task. Rows are first deduplicated by the key
    plus a salt derived from the ``salt_by`` column, so only one row per key and salt reaches the second stage.
    """
    salted = stream_df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(STREAM_SALTS))
    )
    return salted.dropDuplicates([*key, "_salt"]).drop("_salt").dropDuplicates(key)


def stream_sightings(feed: Feed, repos: DataFrame, output_dir: str) -> DataFrame:
    """Append the sightings of the configured sources. Redelivered commits are ignored."""
    return append_rows(sightings(feed.read(), repos), feed, output_dir)


def stream_history(
    feed: Feed, repos: DataFrame, output_dir: str, stored: DataFrame | None = None
) -> DataFrame:
    """Merge each batch's sightings into a history table, initialized from the ``stored`` records if provided.

    The merge is idempotent, so a batch can safely be replayed after a restart.
    """
    store = HistoryStore(OutputFolder(feed.spark, get_table_folder(output_dir)))
    if store.is_new():
        initial_records = (
            empty_table(feed.spark, SIGHTINGS)
            if stored is None
            else get_source_history(stored, repos)
        )
        with store.folder.new_run() as run:
            store.replace(run, merge_sightings(initial_records))

    def merge_batch(commits: DataFrame, batch_id: int) -> None:
        with scratch_scope(feed.spark), store.folder.new_run() as run:
            store.merge(run, materialize(sightings(commits, repos)))

    run_available_now(
        feed.read().writeStream.foreachBatch(merge_batch), feed, output_dir
    )
    return store.read()


def stream_first_sightings(feed: Feed, output_dir: str) -> DataFrame:
    """Maintain each ID's earliest-authored commit across repositories. A late-arriving earlier commit replaces it."""
    earliest = (
        occurrences(feed.read(), "author_date")
        .groupBy("reference")
        .agg(F.min(F.struct("author_date", "hash", "repo_id")).alias("first"))
        .select("reference", "first.repo_id", "first.hash", "first.author_date")
    )
    return _upsert_aggregates(earliest, ["reference"], feed, output_dir)


def stream_alerts(feed: Feed, git_refs: DataFrame, output_dir: str) -> DataFrame:
    """Log one alert when a repository mentions an ID that it has no tag for, in the batch where it first appears."""
    first_mentions = _deduplicate_stream(
        occurrences(feed.read()).select(*REPO_REFERENCE, "hash"), REPO_REFERENCE, "hash"
    )
    new_references = first_mentions.select(
        *REPO_REFERENCE, reference_type("reference").alias("reftype"), "hash"
    )
    alert_table = get_live_table(
        feed, output_dir, new_references.schema, REPO_REFERENCE
    )

    def write_alerts(references: DataFrame, batch_id: int) -> None:
        alert_table.replace(
            filter_untagged(references, select_tags(git_refs)), batch_id
        )

    run_available_now(
        new_references.writeStream.foreachBatch(write_alerts), feed, output_dir
    )
    return alert_table.read()


def stream_daily_counts(
    feed: Feed, output_dir: str, late_hours: int = 168
) -> DataFrame:
    """Maintain daily counts by reference type: mentions, commits, and mentions delivered over ``late_hours`` late."""
    reference_types = F.transform("mentions.reference", reference_type)
    is_late = (
        micros_between("committer_date", "exported_at") > late_hours * MICROS_PER_HOUR
    )
    # One row per commit and type, so commits need no distinct count and hashes stay out of the aggregation state.
    per_commit = (
        find_commits_with_mentions(feed.read(), "committer_date", "exported_at")
        .select(
            utc_date("committer_date").alias("day"),
            is_late.alias("is_late"),
            reference_types.alias("types"),
        )
        .withColumn("reftype", F.explode(F.array_distinct("types")))
        .withColumn(
            "mentions", F.expr("size(types) - size(array_remove(types, reftype))")
        )
    )
    counts = per_commit.groupBy("day", "reftype").agg(
        F.sum("mentions").alias("mentions"),
        F.count("*").alias("commit_count"),
        F.expr("sum(if(is_late, mentions, 0)) AS late_mentions"),
    )
    return _upsert_aggregates(counts, ["day", "reftype"], feed, output_dir)


def _merge_intervals(intervals: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each reference's intervals that overlap or are at most ``gap_micros`` apart."""
    reference_window = Window.partitionBy("reference").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        reference_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", micros_between(max_previous_end, "started_at") > gap_micros
        )
        .withColumn("burst", F.count_if("opens").over(reference_window))
        .groupBy("reference", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("commit_count").alias("commit_count"),
        )
    )


def stream_bursts(feed: Feed, output_dir: str, gap_hours: int = 720) -> DataFrame:
    """Sessionize each ID's commits into bursts with gaps of at most ``gap_hours``. A late commit can merge two bursts.

    Commits in the same ``gap_hours``-wide time bucket always share a burst, so each batch is pre-aggregated by bucket.
    An ID's row count is then bounded by the number of buckets, regardless of how many commits mention it.
    """
    gap_micros = gap_hours * MICROS_PER_HOUR
    table = get_live_table(feed, output_dir, BURSTS, ["reference"])

    def update_bursts(events: DataFrame, batch_id: int) -> None:
        buckets = (
            events.groupBy(
                "reference", F.floor(F.unix_micros("committer_date") / gap_micros)
            )
            .agg(
                F.min("committer_date").alias("started_at"),
                F.max("committer_date").alias("ended_at"),
                F.count("*").alias("commit_count"),
            )
            .select(*BURSTS.names)
            .persist()
        )
        try:
            table.replace(
                _merge_intervals(
                    buckets.unionByName(table.read(only=buckets)), gap_micros
                ),
                batch_id,
            )
        finally:
            buckets.unpersist()

    event_key = ["reference", "hash", "committer_date"]
    events = _deduplicate_stream(
        occurrences(feed.read(), "committer_date").select(*event_key, "repo_id"),
        event_key,
        "repo_id",
    )
    run_available_now(events.writeStream.foreachBatch(update_bursts), feed, output_dir)
    return table.read()
