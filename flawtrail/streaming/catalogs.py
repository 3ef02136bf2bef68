"""Streaming jobs over incoming module catalogs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.functions.dates import MICROS_PER_HOUR, micros_between, seconds_between
from flawtrail.functions.ids import VULNERABILITY_IDS
from flawtrail.operators.catalogs import (
    CATALOG_HEADER,
    listed_ids,
    parse_catalogs,
    explode_modules,
)
from flawtrail.operators.exploits import get_current_catalogs
from flawtrail.operators.mining import COMMIT_KEY, find_commits_with_mentions
from flawtrail.operators.skew import join_skewed
from flawtrail.sinks.output_folder import OutputFolder
from flawtrail.sources.schemas import CURRENT_MODULES, MODULE_CATALOGS
from flawtrail.streaming.commits import append_rows, get_live_table
from flawtrail.streaming.feeds import Feed, run_available_now
from flawtrail.streaming.live_table import LiveTable


def get_quarantine_table(feed: Feed, output_dir: str) -> LiveTable:
    """Return the table of unparseable catalogs quarantined by ``stream_current_modules``, with their raw text."""
    return LiveTable(
        OutputFolder(feed.spark, f"{output_dir}/quarantine"),
        MODULE_CATALOGS,
        ["catalog_id"],
    )


def stream_current_modules(feed: Feed, output_dir: str) -> DataFrame:
    """Maintain the modules of each source's latest valid catalog, with the IDs that they list.

    A newer catalog replaces all rows of its source, which inserts, updates and deletes modules in one step. An empty
    catalog leaves a tombstone row with no module, so a late-arriving older catalog still has no effect.
    """
    table = get_live_table(feed, output_dir, CURRENT_MODULES, ["repo_id"])
    quarantine = get_quarantine_table(feed, output_dir)

    def process_batch(catalogs: DataFrame, batch_id: int) -> None:
        parsed = parse_catalogs(catalogs).withColumn(
            "json_text", F.expr("if(modules IS NULL, json_text, NULL)")
        )
        parsed.persist()
        try:
            quarantine.replace(parsed.filter("modules IS NULL"), batch_id)
            valid_catalogs = parsed.filter("modules IS NOT NULL").select(
                *CATALOG_HEADER
            )
            latest_catalogs = get_current_catalogs(
                valid_catalogs.unionByName(
                    table.read(only=valid_catalogs).select(*CATALOG_HEADER)
                )
            )
            modules = explode_modules(parsed, keep_empty=True).withColumn(
                "ids", listed_ids()
            )
            table.replace(
                join_skewed(modules, latest_catalogs, ["repo_id", "catalog_id"]),
                batch_id,
            )
        finally:
            parsed.unpersist()

    run_available_now(
        feed.read().writeStream.foreachBatch(process_batch), feed, output_dir
    )
    return table.read().filter("module_key IS NOT NULL").drop("fetched_at")


def stream_module_matches(
    commits: Feed,
    catalogs: Feed,
    output_dir: str,
    within_hours: int = 720,
    num_salts: int = 4,
) -> DataFrame:
    """Append a match when a catalog of the same repository lists an ID ``within_hours`` after a commit mentions it.

    Either side may arrive first. The join key includes a time bucket as wide as the match window, so a commit joins
    only catalogs in the same or next bucket, and a hot ID is spread over many keys. Each key's commits are also salted
    across ``num_salts`` tasks, with the catalog rows replicated to each. ``num_salts`` must not change across restarts.
    """
    window_micros = within_hours * MICROS_PER_HOUR
    commit_references = find_commits_with_mentions(
        commits.read(), "committer_date"
    ).select(
        *COMMIT_KEY,
        "committer_date",
        F.floor(F.unix_micros("committer_date") / window_micros).alias("slot"),
        F.pmod(F.hash("hash"), F.lit(num_salts)).alias("salt"),
        F.explode(F.array_distinct("mentions.reference")).alias("reference"),
    )
    references = F.expr("flatten(array_compact(modules.record.references))")
    time_bucket = F.floor(F.unix_micros("fetched_at") / window_micros)
    catalog_references = (
        parse_catalogs(catalogs.read())
        .select(
            *CATALOG_HEADER, VULNERABILITY_IDS.find_in_each(references).alias("ids")
        )
        .dropDuplicates(["catalog_id"])
        .select(*CATALOG_HEADER, F.explode("ids").alias("reference"))
        .withColumn("slot", F.explode(F.array(time_bucket - 1, time_bucket)))
        .withColumn("salt", F.expr(f"explode(sequence(0, {num_salts - 1}))"))
    )
    delay = seconds_between("committer_date", "fetched_at").alias("delay_seconds")
    matches = (
        commit_references.join(
            catalog_references, ["repo_id", "reference", "slot", "salt"]
        )
        .filter(
            micros_between("committer_date", "fetched_at").between(0, window_micros)
        )
        .select(*COMMIT_KEY, "reference", "catalog_id", delay)
    )
    return append_rows(matches, commits, output_dir)
