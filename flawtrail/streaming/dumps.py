"""Run the refresh cycle as a stream over incoming git dump pages, tracking each page's load status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.jobs import dumps
from flawtrail.sources.git_dumps import PAGE_KEY
from flawtrail.sources.schemas import PAGE_RECEIPTS
from flawtrail.storage import materialize, scratch_scope
from flawtrail.streaming.commits import get_live_table
from flawtrail.streaming.feeds import Feed, run_available_now


def get_state_folder(output_dir: str) -> str:
    """Return the folder where ``stream_dumps`` stores the commits, history and other ``dumps.refresh`` outputs."""
    return f"{output_dir}/state"


def stream_dumps(
    feed: Feed, output_dir: str, repos: DataFrame | None = None
) -> DataFrame:
    """Load and mine all available pages, including late arrivals, and return the load status of every page so far.

    A status row has the counts from ``dumps.get_page_load_status`` and the page's number of ``deliveries``. It is
    updated when a late page contains a commit's first entry, or a later dump merges a branch. Replaying a batch is
    idempotent. A source's exports are rewritten in full, so they are refreshed only once, after the last batch.
    """
    table = get_live_table(feed, output_dir, PAGE_RECEIPTS, PAGE_KEY)
    state_dir = get_state_folder(output_dir)

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        with scratch_scope(feed.spark):
            batch_deliveries = materialize(
                pages.groupBy(*PAGE_KEY).agg(F.count("*").alias("deliveries"))
            )
            dumps.refresh(pages, state_dir, repos, export=False)
            counts = materialize(
                dumps.get_page_load_status(
                    pages.sparkSession, state_dir, batch_deliveries.select("repo_id")
                )
            )
            previous_status = materialize(table.read(only=counts))
            deliveries_by_page = batch_deliveries.union(
                previous_status.select(batch_deliveries.columns)
            ).groupBy(*PAGE_KEY)
            updated_status = counts.join(
                deliveries_by_page.agg(F.sum("deliveries").alias("deliveries")),
                PAGE_KEY,
            )
            table.replace(
                updated_status.select(*PAGE_RECEIPTS.names).subtract(previous_status),
                batch_id,
            )

    run_available_now(
        feed.read().writeStream.foreachBatch(process_batch), feed, output_dir
    )
    dumps.export_history(feed.spark, state_dir, repos)
    return table.read()
