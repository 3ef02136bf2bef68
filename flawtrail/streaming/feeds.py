"""File-based streaming sources, and helpers to run a query until all available data is processed."""

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flawtrail.session import get_shuffle_partitions
from flawtrail.sources.schemas import TABLES
from flawtrail.sources.tables import read_table, get_table_path
from flawtrail.storage import create_scratch_folder

# Late data is never dropped, so state only grows. RocksDB keeps it off the heap, and with
# changelog checkpointing each batch uploads only its own changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_REPLAY_FILE_ROWS = 50_000
_ROWS_PER_STATE_PARTITION = 20_000
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A landing folder for the Parquet files of one input table.

    Attributes:
        spark: The Spark session.
        folder: The path of the landing folder.
        table: The table name, used to look up the declared schema.
        files_per_batch: Maximum number of files per batch; the rest are left for later batches.
        state_partitions: Number of state store partitions, fixed when the stream first starts. Defaults to the
            session's shuffle partitions.
    """

    spark: SparkSession
    folder: str
    table: str = "commits"
    files_per_batch: int = 1_000
    state_partitions: int | None = None

    def read(self) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        reader = self.spark.readStream.schema(TABLES[self.table])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )


def replay_table(
    spark: SparkSession, data_dir: str, table: str, batches: int = 3
) -> Feed:
    """Return a feed that replays a stored table in about ``batches`` batches, to backfill a stream's output.

    The table's files are streamed in place. If there are too few, the data is first copied into smaller files.
    """
    df = read_table(spark, data_dir, table)
    row_count = max(df.count(), 1)
    folder = get_table_path(data_dir, table)
    file_count = len(df.inputFiles())
    if file_count < max(batches, 2):
        folder = f"{create_scratch_folder(spark)}/{table}"
        df.write.option(
            "maxRecordsPerFile", min(math.ceil(row_count / batches), _REPLAY_FILE_ROWS)
        ).parquet(folder)
        file_count = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return Feed(
        spark,
        folder,
        table,
        math.ceil(file_count / batches),
        _choose_state_partition_count(spark, row_count),
    )


def _choose_state_partition_count(spark: SparkSession, row_count: int) -> int:
    """Use one partition per core once there are enough rows, then scale with the square root of the row count.

    Every stateful task reports a metric for each state store of every partition, so the metrics sent to the driver
    per batch grow quadratically with the partition count.
    """
    partitions_by_size = math.ceil(row_count / _ROWS_PER_STATE_PARTITION)
    target_partitions = max(
        min(partitions_by_size, spark.sparkContext.defaultParallelism),
        math.isqrt(partitions_by_size),
    )
    return min(target_partitions, get_shuffle_partitions(spark))


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_available_now(writer: DataStreamWriter, feed: Feed, output_dir: str) -> None:
    """Process all available files and stop. The checkpoint in ``output_dir`` lets the next call resume."""
    spark = feed.spark
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_SETTINGS.items()
    }
    if feed.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(feed.state_partitions)
    # A streaming query copies the session's settings when it starts, so they are only overridden during startup.
    with _QUERY_START_LOCK, _override_settings(spark, settings):
        query = (
            writer.option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
