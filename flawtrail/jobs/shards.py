"""Mentions partitioned by ID shard, so a single ID can be looked up without listing or reading other partitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flawtrail import storage
from flawtrail.functions.paths import folder_name, id_shard
from flawtrail.operators.mining import MENTION_KEY
from flawtrail.operators.skew import join_skewed
from flawtrail.sinks.exports import ROWS_PER_FILE, writing_tasks
from flawtrail.sinks.output_folder import OutputFolder
from flawtrail.sources.schemas import SHARDED_MENTIONS

UNSHARDED = "unsharded"


def _shard_partition_columns(reference: Column) -> dict[str, Column]:
    """Return an ID's ``shard`` (e.g. ``CVE/2021``) and its partition columns (``family=CVE/folder=CVE-2021``)."""
    shard = F.coalesce(id_shard(reference), F.lit(UNSHARDED))
    return {
        "shard": shard,
        "family": folder_name(F.substring_index(shard, "/", 1)),
        "folder": folder_name(F.translate(shard, "/", "-")),
    }


def write_shards(
    mentions: DataFrame, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write mentions partitioned by shard, replacing any previous output, and return the written rows.

    Shards are salted in proportion to their size, so a skewed shard is written by many tasks and a small one by one.
    Most shards hold only a few rows, which JSON Lines stores more cheaply than Parquet.
    """
    spark = mentions.sparkSession
    sharded = storage.materialize(
        mentions.withColumns(_shard_partition_columns(F.col("reference")))
    )
    file_counts = sharded.groupBy("shard").agg(
        F.ceil(F.count("*") / rows_per_file).alias("files")
    )
    salt = F.pmod(F.xxhash64(*MENTION_KEY), F.col("files"))
    repartitioned = (
        join_skewed(sharded, file_counts, ["shard"])
        .repartition(writing_tasks(sharded), "shard", salt)
        .drop("files")
    )
    with OutputFolder(spark, output_dir).new_run() as run:
        repartitioned.write.options(**storage.RAW_LOCAL_FS_OPTIONS).partitionBy(
            "family", "folder"
        ).json(run.path("shards"))
    return spark.read.schema(SHARDED_MENTIONS).json(
        run.path("shards"), recursiveFileLookup=True
    )


def summarize_shards(sharded: DataFrame) -> DataFrame:
    """Count the mentions, distinct IDs and distinct commits in each shard."""
    return sharded.groupBy("shard").agg(
        F.count("*").alias("mentions"),
        F.count_distinct("reference").alias("reference_count"),
        F.count_distinct("hash").alias("commit_count"),
    )


def lookup_mentions(spark: SparkSession, output_dir: str, reference: str) -> DataFrame:
    """Return the mentions of one normalised ID, reading only its shard."""
    partition = (
        spark.range(1).withColumns(_shard_partition_columns(F.lit(reference))).first()
    )
    path = f"{OutputFolder(spark, output_dir).require('shards')}/family={partition.family}/folder={partition.folder}"
    if not storage.exists(spark, path):
        return storage.empty_table(spark, SHARDED_MENTIONS)
    return (
        spark.read.schema(SHARDED_MENTIONS)
        .json(path)
        .filter(F.col("reference") == reference)
    )
