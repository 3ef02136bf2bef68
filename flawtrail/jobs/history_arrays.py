"""Export each source's history for tools outside Spark, as JSON arrays and CSV files with predictable names.

A source's files are stored in a ``repo_id=<number>`` folder under the run that last changed them; use
``list_array_folders`` to locate it. A folder is listed only once complete and is immutable afterwards, so it never
contains stale files, and republishing modifies nothing else in the output folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawtrail.operators.history import export_order
from flawtrail.operators.skew import (
    broadcast_if_small,
    join_skewed,
    number_rows_per_group,
)
from flawtrail.sinks.output_folder import REPLACE_SUFFIX, OutputFolder
from flawtrail.sinks.plain_files import ROWS_PER_ARRAY, write_arrays_and_csv
from flawtrail.sources.history_files import (
    READ_ORDER_COLUMNS,
    read_records,
    raise_on_rejected_files,
)
from flawtrail.sources.schemas import SIGHTINGS
from flawtrail.storage import materialize_if_any, scratch_scope

FIELDS = [name for name in SIGHTINGS.names if name != "repo_id"]
_OUTPUT_NAME = "history_arrays"


def list_array_folders(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each published source's ``repo_id``, folder ``path`` and ``version`` checksum."""
    partitions = OutputFolder(spark, output_dir).pieces(_OUTPUT_NAME)
    return partitions.selectExpr(
        "bigint(substring_index(piece, '=', -1)) AS repo_id", "path", "version"
    )


def publish_arrays(
    repos: DataFrame,
    history: DataFrame,
    output_dir: str,
    rows_per_array: int = ROWS_PER_ARRAY,
) -> DataFrame:
    """Publish the ``history`` of the sources in ``repos``, ordered by author date, and return ``list_array_folders``.

    Each source is written to ``<outfile_basename>.json`` and ``.csv``. Above ``rows_per_array`` rows, both are split
    into ``<outfile_basename>.part-000001.json`` and so on. Slashes in the name become underscores. Unchanged sources
    keep their folder, empty sources have none, and sources missing from ``repos`` are left untouched.
    """
    spark = history.sparkSession
    with scratch_scope(spark):
        changed_sources = materialize_if_any(
            _find_changed_sources(
                repos, history, list_array_folders(spark, output_dir), rows_per_array
            )
        )
        if changed_sources is not None:
            rows = join_skewed(
                history.select(*SIGHTINGS.names),
                broadcast_if_small(changed_sources),
                ["repo_id"],
            )
            path_prefix = F.concat(
                "piece", F.lit("/"), F.translate("outfile_basename", "/", "_")
            )
            with OutputFolder(spark, output_dir).new_run() as run:
                write_arrays_and_csv(
                    rows,
                    run.path(_OUTPUT_NAME + REPLACE_SUFFIX),
                    export_order(),
                    path_prefix,
                    FIELDS,
                    rows_per_array,
                )
                run.list_pieces(
                    _OUTPUT_NAME, [_OUTPUT_NAME + REPLACE_SUFFIX], changed_sources
                )
    return list_array_folders(spark, output_dir)


def read_arrays(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published records with ``repo_id``, ``file_name`` and 1-based ``position``. Dates are not parsed."""
    folders = [
        path
        for (path,) in list_array_folders(spark, output_dir)
        .select("path")
        .toLocalIterator()
    ]
    records, rejected = read_records(spark, folders, repos=None)
    raise_on_rejected_files(rejected)
    numbered = number_rows_per_group(records, ["repo_id"], READ_ORDER_COLUMNS, "place")
    return numbered.selectExpr("repo_id", "file_name", "place + 1 AS position", *FIELDS)


def _find_changed_sources(
    repos: DataFrame, history: DataFrame, published: DataFrame, rows_per_array: int
) -> DataFrame:
    """Return the sources whose files would differ from the published ones, with their ``piece`` and new ``version``."""
    row_hash = F.xxhash64(F.to_json(F.struct(*FIELDS), {"timeZone": "UTC"})).cast(
        "decimal(28, 0)"
    )
    checksums = history.groupBy("repo_id").agg(F.sum(row_hash).alias("checksum"))
    version = F.when(
        F.isnotnull("checksum"),
        F.xxhash64("checksum", "outfile_basename", F.lit(rows_per_array)),
    )
    return (
        repos.select("repo_id", "outfile_basename")
        .join(checksums, "repo_id", "left")
        .join(
            published.selectExpr("repo_id", "version AS published"), "repo_id", "left"
        )
        .withColumns(
            {"version": version, "piece": F.format_string("repo_id=%d", "repo_id")}
        )
        .filter("version IS DISTINCT FROM published")
        .select("repo_id", "outfile_basename", "piece", "version")
    )
