"""Exploit-module catalogs stored as JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from flawtrail.functions.text import evaluate_once, parse_strict_json
from flawtrail.operators.skew import join_skewed
from flawtrail.sources.files import source_path
from flawtrail.sources.json_records import (
    JSON_WHITESPACE_PATTERN,
    RECORD_END,
    split_records,
)
from flawtrail.sources.schemas import MODULE_CATALOGS, MODULE_RECORD
from flawtrail.storage import materialize, materialize_if_any

PAGE_BYTES = 4 << 20


def read_catalog_files(
    spark: SparkSession, path: str, repo_id: int = 0, page_bytes: int = PAGE_BYTES
) -> DataFrame:
    """Read the ``*.json`` files under ``path`` as a ``module_catalogs`` table.

    A file's source comes from its ``repo_id=<number>`` partition folder and defaults to ``repo_id``. Its modification
    time is used as ``fetched_at``, and ``catalog_id`` is a hash of that time and its path.

    A file larger than ``page_bytes`` is read in parallel and yields several rows, each a JSON object with a subset of
    the modules. If it is not one complete object of module records, it yields one row with a null ``json_text``.
    """

    def read_files(is_large: bool, **options) -> DataFrame:
        files = spark.read.load(path, pathGlobFilter="*.json", **options)
        return files.filter((F.col("_metadata.file_size") > page_bytes) == is_large)

    def select_with_metadata(files: DataFrame, *columns) -> DataFrame:
        repo_id_col = F.col("repo_id") if "repo_id" in files.columns else F.lit(repo_id)
        file_hash = F.xxhash64(
            "_metadata.file_path", "_metadata.file_modification_time"
        )
        return files.select(
            F.shiftrightunsigned(file_hash, 1).alias("catalog_id"),
            repo_id_col.cast("long").alias("repo_id"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            *columns,
        )

    small_files = select_with_metadata(
        read_files(False, format="text", wholetext=True),
        F.col("value").alias("json_text"),
    )
    page_count = F.ceil(F.col("length") / page_bytes).alias("pages")
    large_files = materialize_if_any(
        select_with_metadata(
            read_files(True, format="binaryFile"),
            source_path().alias("file_path"),
            page_count,
        )
    )
    if large_files is None:
        return small_files
    members = materialize(
        _members(
            split_records(read_files(True, format="text", lineSep=RECORD_END), depth=1)
        )
    )
    return small_files.union(
        large_files.join(
            _paginate_catalogs(members, large_files), "file_path", "left"
        ).select(*MODULE_CATALOGS.names)
    )


def _members(fragments: DataFrame) -> DataFrame:
    """Classify each fragment as a JSON ``member`` with its ``key``, the object end, trailing whitespace, or invalid."""
    text, is_first = F.col("text"), F.col("is_first")
    prefix_pattern = F.when(is_first, rf"\A{JSON_WHITESPACE_PATTERN}\{{").otherwise(
        rf"\A{JSON_WHITESPACE_PATTERN},"
    )
    record_type = MapType(StringType(), MODULE_RECORD)
    keys = F.map_keys(
        parse_strict_json(F.concat(F.lit("{"), "member", F.lit("}")), record_type)
    )
    end_pattern = F.when(
        is_first, rf"\A{JSON_WHITESPACE_PATTERN}\{{{JSON_WHITESPACE_PATTERN}\}}\z"
    ).otherwise(rf"\A{JSON_WHITESPACE_PATTERN}\}}\z")
    return (
        fragments.withColumn(
            "member",
            F.when(
                F.rlike(text, prefix_pattern),
                F.regexp_replace(text, prefix_pattern, ""),
            ),
        )
        .withColumn("keys", evaluate_once(keys))
        .select(
            "file_path",
            "position",
            "member",
            F.when(F.size("keys") == 1, F.get("keys", 0)).alias("key"),
            F.rlike(text, end_pattern).alias("is_end"),
            (F.col("is_last") & text.rlike(rf"\A{JSON_WHITESPACE_PATTERN}\z")).alias(
                "is_blank"
            ),
        )
    )


def _paginate_catalogs(members: DataFrame, files: DataFrame) -> DataFrame:
    """Split valid files into pages. Duplicate keys stay on one page in file order, so the last takes precedence."""
    non_blank = members.filter("is_blank IS NOT TRUE")
    is_valid = F.expr(
        "count(key) = count(*) - 1 AND max_by(is_end, position) AS is_sound"
    )
    valid_files = files.join(
        non_blank.groupBy("file_path").agg(is_valid).filter("is_sound"), "file_path"
    )
    sorted_members = F.sort_array(
        F.collect_list(F.expr("if(is_end, NULL, struct(position, member))"))
    ).member
    return (
        join_skewed(non_blank, valid_files.select("file_path", "pages"), ["file_path"])
        .groupBy("file_path", F.pmod(F.xxhash64("key"), "pages"))
        .agg(
            F.concat(F.lit("{"), F.array_join(sorted_members, ","), F.lit("}")).alias(
                "json_text"
            )
        )
    )
