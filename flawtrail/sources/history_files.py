"""Sighting histories stored as JSON arrays (written by earlier tools) or as JSON Lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from flawtrail import storage
from flawtrail.functions.text import evaluate_once, parse_strict_json
from flawtrail.operators.skew import (
    broadcast_if_small,
    first_per_key,
    join_skewed,
    number_rows,
)
from flawtrail.session import few_listing_tasks
from flawtrail.sinks.manifest import RUN_NAME_PATTERN, get_last_finished_run
from flawtrail.sinks.output_folder import OutputFolder
from flawtrail.sources.json_records import (
    JSON_WHITESPACE_PATTERN,
    RECORD_END,
    split_records,
)
from flawtrail.sources.schemas import STORED_SIGHTINGS

READ_ORDER_COLUMNS = ["file_name", "file_path", "position"]

# Some writers store nullable integer columns as floats, such as -7200.0.
_TIMEZONE_COLUMNS = ("author_timezone", "committer_timezone")
_RECORD_SCHEMA = StructType(
    [
        (
            StructField(field.name, DoubleType())
            if field.name in _TIMEZONE_COLUMNS
            else field
        )
        for field in STORED_SIGHTINGS
        if field.name not in ("record_id", "file_name")
    ]
)
_REJECTED_SCHEMA = (
    StructType()
    .add("repo_id", "long")
    .add("file_name", "string")
    .add("file_path", "string")
)
_EXPORT_PART_PATTERN = r"/name=([^/]+)/part-[^/]*\z"


def scan_history_files(
    spark: SparkSession, folder: str, repos: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the ``*.json`` files under a folder and return a ``stored_sightings`` table and the rejected files.

    Each file's format is detected from its content, and the file is accepted or rejected as a whole: it must be exactly
    one array of objects, or have one object on every non-blank line. Both formats are read in parallel. Fields are
    matched by name, and missing fields are null. ``record_id`` is ordered by file name and position. A missing folder
    reads as empty. In an output folder written by this library, only the active exports are read.

    The part files of such an export are treated as ``<export name>.json``. ``repo_id`` comes from a partition folder
    ``repo_id=<number>`` or from the record. If neither has it and ``repos`` is given, the file is assigned to the
    source whose ``outfile_basename`` is the longest prefix of its name.
    """
    records, rejected = read_records(spark, _get_active_paths(spark, folder), repos)
    return (
        number_rows(records, READ_ORDER_COLUMNS, "record_id")[0].select(
            *STORED_SIGHTINGS.names
        ),
        rejected,
    )


def read_history_files(
    spark: SparkSession, folder: str, repos: DataFrame | None = None
) -> DataFrame:
    """Return the records from ``scan_history_files``. Raise on a malformed file to avoid silently losing history."""
    records, rejected = scan_history_files(spark, folder, repos)
    raise_on_rejected_files(rejected)
    return records


def raise_on_rejected_files(rejected: DataFrame) -> None:
    """Raise an error that names one of the rejected files, if there are any."""
    if rejected_file := rejected.first():
        raise ValueError(
            f"{rejected_file.file_path} is neither one JSON array of records nor one record per line."
        )


def read_records(
    spark: SparkSession, paths: Sequence[str], repos: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the records of the valid files under ``paths``, with ``READ_ORDER_COLUMNS``, and the rejected files."""
    if not paths:
        empty_df = storage.empty_table(spark, STORED_SIGHTINGS).withColumnRenamed(
            "record_id", "position"
        )
        return empty_df.withColumn("file_path", F.lit("")), storage.empty_table(
            spark, _REJECTED_SCHEMA
        )
    reader = spark.read.options(pathGlobFilter="*.json", recursiveFileLookup=True)
    with few_listing_tasks(spark):
        text = reader.text(storage.escape_glob_paths(paths), lineSep=RECORD_END)
    parsed = storage.materialize(_parse_records(split_records(text)))
    files = storage.materialize(_validate_files(parsed, repos))
    records = (
        join_skewed(
            parsed.filter("record IS NOT NULL"),
            broadcast_if_small(files.filter("is_sound")),
            ["file_path"],
        )
        .selectExpr("* EXCEPT (record)", "record.*")
        .withColumns({name: F.col(name).try_cast("int") for name in _TIMEZONE_COLUMNS})
        .withColumn("repo_id", F.coalesce("folder_owner", "repo_id", "name_owner"))
    )
    rejected = files.filter("NOT is_sound").withColumn(
        "repo_id", F.coalesce("folder_owner", "name_owner")
    )
    return records.select(*READ_ORDER_COLUMNS, *_RECORD_SCHEMA.names), rejected.select(
        *_REJECTED_SCHEMA.names
    )


def _get_active_paths(spark: SparkSession, folder: str) -> list[str]:
    names = storage.list_child_names(spark, folder)
    output_folder = OutputFolder(spark, folder)
    if not any(map(RUN_NAME_PATTERN.fullmatch, names)) or not get_last_finished_run(
        spark, folder
    ):
        return [folder] if names else []
    non_run_paths = [
        f"{folder}/{name}"
        for name in names
        if not (RUN_NAME_PATTERN.fullmatch(name) or name.startswith(("_", ".")))
    ]
    return non_run_paths + output_folder.piece_paths()


def _parse_records(fragments: DataFrame) -> DataFrame:
    """Parse each fragment's ``record`` and flag whether it is valid at its position in an array and in JSON Lines."""
    prefix, body, is_first, is_last = map(
        F.col, ("lead", "body", "is_first", "is_last")
    )

    def prefix_matches(*tokens: str) -> Column:
        return prefix.rlike(JSON_WHITESPACE_PATTERN.join([r"\A", *tokens, r"\z"]))

    parsed = (
        fragments.withColumn("lead", F.substring_index("text", "{", 1))
        .withColumn("body", F.substr("text", F.length(prefix) + 1))
        .withColumn("record", evaluate_once(parse_strict_json(body, _RECORD_SCHEMA)))
    )
    has_record = F.isnotnull("record")
    is_trailer = is_last & (body == "")
    is_array_element = (
        F.when(is_first, prefix_matches(r"\[")).otherwise(prefix_matches(","))
        & has_record
        & ~is_last
    )
    is_array_end = (
        F.when(is_first, prefix_matches(r"\[", r"\]")).otherwise(prefix_matches(r"\]"))
        & is_trailer
    )
    is_json_line = (
        has_record & ~body.contains("\n") & (is_first | prefix.contains("\n"))
    )
    checks = {
        "fits_array": is_array_element | is_array_end,
        "fits_lines": prefix_matches() & (is_json_line | is_trailer),
    }
    return parsed.select(
        "file_path",
        "position",
        "record",
        *(checks[name].eqNullSafe(True).alias(name) for name in checks),
    )


def _validate_files(parsed: DataFrame, repos: DataFrame | None) -> DataFrame:
    """Return each file's name, its validity (``is_sound``), and the repo IDs inferred from its folder and its name."""
    export_name = F.try_url_decode(
        F.translate(F.regexp_extract("file_path", _EXPORT_PART_PATTERN, 1), "~", "%")
    )
    file_name = F.when(
        export_name != "", F.concat(export_name, F.lit(".json"))
    ).otherwise(F.substring_index("file_path", "/", -1))
    folder_repo_id = F.regexp_extract(
        "file_path", ".*/repo_id=(-?[0-9]+)/", 1
    ).try_cast("long")
    files = parsed.groupBy("file_path").agg(
        F.expr("bool_and(fits_array) OR bool_and(fits_lines) AS is_sound")
    )
    files = files.withColumns({"file_name": file_name, "folder_owner": folder_repo_id})
    if repos is None:
        return files.withColumn("name_owner", F.lit(None).cast("long"))
    # Explode each name into its prefixes to turn the prefix match into an equi-join.
    prefixes = files.selectExpr(
        "file_path", "file_name", "explode(sequence(1, length(file_name))) AS width"
    )
    matches = prefixes.join(repos, F.expr("left(file_name, width) = outfile_basename"))
    matches = matches.selectExpr("file_path", "width", "repo_id AS name_owner")
    longest_matches = first_per_key(
        matches, ["file_path"], [-F.col("width"), "name_owner"]
    ).drop("width")
    return files.join(longest_matches, "file_path", "left")
