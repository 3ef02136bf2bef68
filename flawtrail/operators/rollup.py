"""Roll up stored sightings to the earliest commit for each ID and project."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.functions.dates import add_seconds
from flawtrail.functions.ids import reference_type
from flawtrail.functions.paths import is_index_file
from flawtrail.operators.skew import first_per_key, nulls_last

ROLLUP_COLUMNS = [
    "reference",
    "min_date",
    "reftype",
    "fpath",
    "project_name",
    "data_source",
    "hash",
    "msg",
    "author_name",
    "author_email",
    "author_date",
    "committer_name",
    "committer_email",
    "committer_date",
]


def shift_timezones(sightings: DataFrame) -> DataFrame:
    """Apply the timezone offsets to the author and committer dates, and set ``min_date`` to the earlier of the two.

    Offsets are in seconds and are added with their stored sign. A null offset is treated as zero.
    """
    shifted_dates = {
        f"{role}_date": add_seconds(
            f"{role}_date", F.coalesce(f"{role}_timezone", F.lit(0))
        )
        for role in ("author", "committer")
    }
    return (
        sightings.withColumns(shifted_dates)
        .withColumn("min_date", F.least("author_date", "committer_date"))
        .drop("author_timezone", "committer_timezone")
    )


def rollup_by_commit(sightings: DataFrame) -> DataFrame:
    """Aggregate to one row per ID and hash across forks, with sorted paths. Matches in index files are dropped.

    Every other column takes its first non-null value, so later records fill nulls in earlier ones. Stored records
    are ordered by ``record_id``. Mined sightings lack that column and are ordered by repository and path.
    """
    valid_sightings = sightings.filter(
        "reference IS NOT NULL AND hash IS NOT NULL"
    ).filter(~is_index_file("fpath"))
    order = (
        "record_id" if "record_id" in sightings.columns else "struct(repo_id, fpath)"
    )
    first_non_null_cols = [
        F.expr(f"min_by({column}, if({column} IS NULL, NULL, {order})) AS {column}")
        for column in ROLLUP_COLUMNS
        if column not in ("reference", "hash", "reftype", "fpath")
    ]
    paths = F.sort_array(F.collect_set("fpath")).alias("fpath")
    return (
        shift_timezones(valid_sightings)
        .groupBy("hash", "reference")
        .agg(paths, *first_non_null_cols)
    )


def rollup_by_project(sightings: DataFrame) -> DataFrame:
    """Return the earliest ``rollup_by_commit`` row for each ID and project name, with the ID's ``reftype``."""
    keys = ["reference", "project_name"]
    order = [*nulls_last("min_date"), "hash"]
    earliest = first_per_key(rollup_by_commit(sightings), keys, order)
    return earliest.withColumn("reftype", reference_type("reference")).select(
        *ROLLUP_COLUMNS
    )


def filter_by_reftype(rollup: DataFrame, reftype: str) -> DataFrame:
    """Return the rollup rows with the given reference type."""
    return rollup.filter(F.col("reftype") == reftype)


def get_earliest_commits(rollup: DataFrame) -> DataFrame:
    """Return the earliest-authored ``rollup_by_project`` row for each ID, with the ID's project count."""
    commits = rollup.select("reference", "hash", "project_name", "author_date")
    return first_per_key(
        commits,
        ["reference"],
        [*nulls_last("author_date"), "hash"],
        projects=F.count("*"),
    )
