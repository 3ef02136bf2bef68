"""Parse and validate exploit-module catalogs, and extract each module's references.

A catalog is a JSON object that maps module keys to records. It occupies one input row or, if it was read from a
large file, is split by key across several rows with the same ``catalog_id``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType

from flawtrail.functions.dates import (
    epoch_day,
    parse_day,
    parse_spaced_instant,
    utc_text,
)
from flawtrail.functions.ids import VULNERABILITY_IDS
from flawtrail.functions.text import evaluate_once, parse_strict_json, squeeze_space
from flawtrail.sources.schemas import MODULE_RECORD

CATALOG_HEADER = ["catalog_id", "repo_id", "fetched_at"]
MENTION_FIELDS = ["reference", "disclosure_date", "mod_time", "path", "description"]
PROBLEM_FIELDS = ["catalog_id", "module_key", "field", "problem"]

# Report lookback windows, in days.
ALL_TIME = 0
TODAY = 1
THIS_WEEK = 7

_DATE_PARSERS = {"disclosure_date": parse_day, "mod_time": parse_spaced_instant}


def parse_catalogs(
    catalogs: DataFrame, record_type: DataType = MODULE_RECORD
) -> DataFrame:
    """Add ``modules``, an array of (``module_key``, ``record``) that is null if the catalog cannot be parsed.

    Duplicate keys keep their last record. Sorting the keys within the row deduplicates them without a shuffle.
    """
    entries = F.map_entries(
        parse_strict_json(F.col("json_text"), MapType(StringType(), record_type))
    )
    key_positions = F.expr(
        "sort_array(transform(entries, (entry, position) -> struct(entry.key, position)))"
    )
    deduplicated_modules = F.expr(
        "transform(filter(places, (place, i) -> place.key IS DISTINCT FROM get(places, i + 1).key), "
        "place -> struct(place.key AS module_key, entries[place.position].value AS record))"
    )
    return (
        catalogs.select("*", evaluate_once(entries).alias("entries"))
        .select("*", evaluate_once(key_positions).alias("places"))
        .select(*catalogs.columns, evaluate_once(deduplicated_modules).alias("modules"))
    )


def explode_modules(parsed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``parse_catalogs`` output into one typed row per module; invalid dates and missing fields are null.

    With ``keep_empty``, a parseable catalog with no modules produces one row with a null ``module_key``.
    """
    unnest = F.inline_outer if keep_empty else F.inline
    modules = parsed.filter("modules IS NOT NULL").select(
        *CATALOG_HEADER, unnest("modules")
    )
    return modules.select(
        "catalog_id",
        "module_key",
        "repo_id",
        "fetched_at",
        "record.name",
        "record.fullname",
        "record.path",
        "record.description",
        *(
            parse(F.col(f"record.{field}")).alias(field)
            for field, parse in _DATE_PARSERS.items()
        ),
        F.col("record.references").alias("refs"),
    )


def module_records(catalogs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one typed row per module in every parseable catalog."""
    return explode_modules(parse_catalogs(catalogs), keep_empty)


def listed_ids() -> Column:
    """Extract the sorted, distinct normalized IDs from a module record's ``refs``."""
    return VULNERABILITY_IDS.find_in_each(F.col("refs"))


def _parse_raw_records(catalogs: DataFrame) -> DataFrame:
    """Return one row per module with string fields and ``problems``; a catalog with no modules also produces one row.

    Records are parsed as maps here because structs cannot distinguish a missing field from a JSON null.
    """
    parsed = parse_catalogs(catalogs, MapType(StringType(), StringType()))
    flagged = parsed.withColumn("unreadable", F.isnull("modules"))
    modules = flagged.select(*CATALOG_HEADER, "unreadable", F.inline_outer("modules"))
    last_value = "get(reverse(map_values(record)), int(array_position(reverse(map_keys(record)), '{0}')) - 1) AS `{0}`"
    fields = modules.selectExpr("*", *map(last_value.format, MODULE_RECORD.names))

    def flag_problem(
        condition: Column, problem: str, field: str | None = None
    ) -> Column:
        return F.when(
            condition,
            F.struct(
                F.lit(field).cast("string").alias("field"),
                F.lit(problem).alias("problem"),
            ),
        )

    dates = {field: parse(F.col(field)) for field, parse in _DATE_PARSERS.items()}
    record_keys = F.when(
        F.isnotnull("module_key"), F.coalesce(F.map_keys("record"), F.array())
    )
    problems = F.array(
        flag_problem(F.col("unreadable"), "unreadable_catalog"),
        *(
            flag_problem(~F.array_contains(record_keys, field), "missing_field", field)
            for field in MODULE_RECORD.names
        ),
        *(
            flag_problem(F.isnotnull(field) & dates[field].isNull(), "bad_date", field)
            for field in dates
        ),
    )
    return fields.withColumn("problems", F.array_compact(problems)).drop(
        "record", "unreadable"
    )


def catalog_problems(catalogs: DataFrame) -> DataFrame:
    """Return one row per validation problem: ``unreadable_catalog``, ``missing_field`` or ``bad_date``."""
    problems = _parse_raw_records(catalogs).select(
        "catalog_id", "module_key", F.inline_outer("problems")
    )
    return problems.filter("problem IS NOT NULL")


def problem_counts(problems: DataFrame) -> DataFrame:
    """Aggregate ``catalog_problems`` by catalog: an unreadable flag and counts of incomplete records and bad dates."""
    return problems.groupBy("catalog_id").agg(
        F.expr("bool_or(problem = 'unreadable_catalog') AS unreadable"),
        F.expr(
            "count(DISTINCT module_key) FILTER (WHERE problem = 'missing_field') AS incomplete_records"
        ),
        F.expr("count_if(problem = 'bad_date') AS bad_dates"),
    )


def mentions_and_problems(catalogs: DataFrame) -> DataFrame:
    """Parse each catalog once and return both its ``catalog_problems`` rows and its mentions (null ``problem``).

    There is one mention per module and reference, covering both the raw reference and each normalized ID in it. Modules
    that differ only by name produce identical rows; the same module under two keys is deduplicated.
    """
    references = F.from_json("references", MODULE_RECORD["references"].dataType)
    modules = _parse_raw_records(catalogs).select(
        "*", evaluate_once(references).alias("refs")
    )
    modules = modules.withColumns(
        {
            **{field: parse(F.col(field)) for field, parse in _DATE_PARSERS.items()},
            "description": squeeze_space(F.col("description")),
            "refs": F.array_union(
                F.coalesce(F.array_compact("refs"), F.array()), listed_ids()
            ),
        }
    )
    mentions = "transform(refs, ref -> struct(ref AS reference, NULL AS fault))"
    problems = "transform(problems, own -> struct(NULL AS reference, own AS fault))"
    # Use inline_outer so that Spark does not evaluate the array a second time to filter out empty arrays.
    exploded = (
        modules.selectExpr("*", f"inline_outer(concat({mentions}, {problems}))")
        .filter("reference IS NOT NULL OR fault IS NOT NULL")
        .select("*", "fault.*")
        .withColumn("module_key", F.expr("if(problem IS NULL, NULL, module_key)"))
    )
    columns = [*PROBLEM_FIELDS, "fetched_at", *MENTION_FIELDS]
    return exploded.select(*columns, "name", "fullname").distinct().select(*columns)


def filter_cve_mentions(mentions: DataFrame) -> DataFrame:
    """Keep module mentions whose reference starts with ``CVE-`` (case-insensitive)."""
    return mentions.filter("startswith(lower(reference), 'cve-')")


def filter_recently_changed(
    mentions: DataFrame, days: int, as_of: date | None = None
) -> DataFrame:
    """Keep mentions of modules modified since UTC midnight ``days`` before ``as_of`` (default: the fetch date).

    Returns all mentions if ``days`` is 0 or less.
    """
    as_of_day = F.unix_date(F.lit(as_of)) if as_of else epoch_day("fetched_at")
    return (
        mentions.filter(epoch_day("mod_time") >= as_of_day - days)
        if days > 0
        else mentions
    )


def build_report_records(
    mentions: DataFrame, days: int = THIS_WEEK, as_of: date | None = None
) -> DataFrame:
    """Return the CVEs of recently changed modules, numbered within each catalog and formatted as report strings.

    Each window partition holds only the recent CVEs of one catalog.
    """
    sort_cols = map(
        F.asc_nulls_last,
        ["mod_time", "reference", "path", "description", "disclosure_date"],
    )
    record_no = F.row_number().over(
        Window.partitionBy("catalog_id").orderBy(*sort_cols)
    )
    return filter_cve_mentions(filter_recently_changed(mentions, days, as_of)).select(
        "catalog_id",
        record_no.cast("long").alias("record_no"),
        "reference",
        F.coalesce(utc_text("disclosure_date"), F.lit("NaT")).alias("disclosure_date"),
        F.concat(utc_text("mod_time"), F.lit("+00:00")).alias("mod_time"),
        "path",
        "description",
    )


def build_report_lines(records: DataFrame) -> DataFrame:
    """Unpivot ``build_report_records`` output into rows with an uppercase ``field`` name and its ``value``."""
    lines = records.unpivot(
        ["catalog_id", "record_no"], MENTION_FIELDS, "field", "value"
    )
    return lines.withColumn("field", F.upper("field"))


def format_report_paragraph() -> Column:
    """Format a ``build_report_records`` row as text, with one line per field: its padded name, a tab and its value."""
    lines = (
        F.concat_ws("", F.lit(f"{field.upper():<20}\t"), field)
        for field in MENTION_FIELDS
    )
    return F.concat_ws("\n", *lines, F.lit(""))
