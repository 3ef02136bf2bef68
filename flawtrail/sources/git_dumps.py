"""Parse raw ``git log`` output into rows without an intermediate exporter.

Run ``DUMP_COMMAND`` in each clone and save its output as ``<repo_id>.<dump_no>.log``. For an incremental dump, append
``--not`` and the tip commits of the previous one. Spark splits dumps at commit boundaries, so a dump of any size is
parsed in parallel during the scan.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flawtrail.functions.paths import last_segment
from flawtrail.functions.text import evaluate_once
from flawtrail.operators.skew import broadcast_if_small
from flawtrail.sources.files import source_name, source_path
from flawtrail.sources.schemas import GIT_DUMPS
from flawtrail.storage import materialize

DUMP_COMMAND = (
    "git log --all --reverse --date-order --format=raw --decorate=full --patch -M "
    "--src-prefix=a/ --dst-prefix=b/ --no-color --no-ext-diff --no-textconv --no-notes --no-show-signature"
)
DUMP_KEY = ["repo_id", "dump_no"]
PAGE_KEY = [*DUMP_KEY, "page_no"]
ENTRY_KEY = [*PAGE_KEY, "entry_no"]

_ROLES = ("author", "committer")
_COMMIT_LINE_PATTERN = r"\Acommit ([0-9a-f]{40})(?: \(([^\n]*)\))?(?![^\n])"
_PERSON_LINE_PATTERN = (
    r"\n{} (?:([^\n]*) )?<([^<>\n]*)> (-?[0-9]{{1,11}}) ([+-][0-9]{{4}})(?![^\n])"
)
# The backslash escape letters used in quoted paths, and the characters they represent.
_ESCAPE_LETTERS = "abfnrtv"
_ESCAPED = "\a\b\f\n\r\t\v"


def extract_repo_id(path: Column) -> Column:
    """Extract the ``repo_id`` prefix from a dump file's name."""
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1).try_cast("long")


def read_dump_files(
    spark: SparkSession, path: str | list[str], repos: DataFrame
) -> DataFrame:
    """Read the dump files of the sources in ``repos`` as a ``git_dumps`` table, with one page per entry.

    A file named just ``<repo_id>.log`` uses its modification time as ``dump_no``. Page numbers do not depend on how
    the file is split. An entry that was truncated when first read gets a slightly lower page number once it is
    complete, so the complete entry supersedes the truncated one.
    """
    modified_at = F.col("_metadata.file_modification_time")
    explicit_dump_no = F.get(F.split(source_name(), "[.]"), 1).try_cast("long")
    pages = spark.read.text(path, lineSep="\ncommit ").select(
        extract_repo_id(source_path()).alias("repo_id"),
        F.coalesce(explicit_dump_no, F.unix_millis(modified_at)).alias("dump_no"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        modified_at.alias("dumped_at"),
        F.regexp_replace("value", r"\A(?!commit )", "commit ").alias("dump_text"),
    )
    pages = materialize(pages)
    split_key = [*DUMP_KEY, "split"]
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy(*DUMP_KEY).orderBy("split")
    )
    offsets = pages.groupBy(*split_key).agg(
        (cumulative_count - F.max("row")).alias("shift")
    )
    offsets = materialize(offsets.join(repos, "repo_id"))
    page_no = F.expr("shiftleft(row + shift, 31) - octet_length(dump_text)")
    return (
        pages.join(broadcast_if_small(offsets), split_key)
        .withColumn("page_no", page_no)
        .select(*GIT_DUMPS.names)
    )


def parse_entries(pages: DataFrame) -> DataFrame:
    """Parse pages into one row per entry, with its commit fields and ``refs``. Pages are not deduplicated.

    An entry without well-formed commit, author and committer lines keeps its full text in ``rejected_text``.
    """
    exploded = F.posexplode(
        F.split(F.concat(F.lit("\n"), "dump_text"), "\n(?=commit )")
    ).alias("entry_no", "entry")
    entries = pages.select("*", exploded).filter("entry_no > 0").drop("dump_text")
    entries = entries.select(
        "*", evaluate_once(F.substring_index("entry", "\n\n", 1)).alias("header")
    )
    header, entry = F.col("header"), F.col("entry")
    is_valid = header.rlike(_COMMIT_LINE_PATTERN)
    for role in _ROLES:
        is_valid &= header.rlike(_PERSON_LINE_PATTERN.format(role))
    parents = F.regexp_extract_all(
        header, F.lit(r"\nparent ([0-9a-f]{40})(?![^\n])"), 1
    )
    message_block = F.substr(
        F.substring_index(entry, "\ndiff --git ", 1), F.length(header) + 1
    )
    return entries.select(
        *ENTRY_KEY,
        F.when(~is_valid, entry).alias("rejected_text"),
        F.regexp_extract(header, _COMMIT_LINE_PATTERN, 1).alias("hash"),
        F.array_remove(
            F.split(F.regexp_extract(header, _COMMIT_LINE_PATTERN, 2), ", | -> "), ""
        ).alias("refs"),
        F.array_join(
            F.regexp_extract_all(message_block, F.lit(r"\n    ([^\n]*)"), 1), "\n"
        ).alias("msg"),
        *(column for role in _ROLES for column in _parse_person(header, role)),
        (F.size(parents) > 1).alias("merge"),
        F.transform(
            _split_after_marker(entry, "\ndiff --git "), _parse_modification
        ).alias("modifications"),
        parents.alias("parents"),
        last_segment("repo_path").alias("project_name"),
        F.rtrim("repo_path", F.lit("/")).alias("project_path"),
        F.col("dumped_at").alias("exported_at"),
        F.col("clone_url").alias("data_source"),
    )


def _parse_person(header: Column, role: str) -> list[Column]:
    """Parse the author's or committer's name, email, timestamp and timezone offset in seconds west of UTC."""
    name, email, seconds, zone = (
        F.regexp_extract(header, _PERSON_LINE_PATTERN.format(role), group)
        for group in (1, 2, 3, 4)
    )
    offset_hhmm = zone.try_cast("int")
    return [
        F.struct(name.alias("name"), email.alias("email")).alias(role),
        F.timestamp_seconds(seconds.try_cast("long")).alias(f"{role}_date"),
        (-(offset_hhmm / 100).cast("int") * 3600 - offset_hhmm % 100 * 60).alias(
            f"{role}_timezone"
        ),
    ]


def _split_after_marker(text: Column, marker: str) -> Column:
    return F.filter(F.split(text, marker), lambda part, index: index > 0)


def _lines(section: Column, sign: str) -> Column:
    """Extract added (``+``) or deleted (``-``) lines, numbered from each hunk header and counting context lines."""

    def number_lines(hunk: Column) -> Column:
        lines = F.regexp_extract_all(hunk["text"], F.lit(rf"\n([ {sign}][^\n]*)"), 1)
        return F.array_compact(
            F.transform(
                lines,
                lambda line, index: parse_changed_line(line, hunk["start"] + index),
            )
        )

    def parse_changed_line(line: Column, line_no: Column) -> Column:
        return F.when(
            line.startswith(sign),
            F.struct(line_no.alias("line_no"), F.substr(line, F.lit(2)).alias("text")),
        )

    def parse_hunk(text: Column) -> Column:
        start = F.regexp_extract(text, f"[{sign}]([0-9]+)", 1).try_cast("int")
        return F.struct(start.alias("start"), text.alias("text"))

    return F.flatten(
        F.transform(
            F.transform(_split_after_marker(section, "\n@@ "), parse_hunk), number_lines
        )
    )


def _unquote_path(path: Column) -> Column:
    """Unquote a git path, decoding the backslash and octal escapes used for special characters."""

    def to_hex(token: Column) -> Column:
        escaped = F.substr(token, F.lit(2))
        return (
            F.when(~token.startswith("\\"), F.hex(token))
            .when(F.length(escaped) == 3, F.lpad(F.conv(escaped, 8, 16), 2, "0"))
            .otherwise(F.hex(F.translate(escaped, _ESCAPE_LETTERS, _ESCAPED)))
        )

    tokens = F.regexp_extract_all(
        F.substr(path, F.lit(2), F.length(path) - 2), F.lit(r"\\[0-7]{3}|\\.|[^\\]+"), 0
    )
    decoded = F.make_valid_utf8(
        F.unhex(F.array_join(F.transform(tokens, to_hex), "")).cast("string")
    )
    return F.when(path.startswith('"'), decoded).otherwise(path)


def _parse_modification(section: Column) -> Column:
    header = F.substring_index(section, "\n@@ ", 1)
    # Unless the file was renamed, the section's first line contains the same path twice.
    paths_line = F.substring_index(section, "\n", 1)
    default_path = F.regexp_replace(
        F.left(paths_line, (F.length(paths_line) / 2).cast("int")), r'\A("?)a/', "$1"
    )

    def extract_path(direction: str) -> Column:
        rename_paths = F.regexp_extract_all(
            header, F.lit(rf"\nrename {direction} ([^\n]*)"), 1
        )
        return F.get(
            F.transform(
                F.array(F.coalesce(F.get(rename_paths, 0), default_path)), _unquote_path
            ),
            0,
        )

    change_type = (
        F.when(header.contains("\nnew file mode "), "ADD")
        .when(header.contains("\ndeleted file mode "), "DELETE")
        .when(header.contains("\nrename from "), "RENAME")
        .otherwise("MODIFY")
    )
    return F.struct(
        F.when(change_type != "ADD", extract_path("from")).alias("old_path"),
        F.when(change_type != "DELETE", extract_path("to")).alias("new_path"),
        change_type.alias("change_type"),
        _lines(section, "+").alias("added"),
        _lines(section, "-").alias("deleted"),
    )
