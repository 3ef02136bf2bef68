"""Parse text dumps of ``git log --patch`` and extract vulnerability IDs.

A dump is parsed in two ways:

* *Chunks* (the ``piece`` column) are split at every entry marker and their headers at every comma. All IDs in a chunk
  are attributed to its first file. Existing consumers of the ``parsed-<origin>`` exports rely on exactly these rows.
* *Entries* start only at the beginning of a line, allow commas in header fields, and are parsed file by file.

Pages are parsed in the scan stage. Duplicate pages are handled afterwards by deduplicating the parsed rows by position.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawtrail.functions.dates import ISO_TIMESTAMP_PATTERN
from flawtrail.functions.ids import VULNERABILITY_IDS
from flawtrail.functions.paths import last_segment
from flawtrail.functions.text import (
    SPACE_CLASS,
    evaluate_once,
    has_content,
    strip_space,
)
from flawtrail.operators.mining import extract_matches
from flawtrail.operators.skew import first_per_key, join_skewed
from flawtrail.sources.patch_dumps import ENTRY_MARKER
from flawtrail.storage import materialize

PAGE_KEY = ["repo_path", "page_no"]
HEADER_FIELDS = [
    "commit_hash",
    "committer_name",
    "author_date",
    "committer_date",
    "subject",
]

_MARKER = re.escape(ENTRY_MARKER)
_PLUS_LINE = rf"(?U)\n[{SPACE_CLASS}&&[^\n]]*+(\+[^\n]*)"
_ENTRY_HEADER = rf'(?s)\A([0-9a-f]{{40}}),(.*?),({ISO_TIMESTAMP_PATTERN}),({ISO_TIMESTAMP_PATTERN}),"(.*)"\z'
_SECTION_START = "\ndiff --git "
_STRUCTURE_LINE = r"\n(diff --git |@@|(?:\+\+\+ b/|rename to )[^\n]*)"


def _first_line(column: str) -> Column:
    return F.substring_index(column, "\n", 1)


def _split_chunks() -> Column:
    return F.split("log_text", _MARKER)


def _split_entries() -> Column:
    return F.split(F.concat(F.lit("\n"), "log_text"), "\n" + _MARKER)


def _parse_chunks(pages: DataFrame) -> DataFrame:
    chunks = pages.select(
        *PAGE_KEY, F.posexplode(_split_chunks()).alias("piece_no", "piece")
    )
    return _validate_chunks(chunks.filter(has_content(F.col("piece"))))


def _validate_chunks(chunks: DataFrame) -> DataFrame:
    """Add each chunk's ``header``, first ``+`` line and rejection ``reason``, which is null for valid chunks."""
    first_lines = F.struct(
        strip_space(_first_line("piece")).alias("header"),
        strip_space(F.regexp_extract("piece", _PLUS_LINE, 1)).alias("file_line"),
    )
    reason = """
        CASE WHEN size(parts) < 4 THEN 'short_header'
             WHEN contains(parts[2], '%aI') OR contains(parts[3], '%cI') THEN 'date_placeholder'
             WHEN file_line = '' THEN 'no_plus_lines'
             WHEN NOT (startswith(file_line, '+++') AND contains(file_line, ' ')) THEN 'no_file_header'
        END"""
    return (
        chunks.select("*", evaluate_once(first_lines).alias("first_lines"))
        .selectExpr(
            *chunks.columns, "first_lines.*", "split(first_lines.header, ',') AS parts"
        )
        .withColumn("reason", F.expr(reason))
    )


def rejected_pieces(pages: DataFrame) -> DataFrame:
    """Return the chunks that fail validation, with their ``reason``, ``header`` and full text in ``piece``."""
    return _filter_rejected_chunks(_parse_chunks(pages))


def _filter_rejected_chunks(chunks: DataFrame) -> DataFrame:
    return (
        chunks.filter("reason IS NOT NULL")
        .select(*PAGE_KEY, "piece_no", "reason", "header", "piece")
        .distinct()
    )


def _extract_chunk_matches(chunks: DataFrame) -> DataFrame:
    """Return one row per ``+`` line and distinct upper-cased match, with the chunk's header fields and first file."""
    position_cols = ["page_no", "piece_no", "plus_line_no"]
    chunks = chunks.filter("reason IS NULL").selectExpr(
        *PAGE_KEY,
        "piece_no",
        "piece",
        *(
            f"get(parts, {index}) AS {field}"
            for index, field in enumerate(HEADER_FIELDS)
        ),
        "regexp_replace(split_part(file_line, ' ', 2), '^b/', '') AS fpath",
    )
    plus_lines = F.posexplode(
        F.regexp_extract_all("piece", F.lit(_PLUS_LINE), 1)
    ).alias("plus_line_no", "text")
    return (
        extract_matches(chunks.select("*", plus_lines))
        .selectExpr(
            "repo_path",
            *position_cols,
            *HEADER_FIELDS,
            "fpath",
            "upper(raw_id) AS spelling",
            "reference",
        )
        .distinct()
        .drop(*position_cols, "spelling")
    )


def log_sightings(pages: DataFrame) -> DataFrame:
    """Return the ID matches in ``+`` lines, with the repository name and each file's creation dates."""
    return _build_sightings(_parse_chunks(pages), _parse_entries(pages))


def extract_sightings_and_rejects(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute ``log_sightings`` and ``rejected_pieces`` in one scan, materializing only the lines they need."""
    splits = F.stack(
        F.lit(2), F.lit(True), _split_chunks(), F.lit(False), _split_entries()
    ).alias("is_piece", "texts")
    segments = (
        pages.select(*PAGE_KEY, splits)
        .selectExpr(*PAGE_KEY, "is_piece", "posexplode(texts) AS (number, text)")
        .filter(has_content(F.col("text")))
        .selectExpr(
            *PAGE_KEY,
            "number",
            "if(is_piece, text, NULL) AS piece",
            "if(is_piece, NULL, text) AS entry",
        )
    )

    def prepend_header(column: str, lines: Column) -> Column:
        return F.concat(_first_line(column), F.lit("\n"), F.array_join(lines, "\n"))

    plus_lines = F.regexp_extract_all("piece", F.lit(_PLUS_LINE), 1)
    relevant_lines = F.filter(
        plus_lines,
        lambda line, index: (index == 0) | VULNERABILITY_IDS.may_occur_in(line),
    )
    chunk = F.when(F.isnotnull("reason"), F.col("piece")).otherwise(
        prepend_header("piece", relevant_lines)
    )
    entry = prepend_header(
        "entry", F.regexp_extract_all("entry", F.lit(_STRUCTURE_LINE), 1)
    )
    df = materialize(
        _validate_chunks(segments).select(
            *PAGE_KEY, "number", chunk.alias("piece"), entry.alias("entry")
        )
    )
    chunks, entries = (
        df.filter(F.isnotnull(name)).selectExpr(*PAGE_KEY, f"number AS {name}_no", name)
        for name in ("piece", "entry")
    )
    chunks = _validate_chunks(chunks)
    return _build_sightings(
        chunks, _parse_entry_headers(entries)
    ), _filter_rejected_chunks(chunks)


def _build_sightings(chunks: DataFrame, entries: DataFrame) -> DataFrame:
    creation_dates = (
        _get_file_creation_dates(entries)
        .filter("fpath <> '/dev/null'")
        .selectExpr(
            "repo_path",
            "fpath",
            "author_date AS file_author_init_date",
            "committer_date AS file_committer_init_date",
        )
    )
    return join_skewed(
        _extract_chunk_matches(chunks), creation_dates, ["repo_path", "fpath"], "left"
    ).select(
        *HEADER_FIELDS,
        "fpath",
        "file_author_init_date",
        "file_committer_init_date",
        last_segment("repo_path").alias("origin"),
        F.col("reference").alias("vul_id"),
    )


def _parse_entries(pages: DataFrame) -> DataFrame:
    return _parse_entry_headers(
        pages.select(
            *PAGE_KEY, F.posexplode(_split_entries()).alias("entry_no", "entry")
        )
    )


def _parse_entry_headers(entries: DataFrame) -> DataFrame:
    """Return the entries with a valid header, with their position, typed header fields and full text in ``entry``."""
    entries = entries.filter("entry_no > 0")
    # Extract all fields with one regex match. Newline is a safe delimiter because a line cannot contain one.
    parts = F.split(
        F.regexp_replace(_first_line("entry"), _ENTRY_HEADER, "$1\n$2\n$3\n$4\n$5"),
        "\n",
    )
    fields = [
        F.get("parts", index)
        .try_cast("timestamp" if field.endswith("_date") else "string")
        .alias(field)
        for index, field in enumerate(HEADER_FIELDS)
    ]
    return (
        entries.select("*", evaluate_once(parts).alias("parts"))
        .select("*", evaluate_once(F.struct(*fields)).alias("header"))
        .filter("header.author_date IS NOT NULL AND header.committer_date IS NOT NULL")
        .select(*entries.columns, "header.*")
    )


def log_commits(pages: DataFrame) -> DataFrame:
    """Return the typed header fields and the number of changed files for each valid entry."""
    file_count = (
        F.regexp_count("entry", F.lit(_SECTION_START)).cast("long").alias("files")
    )
    return (
        _parse_entries(pages)
        .select(*PAGE_KEY, "entry_no", *HEADER_FIELDS, file_count)
        .distinct()
    )


def _split_diff_sections(entries: DataFrame) -> DataFrame:
    """Split entries at each ``diff --git`` line and extract each section's target ``fpath`` and ``hunks``.

    Section 0 is the text before the first file. Its ``fpath`` is null, as it is for deletions and pure renames.
    """
    sections = entries.select(
        "*",
        F.posexplode(F.split("entry", _SECTION_START)).alias("section_no", "section"),
    )
    diff_header = F.substring_index("section", "\n@@", 1)
    target_path = F.get(
        F.regexp_extract_all(diff_header, F.lit(r"(?md)\n\+\+\+ b/(.*?)\t?$"), 1), 0
    )
    hunks = F.get(F.split("section", "\n@@", 2), 1)
    return sections.withColumns(
        {"fpath": F.when(F.expr("section_no > 0"), target_path), "hunks": hunks}
    )


def extract_file_occurrences(pages: DataFrame) -> DataFrame:
    """Extract all ID matches in added lines, including duplicates, with the entry header and file path."""
    added_lines = F.explode(
        F.regexp_extract_all("hunks", F.lit(r"\n(\+[^\n]*)"), 1)
    ).alias("text")
    return extract_matches(
        _split_diff_sections(_parse_entries(pages))
        .filter("fpath IS NOT NULL")
        .select("*", added_lines)
    )


def extract_file_mentions(pages: DataFrame) -> DataFrame:
    """Return the distinct IDs that each commit added to each file."""
    return (
        extract_file_occurrences(pages)
        .select("repo_path", "commit_hash", "fpath", "reference")
        .distinct()
    )


def get_file_creation_dates(pages: DataFrame) -> DataFrame:
    """Return the oldest entry that writes to, or renames a file to, each path. Logs list the newest commit first."""
    return _get_file_creation_dates(_parse_entries(pages))


def _get_file_creation_dates(entries: DataFrame) -> DataFrame:
    rename_targets = F.regexp_extract_all("section", F.lit(r"\nrename to ([^\n]*)"), 1)
    fields = ["commit_hash", "author_date", "committer_date"]
    file_changes = (
        _split_diff_sections(entries)
        .select(
            *PAGE_KEY,
            "entry_no",
            *fields,
            F.explode(F.concat(F.array("fpath"), rename_targets)).alias("fpath"),
        )
        .filter("fpath IS NOT NULL")
    )
    earliest = first_per_key(
        file_changes, ["fpath", "repo_path"], [-F.col("page_no"), -F.col("entry_no")]
    )
    return earliest.select("repo_path", "fpath", *fields)
