"""Column expressions for file paths, and the directory layout for results sharded by ID or repository."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INDEX_FOLDER = "db"
_MAX_NAME_LENGTH = 200


def has_segment(path: Column | str, segment: str) -> Column:
    """Return whether any ``/``-separated path segment equals ``segment``; false for a null path."""
    return F.coalesce(
        F.concat(F.lit("/"), path, F.lit("/")).contains(f"/{segment}/"), F.lit(False)
    )


def is_index_file(path: Column | str) -> Column:
    """Return whether the path is a generated index file, which repeats IDs in bulk and adds no information."""
    return has_segment(path, INDEX_FOLDER)


def last_segment(path: Column | str) -> Column:
    """Return the basename of a path, ignoring trailing slashes."""
    return F.substring_index(F.rtrim(path, F.lit("/")), "/", -1)


def enclosing_directories(path: Column) -> Column:
    """Every directory above a file: ``src/net/io.c`` gives ``['', 'src', 'src/net']``."""
    depths = F.sequence(F.lit(0), F.size(F.split(path, "/")) - 1)
    return F.transform(
        depths,
        lambda depth: F.call_function("substring_index", path, F.lit("/"), depth),
    )


def id_shard(reference: Column) -> Column:
    """Return an ID's shard directory, such as ``CVE/2021``, ``MS/08`` or ``BID/70``; null if it has none."""

    def extract_shard(prefix_pattern: str) -> Column:
        full_pattern = rf"(?Us)\A{prefix_pattern}.*"
        return F.when(
            reference.rlike(full_pattern),
            F.regexp_replace(reference, full_pattern, "$1/$2"),
        )

    dash_count = F.size(F.split(reference, "-")) - 1
    # CNVD candidates, marked by a "C" segment, share a shard with the confirmed entries of the same year.
    parts = F.split(
        F.regexp_replace(reference, r"\A(CNVD(?:-[^-]*)*?)-C(?=-|\z)", "$1"), "-"
    )
    return (
        F.when(reference.startswith("VU#"), extract_shard(r"(VU)#(\d\d)"))
        .when(
            dash_count > 1,
            F.array_join(F.array_remove(F.slice(parts, 1, F.size(parts) - 1), ""), "/"),
        )
        .when(
            dash_count == 1,
            F.coalesce(
                extract_shard(r"([A-Za-z]+)(\d+)-\d"),
                extract_shard(r"([A-Za-z]+)-(\d\d?)"),
            ),
        )
    )


def id_path(reference: Column, strict: bool = False) -> Column:
    """Build the path ``<shard>/<ID>``. If the ID has no shard, return null, or fail the query if ``strict`` is set."""
    shard = id_shard(reference)
    path = F.when(shard == "", reference).otherwise(
        F.concat(shard, F.lit("/"), reference)
    )
    if not strict:
        return path
    return F.coalesce(
        path,
        F.raise_error(F.format_string("No shard path for reference '%s'", reference)),
    )


def repo_id_path(repo_id: Column) -> Column:
    """Build a prefix-sharded path for a numeric ID: 90817263 gives ``90/81/72/90817263``."""
    digits = repo_id.cast("string")
    chunks = F.slice(F.regexp_extract_all(digits, F.lit("..?"), 0), 1, 3)
    return F.array_join(F.array_append(chunks, digits), "/")


def folder_name(text: Column) -> Column:
    """Encode text as an ASCII directory name that needs no escaping. Distinct inputs produce distinct names.

    Names too long for a file system are truncated and suffixed with an MD5 hash of the full text.
    """
    encoded = F.translate(
        F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")), "%", "~"
    )
    truncated_with_hash = F.concat(
        F.substring(encoded, 1, _MAX_NAME_LENGTH), F.lit("~~"), F.md5(text)
    )
    return F.when(F.length(encoded) <= _MAX_NAME_LENGTH, encoded).otherwise(
        truncated_with_hash
    )
