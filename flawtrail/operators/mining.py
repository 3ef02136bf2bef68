"""Find IDs in commits.

Diffs make up nearly all of the data and matches are rare, so every operator here searches in the scan stage and
shuffles only the matches. Redelivered commits are deduplicated after the search, on those narrow rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawtrail.functions.ids import (
    VULNERABILITY_IDS,
    IdPattern,
    is_advisory_link,
    normalize_id,
    reference_type,
)
from flawtrail.functions.text import evaluate_once
from flawtrail.operators.skew import join_skewed, join_static
from flawtrail.sources.schemas import FINDINGS, SIGHTINGS

COMMIT_KEY = ["repo_id", "hash"]
MENTION_KEY = [*COMMIT_KEY, "reference", "fpath"]
# Sentinel ``fpath`` value for mentions in the commit message.
MESSAGE_PATH = "COMMIT_MSG"

# Search locations, as arrays of (path, lines). Selecting only these fields prunes deleted lines from the scan.
_MESSAGE = f"array(struct('{MESSAGE_PATH}' AS new_path, array(struct(int(NULL) AS line_no, msg AS text)) AS added))"
ADDED_LINES = (
    "coalesce(arrays_zip(modifications.new_path, modifications.added), array())"
)
_LOCATIONS = f"concat({_MESSAGE}, {ADDED_LINES})"

# Commit columns copied to sightings and to findings, respectively.
_HEADER_COLUMNS = [
    name for name in SIGHTINGS.names if name not in (*MENTION_KEY, "data_source")
]
_ATTRIBUTE_COLUMNS = [
    name for name in FINDINGS.names if name not in (*MENTION_KEY, "in_message")
]


def line_texts(kind: str) -> Column:
    """Return the text of all ``added`` or ``deleted`` lines of a commit as one array."""
    return F.expr(f"flatten(array_compact(modifications.{kind})).text")


def explode_search_texts(commits: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return one row per message and added line, with ``extra_columns``, ``fpath``, ``line_no`` and ``text``.

    ``place_no`` and ``text_no`` give the position in the commit, which distinguishes identical lines from duplicate
    deliveries.
    """
    locations = commits.select(
        *extra_columns, F.posexplode(F.expr(_LOCATIONS)).alias("place_no", "place")
    )
    passthrough_columns = locations.columns[:-1]
    # Unpack the struct first; otherwise each exploded line would carry its whole file just to access the path.
    files = locations.selectExpr(
        *passthrough_columns, "inline(array(place)) AS (fpath, added)"
    )
    lines = files.selectExpr(
        *passthrough_columns, "fpath", "posexplode(added) AS (text_no, line)"
    )
    return lines.select(
        *passthrough_columns, "fpath", "text_no", "line.line_no", "line.text"
    )


def extract_matches(
    texts: DataFrame, pattern: IdPattern = VULNERABILITY_IDS
) -> DataFrame:
    """Replace the ``text`` column of any DataFrame with one row per match: ``match_no``, ``raw_id``, ``reference``."""
    text = F.col("text")
    return (
        texts.filter(pattern.may_occur_in(text))
        .select("*", F.posexplode(pattern.extract(text)).alias("match_no", "raw_id"))
        .withColumns(
            {
                "match_no": F.expr("match_no + 1"),
                "reference": pattern.normalize(F.col("raw_id")),
            }
        )
        .drop("text")
    )


def occurrences(
    commits: DataFrame,
    *extra_columns: Column | str,
    pattern: IdPattern = VULNERABILITY_IDS,
) -> DataFrame:
    """Return every match with its position, commit key and ``extra_columns``, including duplicate deliveries."""
    return extract_matches(
        explode_search_texts(commits, *COMMIT_KEY, *extra_columns), pattern
    )


def findings(commits: DataFrame, pattern: IdPattern = VULNERABILITY_IDS) -> DataFrame:
    """Build the narrow fact table used by all analyses: mentions with their commit's sequence number and dates.

    A mention appears once per match and delivery. Keeping duplicates avoids a shuffle, and most analyses compute
    minima or distinct counts anyway. Columns that an analysis does not use are pruned from the scan.
    """
    matches = occurrences(
        flatten_author_and_committer(commits), *_ATTRIBUTE_COLUMNS, pattern=pattern
    )
    return matches.withColumn("in_message", F.expr("place_no = 0")).select(
        *FINDINGS.names
    )


def filter_file_findings(findings_df: DataFrame) -> DataFrame:
    """Keep the findings in the added lines of files with a non-null path."""
    return findings_df.filter("NOT in_message AND fpath IS NOT NULL")


def deduplicate_commit_matches(matches: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the commit key and ``columns`` of each match, deduplicated across deliveries of a commit."""
    position_columns = ["place_no", "text_no", "match_no"]
    return (
        matches.select(*COMMIT_KEY, *position_columns, *columns)
        .distinct()
        .drop("place_no", "text_no")
    )


def extract_raw_matches(commits: DataFrame) -> DataFrame:
    """Return every ID as written, with its file path, line number and match number within the text."""
    matches = deduplicate_commit_matches(
        occurrences(commits), "fpath", "line_no", "raw_id"
    )
    return matches.select(*COMMIT_KEY, "fpath", "line_no", "match_no", "raw_id")


def count_id_variants(commits: DataFrame) -> DataFrame:
    """Return each distinct spelling of an ID with its normalized form, type and occurrence count."""
    variant_counts = (
        deduplicate_commit_matches(occurrences(commits), "raw_id")
        .groupBy("raw_id")
        .count()
    )
    return variant_counts.withColumn("reference", normalize_id(F.col("raw_id"))).select(
        "raw_id",
        "reference",
        reference_type("reference").alias("reftype"),
        F.col("count").alias("occurrences"),
    )


def mentions(findings_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per commit, normalized ID and path, with ``extra_columns`` and the ID's ``reftype``."""
    return (
        findings_df.select(*MENTION_KEY, *extra_columns)
        .distinct()
        .withColumn("reftype", reference_type("reference"))
    )


def extract_advisory_links(texts: DataFrame) -> DataFrame:
    """Extract advisory links from the output of ``explode_search_texts`` and resolve them to IDs."""
    links = extract_matches(texts).filter(is_advisory_link(F.col("raw_id")))
    return links.select(*COMMIT_KEY, "fpath", "reference").distinct()


def find_commits_with_mentions(
    commits: DataFrame, *extra_columns: str, pattern: IdPattern = VULNERABILITY_IDS
) -> DataFrame:
    """Return one row per commit that has a mention, with its (``reference``, ``fpath``) pairs in a ``mentions`` array.

    Also supports streaming input, where the state holds one key per matching commit.
    """

    def extract_mentions(location: Column) -> Column:
        return F.transform(
            pattern.find_in_each(location["added"]["text"]),
            lambda reference: F.struct(
                reference.alias("reference"), location["new_path"].alias("fpath")
            ),
        )

    sorted_mentions = F.sort_array(
        F.flatten(F.transform(F.expr(_LOCATIONS), extract_mentions))
    )
    matched_commits = commits.select(
        *COMMIT_KEY, *extra_columns, evaluate_once(sorted_mentions).alias("mentions")
    ).filter("size(mentions) > 0")
    # Deduplicate by comparing adjacent elements, because array_distinct takes quadratic time on structs.
    distinct_mentions = F.expr(
        "filter(mentions, (mention, i) -> mention IS DISTINCT FROM get(mentions, i - 1))"
    )
    return matched_commits.withColumn("mentions", distinct_mentions).dropDuplicates(
        COMMIT_KEY
    )


def flatten_author_and_committer(commits: DataFrame) -> DataFrame:
    """Replace the ``author`` and ``committer`` structs with flat name and email columns."""
    roles = ("author", "committer")
    flat_columns = {
        f"{role}_{field}": F.col(f"{role}.{field}")
        for role in roles
        for field in ("name", "email")
    }
    return commits.withColumns(flat_columns).drop(*roles)


def sightings(
    commits: DataFrame, repos: DataFrame | None, pattern: IdPattern = VULNERABILITY_IDS
) -> DataFrame:
    """Return the mentions in the configured sources, each with its commit's columns and its source's ``data_source``.

    Commit columns are passed through the search, so commits are read once and not joined back. ``commits`` may be a
    stream, whose state then holds only the keys. If ``repos`` is None, ``commits`` must have a ``data_source`` column.
    """
    if repos is None:
        matches = occurrences(
            flatten_author_and_committer(commits),
            *_HEADER_COLUMNS,
            "data_source",
            pattern=pattern,
        )
        return matches.select(*SIGHTINGS.names).distinct()
    matches = occurrences(
        flatten_author_and_committer(commits), *_HEADER_COLUMNS, pattern=pattern
    ).select(*MENTION_KEY, *_HEADER_COLUMNS)
    sources = repos.selectExpr("repo_id", "clone_url AS data_source")
    if commits.isStreaming:
        enriched = join_static(
            matches.dropDuplicates(MENTION_KEY), sources, "repo_id", spread_by="hash"
        )
    else:
        enriched = join_skewed(matches.distinct(), sources, ["repo_id"])
    return enriched.select(*SIGHTINGS.names)


def commit_id_sets(commits: DataFrame) -> DataFrame:
    """Return each commit's sorted IDs: those in its message, those anywhere in it, and those only in added lines."""
    id_sets = commits.select(
        *COMMIT_KEY,
        VULNERABILITY_IDS.find(F.col("msg")).alias("msg_ids"),
        VULNERABILITY_IDS.find_in_each(line_texts("added")).alias("code_ids"),
    )
    return id_sets.distinct().selectExpr(
        *COMMIT_KEY,
        "msg_ids",
        "sort_array(array_union(msg_ids, code_ids)) AS all_ids",
        "array_except(code_ids, msg_ids) AS code_only_ids",
    )
