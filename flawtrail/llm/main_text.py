"""Extract the main text of web pages using per-host consensus.

Single-page extraction is unreliable: a long teaser or an unmarked comment thread can outscore a short article. Pages on
the same host share templates, so each page first votes for the tag-class path of its best container. Spark aggregates
the votes per host, and a second pass extracts each page's text at the consensus paths.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.llm.batches import map_slices, iter_rows
from flawtrail.llm.frames import store
from flawtrail.llm.outline import PageOutline
from flawtrail.operators.skew import broadcast_if_small, join_skewed

# Minimum fraction of a host's votes that a path needs. This limits each host to five consensus paths.
MIN_VOTE_SHARE = 0.2
_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_main_text(
    pages: DataFrame,
    min_votes: int = 2,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, the extraction ``path`` and ``by_consensus`` for each input row.

    The text has one line per block and excludes menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments. A page falls back to its own best container if it has no URL or none of its host's consensus paths, which
    need at least ``min_votes``. If its consensus paths are all empty, it uses its best container if that is marked as
    content, otherwise its best ``article`` or ``main``, and otherwise gets empty text.

    Null or empty HTML gives empty text and a null path. Duplicate rows each vote and are each returned, null ids are
    passed through, and ties between paths go to the larger hash. Pages are never truncated.
    """
    host = F.nullif(F.lower(F.regexp_extract(url_column, _HOST_PATTERN, 1)), F.lit(""))
    normalized_pages = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).alias("url"),
        F.when(host.isNotNull(), F.xxhash64(host)).alias("host"),
        F.coalesce(F.make_valid_utf8(html_column), F.lit("")).alias("html"),
    )
    pages_with_host = normalized_pages.filter("host IS NOT NULL").select("host", "html")
    consensus_paths = store(
        _select_consensus_paths(
            map_slices(
                pages_with_host, _vote_for_paths, "host long, path long", "html"
            ),
            min_votes,
        )
    )
    schema = "page_id long, url string, text string, path string, by_consensus boolean"
    return map_slices(
        normalized_pages.join(broadcast_if_small(consensus_paths), "host", "left"),
        _extract,
        schema,
        "html",
    )


def _select_consensus_paths(votes: DataFrame, min_votes: int) -> DataFrame:
    """Return each host's consensus ``paths``, sorted by descending vote count."""
    vote_counts = store(votes.groupBy("host", "path").agg(F.count("*").alias("votes")))
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    return (
        join_skewed(vote_counts, host_totals, ["host"])
        .filter(
            F.col("votes")
            >= F.greatest(F.lit(min_votes), MIN_VOTE_SHARE * F.col("turnout"))
        )
        .groupBy("host")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("votes", "path")), asc=False
            ).path.alias("paths")
        )
    )


def _vote_for_paths(batch: pa.RecordBatch) -> list[tuple]:
    return [
        (host, best.path)
        for host, html in iter_rows(batch, "host", "html")
        if (best := PageOutline(html).best())
    ]


def _extract(batch: pa.RecordBatch) -> dict:
    extractions = [
        next(_iter_extraction_candidates(PageOutline(html), paths or []))
        for html, paths in iter_rows(batch, "html", "paths")
    ]
    return {
        "page_id": batch["page_id"],
        "url": batch["url"],
        **dict(zip(("text", "path", "by_consensus"), zip(*extractions))),
    }


def _iter_extraction_candidates(
    page: PageOutline, paths: list[int]
) -> Iterator[tuple[str, str | None, bool]]:
    """Yield (text, path, by_consensus) candidates in priority order.

    The order is: non-empty consensus paths, marked content, an empty consensus path, the page's best container, and
    finally an empty result.
    """
    path_matches = [
        nodes
        for path in paths
        if (nodes := [node for node in page.containers if node.path == path])
    ]
    for nodes in path_matches:
        if text := page.text(nodes):
            yield text, nodes[0].path_text(), True
    best = page.best()
    if path_matches:
        if content := (
            best if best and best.is_content else page.best(tags=("article", "main"))
        ):
            yield page.text([content]), content.path_text(), False
        yield "", path_matches[0][0].path_text(), True
    if best:
        yield page.text([best]), best.path_text(), False
    yield "", None, False
