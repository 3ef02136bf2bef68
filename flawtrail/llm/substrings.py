"""Remove duplicate substrings from a corpus using seed-and-extend matching.

Winnowing (Schleimer et al. 2003) assigns each window of ``min_words`` words an *anchor*: its word n-gram with the
lowest hash. Identical windows have the same anchor, so every duplicate contains an anchor that occurs at least twice,
called a *seed*. Consecutive windows that share an anchor form a *segment* (fingerprinted in the ``stretch`` column).
A match only needs to be extended to the segment boundaries, because the next seed covers the text beyond them.

Occurrences of a seed are never self-joined. Identical segments match in full and are detected by fingerprint. The
others are extended word by word in both directions against the *pivot*, the seed's most frequent segment. Windows
that do not match the pivot can only match other non-pivot segments, and are resolved by counting their fingerprints.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.llm.batches import (
    Words,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    flatten_struct_fields,
)
from flawtrail.llm.frames import KEY, select_keyed_texts, store, filter_duplicate_keys
from flawtrail.operators.skew import join_skewed

_SPAN_COLUMNS = [*KEY, "start", "end"]
_OCCURRENCE_SCHEMA = "anchor long, doc long, version int, start int"
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 50,
    anchor_words: int = 12,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once, within or across documents.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (maximal duplicate spans as word
    offsets, end exclusive) and ``kept_text`` (the remaining words joined by spaces). All occurrences of a duplicate
    are removed, including the first. ``anchor_words`` only affects performance.

    Null and empty texts have no words, texts shorter than ``min_words`` have none removed, and long texts are not
    truncated. Duplicate copies of an input row do not match each other, and null IDs are preserved.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    texts = select_keyed_texts(docs, id_column, text_column)
    spans = _find_duplicate_spans(texts.select(*KEY, "text"), min_words, anchor_words)
    spans_by_doc = store(
        spans.groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    schema = "doc_id long, n_words long, n_removed long, repeats array<struct<start:int,end:int>>, kept_text string"
    return map_slices(
        texts.join(spans_by_doc, KEY, "left").drop(*KEY), _remove_spans, schema
    )


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return possibly overlapping word spans whose union covers exactly the duplicate windows."""
    winnow = partial(_winnow, min_words=min_words, anchor_words=anchor_words)
    anchors = store(
        map_slices(
            texts,
            winnow,
            f"{_OCCURRENCE_SCHEMA}, end int, stretch long, length int, lead int, copies int",
        )
    )
    duplicate_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
    )
    seeds = store(
        anchors.join(store(duplicate_anchors.select("anchor")), "anchor", "left_semi")
    )
    location = F.struct(*KEY, "start", "length", "lead")
    is_duplicate = (F.min(location) != F.max(location)) | (F.max("copies") > 1)
    segments = store(
        seeds.groupBy("anchor", "stretch")
        .agg(
            F.sum("copies").alias("copies"),
            is_duplicate.alias("recurs"),
            F.min(location).alias("first"),
        )
        .select("anchor", "stretch", "copies", "recurs", "first.*")
    )
    full_matches = seeds.join(
        segments.filter("recurs"), ["anchor", "stretch"], "left_semi"
    )

    with_text = _attach_segment_text(segments, texts)
    pivots = with_text.filter("is_pivot").select(
        "anchor", F.struct(*KEY, "start", "lead", "text").alias("pivot")
    )
    pairs = with_text.filter("NOT is_pivot").join(pivots, "anchor")
    extended = store(
        map_slices(
            pairs,
            partial(_extend_matches, min_words=min_words),
            f"{_OCCURRENCE_SCHEMA}, end int, window long",
        )
    )
    window_matches = filter_duplicate_keys(
        extended.filter("window IS NOT NULL"), ["anchor", "window"]
    )
    return (
        full_matches.select(_SPAN_COLUMNS)
        .union(extended.filter("window IS NULL").select(_SPAN_COLUMNS))
        .union(window_matches.select(_SPAN_COLUMNS))
    )


def _attach_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one occurrence of each segment with its text, for seeds that occur in multiple distinct segments."""
    multi_variant_seeds = (
        segments.groupBy("anchor")
        .agg(
            F.count("*").alias("variants"),
            F.max(F.struct("copies", "stretch")).stretch.alias("commonest"),
        )
        .filter("variants > 1")
    )
    segment = F.struct(
        "anchor", "start", "length", "lead", "variants", "stretch", "commonest"
    )
    segments_by_doc = (
        join_skewed(segments, multi_variant_seeds, ["anchor"])
        .groupBy(*KEY)
        .agg(F.collect_list(segment).alias("wanted"))
    )
    schema = (
        f"{_OCCURRENCE_SCHEMA}, lead int, variants long, is_pivot boolean, text string"
    )
    return store(
        map_slices(
            texts.join(segments_by_doc, KEY), _extract_segment_text, schema
        ).distinct()
    )


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _winnow(batch: pa.RecordBatch, min_words: int, anchor_words: int) -> dict:
    """Return one row per selected anchor. ``lead`` is the anchor's word offset within its segment."""
    words = Words(batch["text"])
    rows, windows = words.windows(min_words)
    if not len(windows):
        return {}
    positions = np.arange(len(words.hashes) - anchor_words + 1)
    ngram_hashes = words.fingerprints(positions, anchor_words)
    minimizers = _sliding_min(
        ngram_hashes & ~_POSITION_MASK | positions.view(np.uint64),
        min_words - anchor_words + 1,
    )
    anchor_pos = (minimizers[windows] & _POSITION_MASK).view(np.int64)
    first_windows = find_run_starts(anchor_pos)
    rows, anchor_pos, starts = (
        rows[first_windows],
        anchor_pos[first_windows],
        windows[first_windows],
    )
    lengths = np.diff(first_windows, append=len(windows)) + min_words - 1
    segment_hashes = words.fingerprints(starts, lengths)
    # Periodic text produces runs of identical segments; collapse each run into one row.
    run_starts = find_run_starts(rows, segment_hashes)
    run_lengths = np.diff(run_starts, append=len(rows))
    doc_offsets = words.bounds[rows[run_starts]]
    return {
        "anchor": ngram_hashes[anchor_pos[run_starts]].view(np.int64),
        **{name: batch[name].take(rows[run_starts]) for name in KEY},
        "start": starts[run_starts] - doc_offsets,
        "end": (starts + lengths)[run_starts + run_lengths - 1] - doc_offsets,
        "stretch": segment_hashes[run_starts].view(np.int64),
        "length": lengths[run_starts],
        "lead": (anchor_pos - starts)[run_starts],
        "copies": run_lengths,
    }


def _extract_segment_text(batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"])
    field_names = [
        "anchor",
        "start",
        "length",
        "lead",
        "variants",
        "stretch",
        "commonest",
    ]
    rows, *values = flatten_struct_fields(batch["wanted"], *field_names)
    segments = dict(zip(field_names, values))
    positions = concat_ranges(
        words.bounds[rows] + segments["start"], segments["length"]
    )
    return {
        **segments,
        **{name: batch[name].take(rows) for name in KEY},
        "is_pivot": segments["stretch"] == segments["commonest"],
        "text": words.joined(positions, lengths_to_offsets(segments["length"])),
    }


def _extend_matches(batch: pa.RecordBatch, min_words: int) -> dict:
    """Extend each seed in both directions against its pivot.

    Returns both spans of each match of at least ``min_words`` words, plus the unresolved windows with their
    fingerprints in the ``window`` column.
    """
    pivot = pa.RecordBatch.from_struct_array(batch["pivot"])
    words = Words(batch["text"])
    pivot_words = Words(pivot["text"])
    lead = batch["lead"].to_numpy()
    pivot_lead = pivot["lead"].to_numpy()
    anchor_pos = words.bounds[:-1] + lead
    pivot_pos = pivot_words.bounds[:-1] + pivot_lead

    def count_matching_words(
        max_lengths: np.ndarray, offset: int, step: int
    ) -> np.ndarray:
        lengths = np.zeros(len(max_lengths), np.int64)
        active = np.flatnonzero(max_lengths)
        while len(active):
            active = active[
                words.hashes[anchor_pos[active] + offset]
                == pivot_words.hashes[pivot_pos[active] + offset]
            ]
            lengths[active] += 1
            active = active[lengths[active] < max_lengths[active]]
            offset = offset + step
        return lengths

    left = count_matching_words(np.minimum(lead, pivot_lead), -1, -1)
    right = count_matching_words(
        np.minimum(words.counts - lead, pivot_words.counts - pivot_lead), 0, 1
    )
    matched = np.flatnonzero(left + right >= min_words)
    rows, windows = words.windows(min_words)
    is_outside_match = (windows < (anchor_pos - left)[rows]) | (
        windows + min_words > (anchor_pos + right)[rows]
    )
    is_unresolved = is_outside_match & (batch["variants"].to_numpy()[rows] > 2)
    rows, windows = rows[is_unresolved], windows[is_unresolved]

    def gather(name: str) -> np.ndarray:
        return np.concatenate(
            [
                batch[name].take(matched),
                pivot[name].take(matched),
                batch[name].take(rows),
            ]
        )

    starts = (
        gather("start")
        + gather("lead")
        + np.concatenate([*[-left[matched]] * 2, windows - anchor_pos[rows]])
    )
    fingerprints = pa.array(words.fingerprints(windows, min_words).view(np.int64))
    return {
        "anchor": batch["anchor"].take(np.concatenate([matched, matched, rows])),
        **{name: gather(name) for name in KEY},
        "start": starts,
        "end": starts
        + np.concatenate(
            [*[(left + right)[matched]] * 2, np.full(len(rows), min_words)]
        ),
        "window": pa.concat_arrays(
            [pa.nulls(2 * len(matched), pa.int64()), fingerprints]
        ),
    }


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"])
    rows, starts, ends = flatten_struct_fields(batch["spans"], "start", "end")
    size = len(words.hashes) + 1
    start_counts, end_counts = (
        np.bincount(words.bounds[rows] + offsets, minlength=size)
        for offsets in (starts, ends)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    retained_pos = np.flatnonzero(~is_removed)
    removed_pos = np.flatnonzero(is_removed)
    doc_indices = np.searchsorted(words.bounds, removed_pos, "right") - 1
    run_starts = find_run_starts(doc_indices, removed_pos - np.arange(len(removed_pos)))
    span_starts = removed_pos[run_starts] - words.bounds[doc_indices[run_starts]]
    spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + np.diff(run_starts, append=len(removed_pos))],
        ["start", "end"],
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": np.diff(np.searchsorted(removed_pos, words.bounds)),
        "repeats": pa.LargeListArray.from_arrays(
            np.searchsorted(removed_pos[run_starts], words.bounds), spans
        ),
        "kept_text": words.joined(
            retained_pos, np.searchsorted(retained_pos, words.bounds)
        ),
    }
