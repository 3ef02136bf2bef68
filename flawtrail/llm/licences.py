"""Detect licence notices using a positional inverted index of their rare terms.

Spark computes the document frequency of each template term. Each template is then indexed by its highest-IDF terms and
their offsets. A document's tokens are looked up in the index, and each posting votes for the start position of its
template. Where the votes for nearby start positions reach a weight threshold, the candidate is verified against the
text: its key phrases must match exactly, and its score is the fraction of the template's IDF weight that is present.
The votes give an upper bound on that score, so the index introduces no false negatives.

The index size depends only on the templates. The index is serialized with the tasks, so no text is shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.llm.batches import (
    split_bytes,
    flatten_bytes,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from flawtrail.llm.frames import select_keyed_texts

_MAX_CELLS_PER_BATCH = 1 << 22
_OUT_OF_VOCABULARY = -1
# Byte lookup table that lowercases A-Z and maps non-alphanumeric ASCII to a space.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(byte).lower()) if chr(byte).isalnum() else 32 for byte in range(128)]
    + [*range(128, 256)]
)
_MATCH_SCHEMA = (
    "struct<template: int, label: string, start: long, end: long, score: double>"
)


@dataclass(frozen=True)
class Template:
    """A licence notice with required key phrases in [brackets]. Text without brackets is a single key phrase."""

    label: str
    text: str


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template],
    min_score: float = 0.7,
    slack: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` for each input row, with matches sorted by start, then template.

    A match holds the ``template`` index, the ``label``, ``start`` and ``end`` token offsets, and a ``score`` from
    ``min_score`` (inclusive) to 1. Each occurrence of a template's first key phrase anchors a separate match. Other
    tokens may be up to ``slack`` positions from their expected offset, which allows for names, dates and small edits.
    Tokens are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased; comment markers are ignored.

    Null and empty texts have no tokens or matches. Long texts are not truncated, and all matches are kept, including
    those of different templates at the same position. Duplicate rows are each counted and returned, and null ids are
    passed through.
    """
    if not (0 < min_score <= 1 and slack >= 0 and templates):
        raise ValueError(
            "min_score must lie in (0, 1], slack must not be negative, and there must be a template"
        )
    texts = select_keyed_texts(docs, id_column, text_column).select("doc_id", "text")
    vocabulary = _tokenize(pa.array([template.text for template in templates]))[
        0
    ].unique()
    index = _InvertedIndex(
        templates, vocabulary, compute_idf(texts, vocabulary), min_score, slack
    )
    return map_slices(
        texts, index.scan, f"doc_id long, n_words long, matches array<{_MATCH_SCHEMA}>"
    )


def compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's smoothed IDF over the ``text`` column. Collects one row per term to the driver."""
    partial_counts = map_slices(
        texts.select("text"),
        partial(_count_document_frequencies, vocabulary=vocabulary),
        "term int, holders long",
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term, total in partial_counts.groupBy("term").agg(F.sum("holders")).collect():
        doc_freqs[term] = total
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all texts and each text's offset into them."""
    data, bounds = flatten_bytes(texts)
    tokens = pc.ascii_split_whitespace(
        split_bytes(_CASE_FOLD_TABLE.astype(np.uint8)[data], bounds).view(
            pa.large_string()
        )
    )
    is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()],
    )


def _to_term_ids(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``_tokenize`` and map each token to its vocabulary index, or to ``_OUT_OF_VOCABULARY`` if absent."""
    tokens, bounds = _tokenize(texts)
    return (
        pc.index_in(tokens, vocabulary).fill_null(_OUT_OF_VOCABULARY).to_numpy(),
        bounds,
    )


def _count_document_frequencies(batch: pa.RecordBatch, vocabulary: pa.Array) -> dict:
    """Count the documents containing each term. The sentinel term ``len(vocabulary)`` counts all documents."""
    terms, bounds = _to_term_ids(batch["text"], vocabulary)
    doc_term_keys = (
        np.repeat(np.arange(len(batch)) * len(vocabulary), np.diff(bounds)) + terms
    )
    unique_terms, doc_freqs = np.unique(
        np.unique(doc_term_keys[terms != _OUT_OF_VOCABULARY]) % len(vocabulary),
        return_counts=True,
    )
    return {
        "term": np.append(unique_terms, len(vocabulary)),
        "holders": np.append(doc_freqs, len(batch)),
    }


class _Pattern:
    """A compiled template: its ``terms``, their normalized IDF weights (``shares``) and slices for key ``phrases``."""

    def __init__(self, template: Template, vocabulary: pa.Array, idf: np.ndarray):
        parts = re.split(
            r"[\[\]]", template.text if "[" in template.text else f"[{template.text}]"
        )
        self.terms, bounds = _to_term_ids(pa.array(parts), vocabulary)
        self.phrases = [
            slice(start, end)
            for start, end in zip(bounds[1::2], bounds[2::2])
            if start < end
        ]
        if not self.phrases:
            raise ValueError(f"A template of '{template.label}' has no key phrase.")
        self.shares = idf[self.terms] / idf[self.terms].sum()

    def postings(self, min_score: float) -> Iterator[tuple[int, int, float, float]]:
        """Return (term, offset, weight, vote threshold) postings for the rarest terms.

        Terms are indexed until the remaining weight is at most half of ``min_score``. Only the pivot, the rarest term
        of the first key phrase, generates candidates; all other postings have an infinite threshold.
        """
        pivot = self.phrases[0].start + np.argmax(self.shares[self.phrases[0]])
        order = np.argsort(-self.shares, kind="stable")
        rare_offsets = np.union1d(
            order[
                : np.searchsorted(np.cumsum(self.shares[order]), 1 - min_score / 2) + 1
            ],
            [pivot],
        )
        threshold = min_score - (1 - self.shares[rare_offsets].sum()) - 1e-9
        return (
            (self.terms[i], i, self.shares[i], threshold if i == pivot else np.inf)
            for i in rare_offsets
        )

    def scores(self, windows: np.ndarray, slack: int) -> np.ndarray:
        """Score each window, which has ``slack`` extra terms at both ends. The score is 0 if a key phrase is missing."""
        is_match = sliding_window_view(windows, len(self.terms), axis=1) == self.terms
        is_valid = is_match[:, slack, self.phrases[0]].all(axis=1)
        for phrase in self.phrases[1:]:
            is_valid &= is_match[:, :, phrase].all(axis=2).any(axis=1)
        return np.round(1 - ~is_match.any(axis=1) @ self.shares, 12) * is_valid


class _InvertedIndex:
    """The postings of all templates, sorted by term id."""

    def __init__(
        self,
        templates: Sequence[Template],
        vocabulary: pa.Array,
        idf: np.ndarray,
        min_score: float,
        slack: int,
    ):
        self._labels = pa.array([template.label for template in templates])
        self._patterns = [_Pattern(template, vocabulary, idf) for template in templates]
        self._vocabulary = vocabulary
        self._min_score = min_score
        self._slack = slack
        postings = [
            (*entry, i)
            for i, pattern in enumerate(self._patterns)
            for entry in pattern.postings(min_score)
        ]
        terms, self._offsets, self._shares, self._needed, self._templates = map(
            np.array, zip(*sorted(postings))
        )
        # The extra trailing entry is for out-of-vocabulary tokens (index -1).
        self._lengths = np.bincount(terms, minlength=len(vocabulary) + 1)
        self._firsts = lengths_to_offsets(self._lengths)

    def scan(self, batch: pa.RecordBatch) -> dict:
        """Match the templates against a batch of texts and return the output columns."""
        terms, bounds = _to_term_ids(batch["text"], self._vocabulary)
        template_ids, starts, pivots = self._candidates(terms)
        rows = np.searchsorted(bounds, pivots, "right") - 1
        doc_starts = bounds[rows]
        doc_ends = bounds[rows + 1]
        ends = starts.copy()
        scores = np.zeros(len(starts))
        for chunk, pattern in self._portions(template_ids):
            positions = starts[chunk, None] + np.arange(
                -self._slack, len(pattern.terms) + self._slack
            )
            in_bounds = (positions >= doc_starts[chunk, None]) & (
                positions < doc_ends[chunk, None]
            )
            scores[chunk] = pattern.scores(
                np.where(
                    in_bounds, terms.take(positions, mode="clip"), _OUT_OF_VOCABULARY
                ),
                self._slack,
            )
            ends[chunk] += len(pattern.terms)
        starts = np.maximum(starts, doc_starts) - doc_starts
        ends = np.minimum(ends, doc_ends) - doc_starts
        match_indices = np.lexsort((template_ids, starts, rows))
        match_indices = match_indices[scores[match_indices] >= self._min_score]
        fields = (
            template_ids.astype(np.int32),
            self._labels.take(template_ids),
            starts,
            ends,
            scores,
        )
        matches = pa.StructArray.from_arrays(
            fields, ["template", "label", "start", "end", "score"]
        ).take(match_indices)
        matches_by_row = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows[match_indices], minlength=len(batch))),
            matches,
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(bounds),
            "matches": matches_by_row,
        }

    def _candidates(
        self, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the template ids, starts and pivots of candidates that meet the vote threshold, sorted by template."""
        hits = np.flatnonzero(self._lengths[terms])
        lengths = self._lengths[terms[hits]]
        postings = concat_ranges(self._firsts[terms[hits]], lengths)
        positions = np.repeat(hits, lengths)
        vote_keys = (
            (self._templates[postings] << 40) + positions - self._offsets[postings]
        )
        order = np.argsort(vote_keys)
        postings, positions, vote_keys = (
            postings[order],
            positions[order],
            vote_keys[order],
        )
        cumulative_weights = np.append(0, np.cumsum(self._shares[postings]))
        start, end = (
            np.searchsorted(vote_keys, vote_keys + shift)
            for shift in (-self._slack, self._slack + 1)
        )
        meets_threshold = (
            cumulative_weights[end] - cumulative_weights[start]
            >= self._needed[postings]
        )
        postings = postings[meets_threshold]
        positions = positions[meets_threshold]
        return self._templates[postings], positions - self._offsets[postings], positions

    def _portions(self, template_ids: np.ndarray) -> Iterator[tuple[slice, _Pattern]]:
        """Split the candidates into single-template chunks small enough to verify at once."""
        run_starts = find_run_starts(template_ids)
        for run_start, run_end in zip(run_starts, [*run_starts[1:], len(template_ids)]):
            pattern = self._patterns[template_ids[run_start]]
            step = max(
                1, _MAX_CELLS_PER_BATCH // (len(pattern.terms) * (2 * self._slack + 1))
            )
            yield from (
                (slice(start, min(start + step, run_end)), pattern)
                for start in range(run_start, run_end, step)
            )
