"""Detect and redact PII using high-recall candidate generation and a boosted tree classifier.

Strict pattern matches are always redacted. The model adds what those patterns miss, such as national phone numbers,
obfuscated addresses and card numbers adjacent to other numbers, while rejecting order numbers, dates and versions.
Margins are calibrated on held-out documents with Platt scaling (Platt 1999), and each PII kind uses the lowest
threshold that reaches the target precision on those documents.
"""

from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawtrail.llm.batches import map_slices, iter_rows
from flawtrail.llm.fitting import BoostedTrees, fit_boosted_trees, fit_logistic, sigmoid
from flawtrail.llm.pii_spans import (
    PREFILTER_PATTERN,
    FEATURE_COUNT,
    KINDS,
    Span,
    find_strict_spans,
    features,
    find_candidate_spans,
)

MAX_CANDIDATES = 100_000
SPAN_FIELDS = "kind:string,start:int,end:int"
_SCORING_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class SpanModel:
    """Span classifier: boosted trees, a calibration slope and intercept, and a threshold for each of ``KINDS``."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: np.ndarray

    def chances(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the calibrated PII probability for each row of features."""
        return sigmoid(
            self.calibration[0] * self.trees.margins(feature_matrix)
            + self.calibration[1]
        )


def train_span_model(
    labelled_df: DataFrame,
    precision: float = 0.98,
    max_candidates: int = MAX_CANDIDATES,
) -> SpanModel:
    """Train on rows of ``text`` and ground-truth ``spans`` (kind, start, end), sampling up to ``max_candidates``.

    A quarter of the texts are held out for calibration. Null texts and span lists are treated as empty. The model never
    predicts a kind that misses the target precision, for example because there are no training rows.
    """
    text = F.coalesce("text", F.lit(""))
    texts_df = labelled_df.select(
        text.alias("text"), "spans", F.xxhash64(text).alias("source")
    )
    candidates_df = map_slices(
        texts_df,
        _label_candidates,
        "source long, start int, features array<float>, label boolean",
    )
    sample = (
        candidates_df.orderBy(F.xxhash64(*candidates_df.columns))
        .limit(max_candidates)
        .toArrow()
    )
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, FEATURE_COUNT)
    )
    labels, held_out = (
        sample["label"].to_numpy().astype(float),
        sample["source"].to_numpy() % 4 == 0,
    )

    trees = fit_boosted_trees(feature_matrix[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(feature_matrix[held_out]),
        labels[held_out],
        feature_matrix[held_out, 0],
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    calibration = fit_logistic(design_matrix, labels, ridge=0.1)
    probs = sigmoid(design_matrix @ calibration)
    thresholds = [
        _threshold(probs[kinds == kind], labels[kinds == kind], precision)
        for kind in range(len(KINDS))
    ]
    return SpanModel(trees, calibration, np.array(thresholds))


def find_personal_data(
    docs: DataFrame,
    model: SpanModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, PII ``spans`` and ``redacted`` text (with placeholders like ``<EMAIL>``) for each input row.

    Each span has a ``kind``, ``start`` and ``end`` in code points, a probability (``chance``) and a strict-match flag
    (``is_certain``). Spans are sorted by start and kind. Strict matches of different kinds may overlap. Overlapping
    candidates are resolved by highest probability, then longest span, then earliest start. Null text is treated as
    empty and has no spans, and long text is not truncated. Null ids and duplicate rows get no special handling.
    """
    text = F.coalesce(F.make_valid_utf8(text_column), F.lit(""))
    texts_df = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), text.alias("text")
    )
    schema = f"doc_id long, spans array<struct<{SPAN_FIELDS},chance:double,is_certain:boolean>>, redacted string"
    return map_slices(texts_df, partial(_detect_pii_batch, model=model), schema)


def _label_candidates(batch: pa.RecordBatch) -> list[tuple]:
    rows = []
    for text, spans, source in iter_rows(batch, "text", "spans", "source"):
        ground_truth = {
            (span["start"], span["kind"], span["end"]) for span in spans or () if span
        }
        for span in find_candidate_spans(text):
            is_pii = (span.start, KINDS[span.kind], span.end) in ground_truth
            rows.append(
                (source, span.start, [*map(float, features(text, span))], is_pii)
            )
    return rows


def _threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """Return the lowest threshold of at least 0.5 that reaches ``precision``, or infinity if none does."""
    for threshold in np.unique(np.append(probs[probs > 0.5], 0.5)):
        accepted = labels[probs >= threshold]
        if len(accepted) and accepted.mean() >= precision:
            return float(threshold)
    return np.inf


def _detect_pii_batch(batch: pa.RecordBatch, model: SpanModel) -> dict:
    prefilter_mask = pc.match_substring_regex(batch["text"], PREFILTER_PATTERN)
    texts = dict(
        zip(
            np.flatnonzero(prefilter_mask).tolist(),
            batch["text"].filter(prefilter_mask).to_pylist(),
        )
    )
    accepted = []
    for candidates in batched(
        ((row, span) for row in texts for span in find_candidate_spans(texts[row])),
        _SCORING_BATCH_SIZE,
    ):
        probs = model.chances(
            np.array(
                [features(texts[row], span) for row, span in candidates], np.float32
            )
        )
        accepted_indices = np.flatnonzero(
            probs >= model.thresholds[[span.kind for _, span in candidates]]
        )
        accepted += [(*candidates[index], probs[index]) for index in accepted_indices]
    probs_by_row = {
        row: {span: prob for _, span, prob in group}
        for row, group in groupby(accepted, itemgetter(0))
    }

    spans, redacted = [[]] * len(batch), []
    for row, text in texts.items():
        strict_spans = find_strict_spans(text)
        selected = sorted(
            [
                *((span, 1.0, True) for span in strict_spans),
                *_select_additional_spans(
                    text, strict_spans, probs_by_row.get(row, {})
                ),
            ]
        )
        spans[row] = [
            (KINDS[span.kind], span.start, span.end, *confidence)
            for span, *confidence in selected
        ]
        redacted.append(_redact(text, [span for span, *_ in selected]))
    redacted = pc.replace_with_mask(
        batch["text"], prefilter_mask, pa.array(redacted, batch["text"].type)
    )
    return {"doc_id": batch["doc_id"], "spans": spans, "redacted": redacted}


def _select_additional_spans(
    text: str, strict_spans: list[Span], probs: dict[Span, float]
) -> list[tuple[Span, float, bool]]:
    """Greedily select accepted candidates that cover new text and do not overlap a higher-ranked selection."""
    uncovered, covered, added = 0, 1, 2
    coverage = np.full(len(text) if probs else 0, uncovered, np.uint8)
    additions = []
    for span in strict_spans:
        coverage[span.start : span.end] = covered
    for span in sorted(
        probs, key=lambda span: (-probs[span], span.start - span.end, span)
    ):
        span_coverage = coverage[span.start : span.end]
        if uncovered in span_coverage and added not in span_coverage:
            span_coverage[:] = added
            additions.append((span, probs[span], False))
    return additions


def _redact(text: str, spans: list[Span]) -> str:
    parts, last_end = [], 0
    for span in spans:
        if span.end > last_end:
            parts += [text[last_end : span.start], f"<{KINDS[span.kind].upper()}>"]
            last_end = span.end
    return "".join([*parts, text[last_end:]])
