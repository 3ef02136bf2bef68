"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

The model assigns each text a *strength*, such that one text is preferred to another with probability
sigmoid(difference in strength). Strength is a weighted sum of piecewise linear features of the text statistics, so
fitting is logistic regression on feature differences within preference pairs. Pairs do not define an absolute quality
threshold, so it is taken from a quantile of the strengths across the corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawtrail.llm.batches import (
    Words,
    flatten_bytes,
    map_slices,
    lengths_to_offsets,
    find_run_starts,
)
from flawtrail.llm.fitting import fit_logistic, row_blocks
from flawtrail.llm.frames import KEY, select_keyed_texts, match_documents, store
from flawtrail.operators.skew import join_skewed

# Minimum score for acceptance. The strength threshold maps to this value.
PASS_SCORE = 0.7
MAX_PAIRS = 40_000
_KNOT_QUANTILES = [0.0, 0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98, 1.0]
# Strengths are binned on this grid to bound the size of the histogram used for quantiles.
_GRID_STEP, _GRID_LIMIT = 1 / 128, 8192

# Byte classes whose frequencies are used as statistics. Other ASCII symbols and non-ASCII bytes form two more classes.
_BYTE_CLASSES = [
    range(97, 123),
    range(65, 91),
    range(48, 58),
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"|",
]
_CLASS_OF_BYTE = np.array(
    [
        next(
            (i for i, members in enumerate(_BYTE_CLASSES, 2) if value in members),
            value >> 7,
        )
        for value in range(256)
    ],
    np.uint8,
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 11


@dataclass(frozen=True)
class Ranker:
    """Models strength as a sum of piecewise linear functions of the statistics, constant outside the training range."""

    knots: np.ndarray
    weights: np.ndarray

    def strengths(self, statistics: np.ndarray) -> np.ndarray:
        return (_build_features(statistics, self.knots) * self.weights).sum(axis=1)


def compute_text_statistics(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Materialise ``doc_id``, the key and ``statistics`` for each full text. Null or empty text yields all zeros."""

    def compute_batch_statistics(batch: pa.RecordBatch) -> dict:
        statistics = pa.FixedSizeListArray.from_arrays(
            _statistics(batch["text"]).ravel(), _NUM_STATISTICS
        )
        return {
            **{name: batch[name] for name in ("doc_id", *KEY)},
            "statistics": statistics,
        }

    schema = "doc_id long, doc long, version int, statistics array<float>"
    return store(
        map_slices(
            select_keyed_texts(docs, id_column, text_column),
            compute_batch_statistics,
            schema,
        )
    )


def sample_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Uniformly sample up to ``max_pairs`` (``winner``, ``loser``) id pairs from rows of (``doc_id``, ``is_good``)."""

    def sample_ids(is_good: bool) -> np.ndarray:
        sample_df = (
            labels.filter(F.col("is_good") == is_good)
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_pairs)
        )
        return sample_df.toArrow()["doc_id"].to_numpy()

    good_ids = sample_ids(True)
    bad_ids = sample_ids(False)
    pair_indices = np.random.default_rng(0).choice(
        len(good_ids) * len(bad_ids),
        min(max_pairs, len(good_ids) * len(bad_ids)),
        replace=False,
    )
    winners, losers = np.divmod(pair_indices, max(len(bad_ids), 1))
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": good_ids[winners], "loser": bad_ids[losers]})
    )


def fit_ranker(
    stats_df: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit on a sample of at most ``max_pairs`` rows of (``winner``, ``loser``). Without pairs all strengths are 0."""
    pairs = preferences.select("winner", "loser")
    for side in ("winner", "loser"):
        pairs = pairs.join(
            stats_df.selectExpr(
                f"doc_id AS {side}", f"statistics AS {side}_statistics"
            ),
            side,
        )
    sample = (
        pairs.orderBy(F.xxhash64("winner", "loser"), *pairs.columns)
        .limit(max_pairs)
        .toArrow()
    )
    winner_stats, loser_stats = (
        _to_matrix(sample[f"{side}_statistics"].combine_chunks())
        for side in ("winner", "loser")
    )
    training_stats = (
        np.concatenate([winner_stats, loser_stats])
        if len(sample)
        else np.zeros((1, _NUM_STATISTICS))
    )
    knots = np.quantile(training_stats, _KNOT_QUANTILES, axis=0).T.astype(np.float32)
    differences = np.empty((len(sample), np.diff(knots).size), np.float32)
    for block in row_blocks(len(sample)):
        differences[block] = _build_features(
            winner_stats[block], knots
        ) - _build_features(loser_stats[block], knots)
    # Many pairs from few documents add little evidence, so regularise by the smaller side's distinct document count.
    num_docs = min(len(sample[side].unique()) for side in ("winner", "loser"))
    ridge = (len(sample) + 1) * (1e-3 + 2 / (num_docs + 1))
    return Ranker(knots, fit_logistic(differences, np.ones(len(sample)), ridge))


def rank(stats_df: DataFrame, ranker: Ranker) -> DataFrame:
    """Materialise ``doc_id``, the key and the predicted ``strength`` for each document in ``stats_df``."""

    def predict_strengths(batch: pa.RecordBatch) -> dict:
        columns = {name: batch[name] for name in ("doc_id", *KEY)}
        return {
            **columns,
            "strength": ranker.strengths(_to_matrix(batch["statistics"])),
        }

    schema = "doc_id long, doc long, version int, strength double"
    return store(map_slices(stats_df, predict_strengths, schema, sized_by="statistics"))


def find_best_drop_share(ranked_df: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of lowest-ranked documents to drop to minimise misclassifications, or 0 without labels."""
    labelled_df = join_skewed(ranked_df, labels, ["doc_id"], "left")
    bins = _histogram(labelled_df, F.expr("count_if(is_good) - count_if(NOT is_good)"))
    drop_counts = lengths_to_offsets(bins[:, 1])
    net_errors = lengths_to_offsets(bins[:, 2])
    best_splits = np.flatnonzero(net_errors == net_errors.min())
    if best_splits[0] == 0:
        return 0.0
    gaps = np.diff(bins[:, 0], append=bins[-1, 0])[best_splits - 1]
    return float(drop_counts[best_splits[gaps.argmax()]] / drop_counts[-1])


def strength_quantile(ranked_df: DataFrame, fraction: float) -> float:
    """Return a threshold with as many documents below it as possible, up to ``fraction``. Ties stay above it."""
    bins = _histogram(ranked_df)
    num_bins_below = np.searchsorted(
        np.cumsum(bins[:, 1]), round(fraction * bins[:, 1].sum()), "right"
    )
    bin_ids = bins[:, 0] if len(bins) else np.zeros(1)
    lower, upper = np.concatenate([bin_ids[:1] - 2, bin_ids, bin_ids[-1:] + 2])[
        num_bins_below : num_bins_below + 2
    ]
    return float((lower + 1 + upper) / 2 * _GRID_STEP)


def classify(
    docs: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return ``doc_id``, the key, a ``score`` from 0 to 1 and an ``accepted`` flag for each input row.

    Documents labelled 1 are preferred to those labelled 0. The lowest ``drop_share`` of the corpus scores below
    ``PASS_SCORE``; it defaults to the fraction that best matches the labels. Scores depend only on the text, so
    identical texts score the same regardless of id, and null text is scored as empty. Null labels, conflicting labels
    and labels with no matching document are ignored. Unless both classes are present, every document is accepted.
    """
    stats_df = compute_text_statistics(docs, id_column, text_column)
    doc_labels = labels.groupBy(F.col(id_column).cast("long").alias("doc_id")).agg(
        F.avg(label_column).alias("mean")
    )
    doc_labels = doc_labels.filter("mean IN (0, 1)").select(
        "doc_id", F.expr("mean = 1 AS is_good")
    )
    doc_labels = store(doc_labels.join(stats_df, "doc_id", "left_semi"))
    ranker = fit_ranker(
        stats_df, sample_preference_pairs(doc_labels, max_pairs), max_pairs
    )
    ranked_df = rank(stats_df, ranker)
    if drop_share is None:
        drop_share = (
            find_best_drop_share(ranked_df, doc_labels) if ranker.weights.any() else 0.0
        )
    margin = (
        F.col("strength")
        - strength_quantile(ranked_df, drop_share)
        + math.log(PASS_SCORE / (1 - PASS_SCORE))
    )
    scored_df = ranked_df.select(
        "doc_id", *KEY, (1 / (1 + F.exp(-margin))).alias("score")
    )
    return scored_df.withColumn("accepted", F.col("score") >= PASS_SCORE)


def drop_rejected(
    docs: DataFrame,
    classified_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the rows of ``docs`` that ``classify`` rejected, keeping all columns."""
    return match_documents(
        docs, classified_df.filter("NOT accepted"), "left_anti", id_column, text_column
    )


def _histogram(ranked_df: DataFrame, *extra_aggs: Column) -> np.ndarray:
    """Return a strength histogram as rows of (bin, document count, extra aggregates...), sorted by bin."""
    bin_id = F.greatest(
        F.lit(-_GRID_LIMIT),
        F.least(F.lit(_GRID_LIMIT), F.floor(F.col("strength") / _GRID_STEP)),
    )
    bins = sorted(ranked_df.groupBy(bin_id).agg(F.count("*"), *extra_aggs).collect())
    return np.array(bins, np.int64).reshape(len(bins), 2 + len(extra_aggs))


def _to_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, _NUM_STATISTICS)


def _build_features(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each statistic as its relative position between each pair of adjacent knots, clipped to [0, 1]."""
    widths = np.diff(knots)
    scaled = (statistics[:, :, None] - knots[:, :-1]) / np.where(
        widths > 0, widths, np.inf
    )
    return np.clip(scaled, 0, 1).reshape(len(statistics), widths.size)


def _statistics(texts: pa.Array) -> np.ndarray:
    """Compute language-agnostic statistics: byte class frequencies, word and line lengths, and repetition rates."""
    data, offsets = flatten_bytes(texts)
    num_classes = len(_BYTE_CLASSES) + 2
    bin_ids = np.repeat(
        np.arange(len(texts)) * num_classes, np.diff(offsets)
    ) + _CLASS_OF_BYTE.take(data)
    byte_counts = np.bincount(bin_ids, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    words = Words(texts)
    lengths = pc.binary_length(words.values).to_numpy()

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[words.bounds]) / np.maximum(
            words.counts, 1
        )

    def compute_ngram_repetition(n: int) -> list[np.ndarray]:
        """Return each text's fraction of duplicate word n-grams and the probability that two n-grams are equal."""
        rows, starts = words.windows(n)
        keys = np.sort(
            rows << 40 | (words.fingerprints(starts, n) >> np.uint64(24)).view(np.int64)
        )
        run_starts = find_run_starts(keys)
        counts = np.diff(run_starts, append=len(keys))
        num_ngrams = np.maximum(words.counts - n + 1, 1)
        duplicates, pairs = (
            np.bincount(rows[run_starts], weights, len(texts))
            for weights in (counts - 1, counts * (counts - 1))
        )
        return [duplicates / num_ngrams, pairs / num_ngrams**2]

    repeats_previous_word = words.hashes == np.roll(words.hashes, 1)
    repeats_previous_word[words.bounds[:-1][words.counts > 0]] = False
    columns = [
        byte_counts / np.maximum(np.diff(offsets), 1)[:, None],
        np.log1p(words.counts),
        *map(
            average_over_words,
            (lengths, lengths <= 3, lengths >= 12, repeats_previous_word),
        ),
        *compute_ngram_repetition(1),
        *compute_ngram_repetition(3),
    ]
    return np.column_stack(columns).astype(np.float32)
