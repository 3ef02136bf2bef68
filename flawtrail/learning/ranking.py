"""Top-k CVE search for a block of texts against a shard of profiles, computed within a single task.

Both are sparse vectors given as lists of ``words`` and ``weights``, most frequent word first. A word's *prefix norm*
is the L2 norm of the vector up to that word. The score of two vectors is bounded by the product of their prefix norms
at the rarest word they share. Once a text has k results, each of its words therefore needs to scan only the profiles
whose prefix norm could still match the k-th best score.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCORE_DECIMALS = 9
_SCORE_TOLERANCE = 10.0 ** (1 - _SCORE_DECIMALS)
_RANKED_SCHEMA = pa.schema(
    {"text_id": pa.string(), "reference": pa.string(), "score": pa.float64()}
)


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened list elements and the offsets at which each list starts and ends."""
    return pc.list_flatten(lists).to_numpy(), np.append(
        0, np.cumsum(pc.list_value_length(lists).to_numpy())
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return (starts - sizes.cumsum() + sizes).repeat(sizes) + np.arange(sizes.sum())


class _Shard:
    """Inverted index over profiles, with each word's postings sorted by descending prefix norm."""

    def __init__(self, profiles: pa.Table):
        (words, self.offsets), (self.weights, _) = _flatten_lists(
            profiles["words"]
        ), _flatten_lists(profiles["weights"])
        references, self.leader_offsets = _flatten_lists(profiles["leaders"])
        self.references, self.leaders = np.unique(references, return_inverse=True)
        self.vocabulary, self.words = np.unique(words, return_inverse=True)
        self.sizes, self.leader_sizes = np.diff(self.offsets), np.diff(
            self.leader_offsets
        )
        prefix_norms = np.sqrt(
            np.concatenate(
                [
                    squares.cumsum()
                    for squares in np.split(self.weights**2, self.offsets[1:-1])
                ]
            )
        )
        # Complex numbers sort by real part first, so one binary search finds a prefix norm in each word's postings.
        keys = self.words - 1j * prefix_norms
        order = np.argsort(keys)
        self.keys, self.postings = (
            keys[order],
            np.arange(len(profiles)).repeat(self.sizes)[order],
        )
        self.starts = np.searchsorted(
            self.words[order], np.arange(len(self.vocabulary))
        )
        self.peaks = np.maximum.reduceat(self.weights[order], self.starts)
        self.text = np.zeros(len(self.vocabulary))

    def best(
        self,
        words: np.ndarray,
        weights: np.ndarray,
        top_k: int,
        initial_batch_size: int,
    ) -> Iterator[tuple[str, float]]:
        """Return a text's top-k (reference, score) pairs, reading postings in growing batches as the threshold rises."""
        vocab_indices = self.vocabulary.searchsorted(words) % len(self.vocabulary)
        in_vocab = self.vocabulary[vocab_indices] == words
        words = vocab_indices[in_vocab]
        weights = weights[in_vocab]
        prefix_norms = np.sqrt((weights**2).cumsum())
        upper_bounds = (weights * self.peaks[words]).cumsum()
        cursors, batch_size, top_scores = (
            self.starts[words],
            initial_batch_size or len(self.postings),
            {},
        )
        self.text[words] = weights
        while True:
            threshold = (
                min(top_scores.values()) - _SCORE_TOLERANCE
                if len(top_scores) == top_k
                else 0.0
            )
            ends = self.keys.searchsorted(
                words - 1j * (threshold / prefix_norms), side="right"
            )
            sizes = np.minimum(np.maximum(ends - cursors, 0), batch_size) * (
                upper_bounds >= threshold
            )
            if not sizes.any():
                break
            top_scores = self._improved(
                top_scores,
                self.postings[_concat_ranges(cursors, sizes)],
                threshold,
                top_k,
            )
            cursors = cursors + sizes
            batch_size = batch_size * 16
        self.text[words] = 0
        return (
            (self.references[ref_index], score)
            for ref_index, score in top_scores.items()
        )

    def _improved(
        self, top_scores: dict, candidates: np.ndarray, threshold: float, top_k: int
    ) -> dict:
        sizes = self.sizes[candidates]
        term_indices = _concat_ranges(self.offsets[candidates], sizes)
        scores = np.add.reduceat(
            self.text[self.words[term_indices]] * self.weights[term_indices],
            sizes.cumsum() - sizes,
        )
        candidates = candidates[scores >= threshold]
        scores = scores[scores >= threshold].round(_SCORE_DECIMALS)
        sizes = self.leader_sizes[candidates]
        ref_indices = np.append(
            self.leaders[_concat_ranges(self.leader_offsets[candidates], sizes)],
            np.fromiter(top_scores, np.int64),
        )
        scores = np.append(scores.repeat(sizes), list(top_scores.values()))
        new_top_scores = {}
        for index in np.lexsort((ref_indices, -scores)):
            new_top_scores.setdefault(ref_indices[index], scores[index])
            if len(new_top_scores) == top_k:
                break
        return new_top_scores


def rank_tile(
    texts: pa.Table, profiles: pa.Table, top_k: int, initial_batch_size: int
) -> pa.Table:
    """Return (``text_id``, ``reference``, ``score``) for each text's ``top_k`` among the profiles' ``leaders``."""
    rows = []
    if len(texts) and len(profiles):
        shard, (words, offsets), (weights, _) = (
            _Shard(profiles),
            _flatten_lists(texts["words"]),
            _flatten_lists(texts["weights"]),
        )
        for text_id, start, end in zip(
            texts["text_id"].to_pylist(), offsets, offsets[1:]
        ):
            rows += [
                (text_id, *match)
                for match in shard.best(
                    words[start:end], weights[start:end], top_k, initial_batch_size
                )
            ]
    return (
        pa.table(list(map(list, zip(*rows))), schema=_RANKED_SCHEMA)
        if rows
        else _RANKED_SCHEMA.empty_table()
    )
