"""Word shingle sets stored as sorted arrays, and a global rarest-first shingle ordering for prefix filtering."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flawtrail.llm.batches import (
    Words,
    slice_by_bytes,
    map_batches,
    lengths_to_offsets,
    iter_rows,
)

# Words and shingles are each counted in this many hash buckets, regardless of corpus size.
NUM_COUNTERS = 1 << 18
_NUM_BLOCKS = 256


class Shingles:
    """ASCII-lowercased shingles for a batch of texts. A text with fewer than ``size`` words forms one shingle."""

    def __init__(self, texts: pa.Array, size: int):
        self.words = Words(pc.ascii_lower(texts))
        sizes = np.clip(self.words.counts, 1, size)
        self.rows, self.starts = self.words.windows(sizes)
        self.lengths = sizes[self.rows]
        self.hashes = self.words.fingerprints(self.starts, self.lengths)

    def sets(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the sorted, deduplicated ``values`` for each text, given one value per shingle."""
        for row_values in np.split(
            values, np.searchsorted(self.rows, np.arange(1, len(self.words.counts)))
        ):
            sorted_values = np.sort(row_values)
            is_first = np.ones(len(sorted_values), bool)
            is_first[1:] = sorted_values[1:] != sorted_values[:-1]
            yield sorted_values[is_first]


@dataclass(frozen=True)
class RarityOrder:
    """An ordering that sorts boilerplate shingles last and the rest by word frequency.

    Prefix filtering gives the same result under any ordering, so the frequency estimates only affect performance.
    """

    word_levels: np.ndarray
    shingle_levels: np.ndarray

    def ranks(self, shingles: Shingles) -> np.ndarray:
        """Return a sort key identifying each shingle: 4 bits of shingle frequency, 8 of word frequency, 52 of hash."""
        cumsum = lengths_to_offsets(
            self.word_levels[_counter_indices(shingles.words.hashes)]
        )
        mean_word_level = (
            cumsum[shingles.starts + shingles.lengths] - cumsum[shingles.starts]
        ) // shingles.lengths
        level = (
            self.shingle_levels[_counter_indices(shingles.hashes)].astype(np.int64) << 8
            | mean_word_level
        )
        return level.view(np.uint64) << np.uint64(52) | shingles.hashes >> np.uint64(12)


def build_rarity_order(texts: DataFrame, size: int) -> RarityOrder:
    """Build the ordering from word and shingle counts in the ``text`` column.

    Counts are aggregated on the executors, so only 4 MB is collected to the driver.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((2, NUM_COUNTERS), np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                shingles = Shingles(batch["text"][row_slice], size)
                counters[0] += np.bincount(
                    _counter_indices(shingles.words.hashes), minlength=NUM_COUNTERS
                )
                counters[1] += np.bincount(
                    _counter_indices(shingles.hashes), minlength=NUM_COUNTERS
                )
        yield _counter_batch(
            {
                i: counts
                for i, counts in enumerate(counters.reshape(_NUM_BLOCKS, -1))
                if counts.any()
            }
        )

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for block, counts in iter_rows(batch, "block", "counts"):
                totals[block] = totals.get(block, 0) + np.frombuffer(counts, np.int64)
        yield _counter_batch(totals)

    schema = "block int, counts binary"
    merged = map_batches(
        map_batches(texts.select("text"), count_partition, schema).repartition("block"),
        merge_counts,
        schema,
    )
    counters = np.zeros((_NUM_BLOCKS, 2 * NUM_COUNTERS // _NUM_BLOCKS), np.int64)
    for block, counts in merged.collect():
        counters[block] = np.frombuffer(counts, np.int64)
    word_counts, shingle_counts = counters.reshape(2, NUM_COUNTERS)
    p10, median = np.quantile(shingle_counts, [0.1, 0.5])
    excess = np.maximum(shingle_counts - median, 0) / (2 * (median - p10) + 2)
    return RarityOrder(
        (4 * np.log2(1 + word_counts)).astype(np.uint8),
        np.minimum(np.log2(1 + excess), 15).astype(np.uint8),
    )


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted, non-empty arrays without duplicates."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (NUM_COUNTERS - 1)


def _counter_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = pa.array(
        [block_counts.tobytes() for block_counts in blocks.values()], pa.binary()
    )
    return pa.record_batch(
        {"block": pa.array(list(blocks), pa.int32()), "counts": counts}
    )
