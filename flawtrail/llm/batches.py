"""Helpers for processing text within a task: size-bounded Arrow batches and flat word arrays."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)

Kernel = Callable[[pa.RecordBatch], Mapping | list[tuple]]


def slice_by_bytes(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return row slices of about ``target_bytes``, given texts, numeric lists or byte sizes. Rows are never split."""
    if pa.types.is_list(values.type):
        values = pc.multiply(pc.list_value_length(values), 4)
    sizes = values if pa.types.is_integer(values.type) else pc.binary_length(values)
    starts = find_run_starts(
        lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // target_bytes
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_batches(
    df: DataFrame, func: Callable[[Iterable[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, releasing unused worker memory at the end of each task.

    Several copies of each batch are held off-heap, so the 64 MB default limit is lowered unless the session sets one.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, kernel: Kernel, schema: str, sized_by: str = "text"
) -> DataFrame:
    """Apply ``kernel`` to size-bounded slices, so task memory does not depend on batch size.

    The kernel returns either a mapping of column names to values or a list of row tuples.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[sized_by]):
                if output := kernel(batch[row_slice]):
                    columns = (
                        output
                        if isinstance(output, Mapping)
                        else dict(zip(arrow_schema.names, zip(*output)))
                    )
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return map_batches(df, process_partition, schema)


def iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """Iterate over the given columns of a batch as row tuples of Python values."""
    return zip(*(batch[column].to_pylist() for column in columns))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index where any column differs from its previous value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null strings or binaries into one byte array and return it with the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split a byte array into binary values at ``bounds``, without copying the data."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_struct_fields(lists: pa.ListArray, *field_names: str) -> list[np.ndarray]:
    """Flatten a list-of-structs column into each element's row index, followed by the named numeric fields."""
    elements = lists.flatten()
    row_indices = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return [row_indices, *(elements.field(name).to_numpy() for name in field_names)]


class Words:
    """A flat array of the words in several texts, split on ASCII whitespace.

    ``bounds`` holds the index of each text's first word, and ``counts`` holds its word count.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
        self.values = word_lists.flatten().filter(is_non_empty)
        self.bounds = lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()]
        self.counts = np.diff(self.bounds)
        dict_encoded = self.values.cast(pa.large_binary()).dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        self.hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )[dict_encoded.indices.to_numpy()]
        self._sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.full(len(self.hashes), _BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverses = np.full(len(self.hashes), _INVERSE_BASE, np.uint64).cumprod()

    def windows(self, size: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``size`` words within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def fingerprints(self, starts: np.ndarray, lengths: int | np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each word span, in constant time per span."""
        hashes = (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[
            starts
        ]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(_BASE)
        return hashes ^ (hashes >> np.uint64(29))

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` with single spaces, into texts delimited by ``offsets``."""
        word_lists = pa.LargeListArray.from_arrays(offsets, self.values.take(positions))
        return pc.binary_join(word_lists, pa.scalar(" ", self.values.type))
