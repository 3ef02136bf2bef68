"""Align the output of two tokenizers, A and B, on the same texts, to transfer labels or logits between them.

Each tokenization is a sparse token-by-byte incidence matrix. The product ``A @ B.T`` gives the overlapping tokens and
their number of shared bytes. Overlapping tokens form *groups*, which end at token boundaries common to both sides, and
the product of the two token-by-group incidence matrices links all tokens within a group.

Groups never cross a boundary between text segments (see ``vocabularies``), so a task aligns each distinct segment once
per block of texts. Multiplying the text-by-segment and segment-by-id-pair matrices then gives each text's links.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flawtrail.llm.batches import (
    slice_by_bytes,
    split_bytes,
    flatten_bytes,
    map_batches,
    lengths_to_offsets,
)
from flawtrail.llm.frames import KEY, select_keyed_texts, store
from flawtrail.llm.sparse import Csr
from flawtrail.llm.vocabularies import Encoder, Vocabulary
from flawtrail.operators.skew import BROADCAST_ROWS, broadcast_if_small, join_skewed

BLOCK_BYTES = 8 << 20
# An id pair is packed into one integer as ``a_id << ID_BITS | b_id``.
ID_BITS = 20

_ROW_COLUMNS = ["doc_id", *KEY]
_ROW_SCHEMA = "doc_id long, doc long, version int"
_COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
# Possible final bytes of a whitespace character. A space following one of them may belong to the same token.
_IS_SPACE_FINAL_BYTE = np.isin(
    np.arange(256),
    [
        char.encode()[-1]
        for char in map(chr, range(0x3001))
        if char.isspace() or char in "\u180e\u2581"
    ],
)


def align(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, its key, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and the alignment for each input row.

    ``groups`` lists the token ids as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the sorted, distinct id pairs that share a
    group, and ``times`` holds their counts. Both tokenizers encode the text with a leading space and no special tokens.
    A text that is null, empty or does not round-trip through both tokenizers has no tokens: it gets zero counts, empty
    lists and empty ``groups``. Long texts are aligned in full, so memory grows with text length. Duplicate rows and
    null ids are preserved.
    """
    schema = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            "groups string, pairs array<long>, times array<long>",
        ]
    )
    return _map_blocks(
        select_keyed_texts(docs, id_column, text_column), a, b, _summaries, schema
    )


def compute_token_links(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``a_ids``, ``b_ids`` and the links between positions in these two lists for each input row.

    ``overlaps`` holds (``a``, ``b``, ``bytes``) for tokens that share bytes, and ``links`` holds (``a``, ``b``) for
    tokens that share a group. Edge cases are handled as in ``align``.
    """
    schema = (
        "a_ids array<int>, b_ids array<int>, overlaps array<struct<a: int, b: int, bytes: int>>, "
        "links array<struct<a: int, b: int>>"
    )
    return _map_blocks(
        select_keyed_texts(docs, id_column, text_column),
        a,
        b,
        _iter_position_links,
        schema,
    ).drop(*KEY)


class PairCounts:
    """Document frequency of each linked id pair. The constructor materializes the ``align`` output and the counts.

    Duplicate rows count as one document. ``broadcast_rows`` affects speed and memory only.
    """

    def __init__(self, aligned: DataFrame, broadcast_rows: int = BROADCAST_ROWS):
        self._rows = store(aligned.withColumn("row", F.monotonically_increasing_id()))
        self._broadcast_rows = broadcast_rows
        keys = self._rows.select(*KEY, "row")
        duplicate_keys = (
            keys.groupBy(*KEY)
            .agg(F.min("row").alias("first"), F.count("*").alias("copies"))
            .where("copies > 1")
        )
        duplicate_rows = store(
            join_skewed(keys, duplicate_keys, KEY).where("row <> first").select("row")
        )
        doc_pairs = self._rows.join(
            broadcast_if_small(duplicate_rows), "row", "left_anti"
        ).select(F.explode("pairs").alias("pair"))
        counts = doc_pairs.groupBy("pair").agg(F.count("*").alias("documents"))
        counts = store(
            counts.withColumn("a_id", F.shiftright("pair", ID_BITS).cast("int"))
        )
        max_counts = counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
        self._counts = join_skewed(counts, max_counts, ["a_id"]).withColumn(
            "is_best", F.expr("documents = highest")
        )

    def table(self) -> DataFrame:
        """Return (``a_id``, ``b_id``, ``documents``, ``is_best``). All pairs tied for an A id's top count are best."""
        return self._counts.selectExpr(
            "a_id", f"int(pair % {1 << ID_BITS}) AS b_id", "documents", "is_best"
        )

    def by_document(self) -> DataFrame:
        """Return the aligned rows with their pairs replaced by ``n_best`` and ``count_sum``.

        ``n_best`` counts the links whose pair is best, and ``count_sum`` sums document frequencies over all links.
        The most frequent pairs are broadcast and only the rest are shuffled, to avoid skew on hot join keys.
        """
        counts = self._counts.select("pair", "documents", "is_best")
        threshold = self._rarest_broadcast()
        hot_pairs = F.broadcast(store(counts.where(F.col("documents") >= threshold)))
        links = self._rows.selectExpr(
            "row", "inline(arrays_zip(pairs, times)) AS (pair, times)"
        )
        joined = links.join(hot_pairs, "pair")
        if threshold > 1:
            joined = joined.unionByName(
                links.join(hot_pairs, "pair", "left_anti").join(counts, "pair")
            )
        totals = joined.groupBy("row").agg(
            F.expr("sum(if(is_best, times, 0)) AS n_best"),
            F.expr("sum(times * documents) AS count_sum"),
        )
        result = self._rows.drop("pairs", "times").join(totals, "row", "left")
        return result.fillna(0, ["n_best", "count_sum"]).drop("row", *KEY)

    def _rarest_broadcast(self) -> int:
        """Return the lowest power-of-two frequency threshold that keeps the broadcast within ``broadcast_rows``."""
        bit_length = F.length(F.bin("documents")).alias("level")
        total = 0
        for bit_length, num_pairs in sorted(
            self._counts.groupBy(bit_length).count().collect(), reverse=True
        ):
            total += num_pairs
            if total > self._broadcast_rows:
                return 1 << bit_length
        return 1


@dataclass(frozen=True)
class _Tokens:
    """Flattened token ``ids`` of several segments, delimited by ``bounds``, and their token-by-byte incidence matrix."""

    ids: np.ndarray
    bounds: np.ndarray
    incidence: Csr

    @classmethod
    def of(cls, ids: pa.LargeListArray, encoder: Encoder) -> "_Tokens":
        flat_ids = ids.flatten().to_numpy()
        offsets = lengths_to_offsets(
            pc.binary_length(encoder.token_bytes).to_numpy()[flat_ids]
        )
        bounds = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return cls(
            flat_ids,
            bounds,
            Csr.incidence(offsets, np.arange(offsets[-1]), offsets[-1]),
        )


class _Alignment:
    """Tokens, groups and links for several segments.

    ``is_spelled`` marks the segments that round-trip through both tokenizers. The others have no tokens.
    """

    def __init__(self, segments: pa.Array, encoders: list[Encoder]):
        texts = [segment.decode(errors="replace") for segment in segments.to_pylist()]
        encoded = [_to_id_list_array(encoder.encode(texts)) for encoder in encoders]
        is_lossless = pc.and_(
            *(
                pc.equal(_decode_to_bytes(*side), segments)
                for side in zip(encoded, encoders)
            )
        )
        self.is_spelled = is_lossless.to_numpy(zero_copy_only=False)
        self.a, self.b = (
            _Tokens.of(pc.if_else(is_lossless, ids, None), encoder)
            for ids, encoder in zip(encoded, encoders)
        )
        self.overlaps = self.a.incidence @ self.b.incidence.transposed()
        a_groups = _build_group_incidence(self.overlaps)
        b_groups = _build_group_incidence(self.overlaps.transposed())
        self._a_members = a_groups.transposed()
        self._b_members = b_groups.transposed()
        self.links = a_groups @ self._b_members
        self._group_bounds = np.searchsorted(self._a_members.offsets, self.a.bounds)

    def counts(self) -> np.ndarray:
        """Return per-segment counts, with one row for each of ``_COUNT_COLUMNS``."""
        return np.diff(
            [
                self.a.bounds,
                self.b.bounds,
                self._group_bounds,
                self.links.offsets[self.a.bounds],
            ]
        )

    def id_pairs(self) -> Csr:
        """Return a segment-by-id-pair matrix with one entry per link."""
        pairs = self.a.ids[self.links.rows] << ID_BITS | self.b.ids[self.links.columns]
        return Csr.incidence(self.links.offsets[self.a.bounds], pairs, 1 << 2 * ID_BITS)

    def listings(self) -> pa.Array:
        """Format each segment's groups as a string."""
        sides = (
            _join_by_offsets(
                pa.array(tokens.ids).cast(pa.large_string()), members.offsets, ","
            )
            for tokens, members in (
                (self.a, self._a_members),
                (self.b, self._b_members),
            )
        )
        return _join_by_offsets(
            pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string())),
            self._group_bounds,
            ";",
        )


def _build_group_incidence(overlaps: Csr) -> Csr:
    """Build the token-by-group matrix. A token starts a group unless it and its predecessor overlap the same token."""
    is_group_start = np.ones(len(overlaps.offsets) - 1, bool)
    is_group_start[1:] = (
        overlaps.columns[overlaps.offsets[1:-1]]
        != overlaps.columns[overlaps.offsets[1:-1] - 1]
    )
    return Csr.incidence(
        np.arange(len(is_group_start) + 1),
        np.cumsum(is_group_start) - 1,
        np.count_nonzero(is_group_start),
    )


def _to_id_list_array(ids: list[list[int]]) -> pa.LargeListArray:
    offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
    return pa.LargeListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(ids), np.int64, offsets[-1])
    )


def _decode_to_bytes(ids: pa.LargeListArray, encoder: Encoder) -> pa.Array:
    return _join_by_offsets(encoder.token_bytes.take(ids.values), ids.offsets, b"")


def _join_by_offsets(
    values: pa.Array, offsets: np.ndarray, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, values),
        pa.scalar(separator, values.type),
    )


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each non-empty text with a space and split it. Return the segments and each text's offset into them."""
    data, bounds = flatten_bytes(texts)
    is_non_empty = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][is_non_empty], ord(" "))
    bounds = bounds + lengths_to_offsets(is_non_empty)
    is_boundary = np.append(data == ord(" "), True)
    is_boundary[1:] &= ~_IS_SPACE_FINAL_BYTE[data]
    is_boundary[bounds] = True
    segment_bounds = np.flatnonzero(is_boundary)
    return split_bytes(data, segment_bounds), np.searchsorted(segment_bounds, bounds)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[bounds])


def _summaries(
    block: pa.RecordBatch, encoders: list[Encoder]
) -> Iterator[tuple[slice, list]]:
    segments, bounds = _split_segments(block["text"])
    dict_encoded = segments.dictionary_encode()
    slices = list(slice_by_bytes(dict_encoded.dictionary, BLOCK_BYTES // 32)) or [
        slice(0)
    ]
    alignments = (
        _Alignment(dict_encoded.dictionary[row_slice], encoders) for row_slice in slices
    )
    results = [
        (
            alignment.is_spelled,
            alignment.counts(),
            alignment.listings(),
            alignment.id_pairs(),
        )
        for alignment in alignments
    ]
    concat_funcs = np.concatenate, np.hstack, pa.concat_arrays, Csr.stacked
    is_lossless, counts, group_strings, pairs = (
        concat(parts) for concat, parts in zip(concat_funcs, zip(*results))
    )
    indices = dict_encoded.indices.to_numpy()
    sizes = np.diff(bounds)
    del segments, results
    for row_slice in slice_by_bytes(block["text"]):
        segment_ids = indices[bounds[row_slice.start] : bounds[row_slice.stop]]
        is_aligned = (
            _sums(is_lossless[segment_ids], lengths_to_offsets(sizes[row_slice]))
            == sizes[row_slice]
        )
        segment_ids, offsets = segment_ids[
            np.repeat(is_aligned, sizes[row_slice])
        ], lengths_to_offsets(sizes[row_slice] * is_aligned)
        pair_counts = Csr.incidence(offsets, segment_ids, len(is_lossless)) @ pairs
        lists = (
            pa.LargeListArray.from_arrays(pair_counts.offsets, values)
            for values in (pair_counts.columns, pair_counts.values)
        )
        yield row_slice, [
            *(_sums(values[segment_ids], offsets) for values in counts),
            _join_by_offsets(group_strings.take(segment_ids), offsets, ";"),
            *lists,
        ]


def _iter_position_links(
    block: pa.RecordBatch, encoders: list[Encoder]
) -> Iterator[tuple[slice, list]]:
    for row_slice in slice_by_bytes(block["text"]):
        segments, bounds = _split_segments(block["text"][row_slice])
        alignment = _Alignment(segments, encoders)
        a_bounds = alignment.a.bounds[bounds]
        b_bounds = alignment.b.bounds[bounds]
        columns = [
            pa.LargeListArray.from_arrays(a_bounds, alignment.a.ids),
            pa.LargeListArray.from_arrays(b_bounds, alignment.b.ids),
            _build_link_lists(
                alignment.overlaps, a_bounds, b_bounds, ["a", "b", "bytes"]
            ),
            _build_link_lists(alignment.links, a_bounds, b_bounds, ["a", "b"]),
        ]
        is_aligned = _sums(alignment.is_spelled, bounds) == np.diff(bounds)
        yield row_slice, [
            pc.if_else(is_aligned, column, pa.scalar([], column.type))
            for column in columns
        ]


def _build_link_lists(
    links: Csr, a_bounds: np.ndarray, b_bounds: np.ndarray, fields: list[str]
) -> pa.LargeListArray:
    """Convert an A-by-B token matrix to one list of entries per text, with positions relative to that text."""
    offsets = links.offsets[a_bounds]
    a_starts, b_starts = (
        np.repeat(bounds[:-1], np.diff(offsets)) for bounds in (a_bounds, b_bounds)
    )
    entries = [links.rows - a_starts, links.columns - b_starts, links.values][
        : len(fields)
    ]
    return pa.LargeListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(entries, fields)
    )


def _map_blocks(
    texts: DataFrame, a: Vocabulary, b: Vocabulary, kernel: Callable, added: str
) -> DataFrame:
    """Apply ``kernel`` to blocks of about ``BLOCK_BYTES``, appending each slice's output to its id and key columns."""
    schema = f"{_ROW_SCHEMA}, {added}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoders = None
        for block in _blocks(batches):
            encoders = encoders or _get_encoders(a, b)
            for row_slice, columns in kernel(block, encoders):
                columns = [*block[row_slice].select(_ROW_COLUMNS).columns, *columns]
                yield pa.record_batch(columns, names=arrow_schema.names).cast(
                    arrow_schema
                )

    return map_batches(texts, process_partition, schema)


def _get_encoders(*vocabularies: Vocabulary) -> list[Encoder]:
    encoders = [vocabulary.encoder() for vocabulary in vocabularies]
    if any(len(encoder.token_bytes) > 1 << ID_BITS for encoder in encoders):
        raise ValueError(f"A vocabulary may have at most {1 << ID_BITS} entries.")
    return encoders


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
