"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

Vectors are quantized to integers, so scores are exact and ties are reproducible across machines. Anchors and candidates
are hash-partitioned into blocks, and each task multiplies a pair of blocks tile by tile using Strassen's algorithm. The
first pass runs within each label and keeps a top-k heap of positives per anchor. Their scores define the score windows
for a second pass over all rows, which keeps a heap per (anchor, positive) pair. The global top k is contained in the
union of the per-block top k, so merging the heaps in Spark gives the exact result.
"""

import heapq
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flawtrail.llm import strassen
from flawtrail.llm.frames import store
from flawtrail.operators.skew import broadcast_if_small, first_per_key, join_skewed
from flawtrail.session import get_shuffle_partitions

# Approximate number of vector components per block, and the tile size in anchors, candidates and components.
BLOCK_VALUES = 1 << 20
TILE_SIDE = 512
# Approximate memory overhead of a row and its heaps, measured in vector components.
_ROW_VALUES = 64
_INT64 = np.iinfo(np.int64)
_CANDIDATE_SCHEMA = "anchor_id long, slot long, id long, score long"


def quantize_vectors(
    vectors: DataFrame,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return materialized (``id``, ``label``, ``vector``) rows, quantizing each component to ``floor(scale * x)``.

    Rows with a null id, label or vector are dropped, as are vectors with a component that is null, non-finite or
    overflows int64. Rows are deduplicated by id, keeping the smallest label and then the smallest vector.
    """
    scaled = F.transform(
        vector_column, lambda component: component.cast("double") * scale
    )
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).alias("label"),
        scaled.alias("vector"),
    )
    fits_int64 = f"forall(vector, x -> coalesce(abs(x) < {float(_INT64.max)}D, false))"
    valid_rows = rows.filter(f"id IS NOT NULL AND label IS NOT NULL AND {fits_int64}")
    quantized = valid_rows.withColumn(
        "vector", F.transform("vector", lambda component: F.floor(component))
    )
    return store(first_per_key(quantized, ["id"], ["label", "vector"]))


def mine_hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[float, float] = (0.8, 1.0),
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``) rows.

    ``rows`` and ``anchors`` are outputs of ``quantize_vectors``, or subsets of them. Scores are inner products, ranked
    in descending order with ties going to the smaller id. An anchor's positives are the top ``positives`` other rows
    with the same label. For each positive, the result has the top ``negatives`` rows with a different label whose score
    is within ``window`` times the positive's score, inclusive. Positives that score below zero and anchors without
    positives therefore produce no rows.

    Shorter vectors, including empty ones, are zero-padded, and very long vectors are multiplied in chunks. Pairs whose
    score overflows int64 are skipped. ``block_values`` only affects speed and memory usage.
    """
    low, high = (Fraction(bound).limit_denominator(10**6) for bound in window)
    if min(positives, negatives) < 1 or low > high:
        raise ValueError(
            "positives and negatives must be at least 1, and the window must not be empty"
        )
    positive_candidates = _search_blocks(
        anchors,
        rows,
        ["label"],
        partial(_find_positives, count=positives),
        block_values,
    )
    positive_pairs = store(
        _merge_heaps(positive_candidates, positives).selectExpr(
            "anchor_id", "rank - 1 AS slot", "id", "score"
        )
    )
    scores = F.sort_array(F.collect_list("score"), asc=False).alias("scores")
    scored_anchors = store(
        anchors.join(
            positive_pairs.groupBy(F.col("anchor_id").alias("id")).agg(scores), "id"
        )
    )
    negative_candidates = _search_blocks(
        scored_anchors,
        rows,
        [],
        partial(_find_negatives, count=negatives, low=low, high=high),
        block_values,
    )
    return (
        _merge_heaps(negative_candidates, negatives)
        .withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        .join(
            positive_pairs.toDF("anchor_id", "slot", "positive_id", "positive_score"),
            ["anchor_id", "slot"],
        )
        .select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
    )


def _search_blocks(
    anchors: DataFrame,
    rows: DataFrame,
    join_keys: list[str],
    kernel: Callable,
    block_values: int,
) -> DataFrame:
    """Apply ``kernel`` to every pair of an anchor block and a row block that match on ``join_keys``."""

    def count_blocks(name: str) -> Column:
        return F.ceil(F.sum(F.size("vector") + _ROW_VALUES) / block_values).alias(name)

    sides = {"anchor_block": anchors, "row_block": rows}
    block_counts = [
        side.groupBy(*join_keys).agg(count_blocks(name)) for name, side in sides.items()
    ]
    if join_keys:
        blocks_per_key = broadcast_if_small(
            store(block_counts[0].join(block_counts[1], join_keys))
        )
        anchors, rows = (
            join_skewed(side, blocks_per_key, join_keys) for side in sides.values()
        )
    else:
        totals = {
            name: F.lit(count_df.first()[0] or 1).cast("long")
            for name, count_df in zip(sides, block_counts)
        }
        anchors, rows = (side.withColumns(totals) for side in sides.values())

    def group_by_block_pair(
        side: DataFrame, block_column: str, other_block_column: str
    ):
        # Re-alias the columns to avoid self-join ambiguity when both sides come from the same table.
        side = side.toDF(*side.columns).withColumn(
            block_column, F.pmod(F.xxhash64("id"), block_column)
        )
        side = side.withColumn(
            other_block_column,
            F.expr(f"explode(sequence(0L, {other_block_column} - 1))"),
        )
        return side.repartition(
            get_shuffle_partitions(side.sparkSession), *join_keys, *sides
        ).groupBy(*join_keys, *sides)

    cogrouped = group_by_block_pair(anchors, "anchor_block", "row_block").cogroup(
        group_by_block_pair(rows, "row_block", "anchor_block")
    )
    return cogrouped.applyInArrow(
        lambda anchor_block, row_block: kernel(anchor_block, row_block),
        _CANDIDATE_SCHEMA,
    )


def _merge_heaps(heaps: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` entries per anchor and slot with their ``rank``. Each task applies a local limit first."""
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    )
    return heaps.withColumn("rank", rank).filter(F.col("rank") <= count)


class _TopKHeaps:
    """Per-anchor min-heaps of the top ``count`` rows that score between ``floors`` and ``ceilings``, inclusive.

    Rows must be offered in ascending id order. Later rows then lose ties, so a full heap can raise its lower bound
    above its minimum score.
    """

    def __init__(self, count: int, floors: np.ndarray, ceilings: np.ndarray):
        self._count = count
        self._floors = floors
        self._ceilings = ceilings
        self._heaps = [[] for _ in floors]

    def offer(
        self,
        anchors: slice,
        ids: np.ndarray,
        scores: np.ndarray,
        is_eligible: np.ndarray,
    ) -> None:
        """Update the heaps from a tile of scores, pushing at most ``count`` entries per anchor."""
        is_candidate = (
            is_eligible
            & (scores >= self._floors[anchors, None])
            & (scores <= self._ceilings[anchors, None])
        )
        tile_rows, tile_cols = np.nonzero(is_candidate)
        order = np.lexsort((~scores[tile_rows, tile_cols], tile_rows))
        top_k = order[
            np.arange(len(tile_rows)) - np.searchsorted(tile_rows, tile_rows)
            < self._count
        ]
        entries = (
            tile_rows[top_k] + anchors.start,
            scores[tile_rows[top_k], tile_cols[top_k]],
            ids[tile_cols[top_k]],
        )
        for anchor_index, score, row_id in zip(
            *(column.tolist() for column in entries)
        ):
            heap = self._heaps[anchor_index]
            (heapq.heappush if len(heap) < self._count else heapq.heappushpop)(
                heap, (score, -row_id)
            )
            if len(heap) == self._count:
                self._floors[anchor_index] = min(heap[0][0] + 1, _INT64.max)

    def entries(self, anchor_ids: list[int], slot: int) -> pa.Table:
        """Return all heap entries as ``_CANDIDATE_SCHEMA`` rows."""
        candidates = [
            (anchor_id, slot, -key, score)
            for anchor_id, heap in zip(anchor_ids, self._heaps)
            for score, key in heap
        ]
        return pa.table(
            list(np.array(candidates, np.int64).reshape(-1, 4).T),
            ["anchor_id", "slot", "id", "score"],
        )


def _find_positives(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    rows = rows.sort_by("id")
    anchor_ids = anchors["id"].to_numpy()
    ids = rows["id"].to_numpy()
    heaps = _TopKHeaps(
        count, np.full(len(anchors), _INT64.min), np.full(len(anchors), _INT64.max)
    )
    for anchor_slice, row_slice, scores, fits_int64 in _iter_scored_tiles(
        anchors, rows
    ):
        heaps.offer(
            anchor_slice,
            ids[row_slice],
            scores,
            fits_int64 & (anchor_ids[anchor_slice, None] != ids[row_slice]),
        )
    return heaps.entries(anchor_ids.tolist(), 0)


def _find_negatives(
    anchors: pa.Table, rows: pa.Table, count: int, low: Fraction, high: Fraction
) -> pa.Table:
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    unique_labels = anchors["label"].unique()
    anchor_labels, labels = (
        pc.index_in(side["label"], unique_labels).fill_null(-1).to_numpy()
        for side in (anchors, rows)
    )
    positive_scores = anchors["scores"].to_pylist()

    def build_slot_heaps(slot: int) -> _TopKHeaps:
        bounds = [
            (
                (ceil(values[slot] * low), floor(values[slot] * high))
                if values[slot:]
                else (1, 0)
            )
            for values in positive_scores
        ]
        return _TopKHeaps(
            count,
            *np.array(bounds, object)
            .reshape(-1, 2)
            .clip(_INT64.min, _INT64.max)
            .astype(np.int64)
            .T,
        )

    heaps_by_slot = [
        build_slot_heaps(slot)
        for slot in range(max(map(len, positive_scores), default=1))
    ]
    for anchor_slice, row_slice, scores, fits_int64 in _iter_scored_tiles(
        anchors, rows
    ):
        is_eligible = fits_int64 & (
            anchor_labels[anchor_slice, None] != labels[row_slice]
        )
        for heaps in heaps_by_slot:
            heaps.offer(anchor_slice, ids[row_slice], scores, is_eligible)
    return pa.concat_tables(
        heaps.entries(anchors["id"].to_pylist(), slot)
        for slot, heaps in enumerate(heaps_by_slot)
    )


def _iter_scored_tiles(
    anchors: pa.Table, rows: pa.Table
) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray | bool]]:
    """Yield each tile's anchor slice, row slice, scores and a mask of the scores that fit in int64."""
    left = anchors["vector"].combine_chunks()
    right = rows["vector"].combine_chunks()
    for row_slice in _tile_slices(len(right)):
        for anchor_slice in _tile_slices(len(left)):
            yield anchor_slice, row_slice, *_compute_scores(
                left[anchor_slice], right[row_slice]
            )


def _compute_scores(
    left: pa.ListArray, right: pa.ListArray
) -> tuple[np.ndarray, np.ndarray | bool]:
    chunks = _tile_slices(
        min(pc.max(pc.list_value_length(side)).as_py() for side in (left, right))
    )
    scores = np.zeros((len(left), len(right)), np.int64)
    score_bound = 0
    for chunk in chunks:
        left_matrix = _to_padded_matrix(left, chunk)
        right_matrix = _to_padded_matrix(right, chunk)
        scores += strassen.multiply(left_matrix, right_matrix.T)
        score_bound += (
            int(np.abs(left_matrix).max())
            * int(np.abs(right_matrix).max())
            * left_matrix.shape[1]
        )
    if score_bound <= _INT64.max:
        return scores, True
    # An overflowed score is off by a multiple of 2**64, so an approximate floating-point product can detect it.
    approx_scores = sum(
        _to_padded_matrix(left, chunk).astype(float)
        @ _to_padded_matrix(right, chunk).T.astype(float)
        for chunk in chunks
    )
    return scores, np.abs(approx_scores - scores) < _INT64.max


def _tile_slices(length: int) -> list[slice]:
    return [
        slice(start, min(start + TILE_SIDE, length))
        for start in range(0, length, TILE_SIDE)
    ]


def _to_padded_matrix(vectors: pa.ListArray, components: slice) -> np.ndarray:
    """Return the selected components of each vector as a matrix, zero-padding shorter vectors."""
    sliced = pc.list_slice(vectors, components.start, components.stop)
    is_present = (
        np.arange(components.stop - components.start)
        < pc.list_value_length(sliced).to_numpy()[:, None]
    )
    matrix = np.zeros(is_present.shape, np.int64)
    matrix[is_present] = sliced.flatten().to_numpy()
    return matrix
