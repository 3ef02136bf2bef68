"""Approximate nearest neighbour search by cosine similarity using one-bit quantization (RaBitQ; Gao and Long 2024).

Each unit vector is randomly rotated into ``code_bits`` dimensions and encoded as its sign bits plus a correction
factor: the inner product of the vector and its code. The inner product of a code and a query, divided by that factor,
is an unbiased estimate of the cosine similarity, and the factor also bounds the error. A vector is scored exactly only
if its upper bound reaches the ``k``-th best exact score found so far.

Queries and codes are partitioned into blocks, and each task scans a pair of blocks without shuffling the indexed
vectors. The first scan finds each query's top candidates, whose exact scores set its threshold. The second shortlists
the rows whose upper bound reaches a threshold. Only shortlisted vectors are fetched, once per query block needing them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flawtrail.llm.batches import (
    split_bytes,
    flatten_bytes,
    map_slices,
    find_run_starts,
)
from flawtrail.llm.frames import store
from flawtrail.operators.skew import broadcast_if_small, join_skewed
from flawtrail.session import get_shuffle_partitions

# Approximate block size: in vector components or code bits, whichever is wider, or in bytes for a block of codes.
BLOCK_VALUES = 1 << 22
_CANDIDATES_PER_NEIGHBOUR = 4
_MAX_ESTIMATES_PER_BATCH = 1 << 21
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_SHORTLIST_SCHEMA = "id long, dimensions int, query_block long"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class BitIndex:
    """Materialized ``rows`` of (``id``, ``dimensions``, ``vector``, ``code``, ``correction``) and rotation settings."""

    rows: DataFrame
    code_bits: int
    seed: int


def build_index(
    vectors: DataFrame,
    code_bits: int = 256,
    seed: int = 7,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> BitIndex:
    """Encode all valid rows; no training is needed. A code has at least as many bits as its vector has dimensions.

    Rows are dropped if the id is null or the vector is null, empty, all zeros or has a null or non-finite component.
    """
    encode = partial(_encode, code_bits=code_bits, seed=seed)
    valid_rows = _filter_valid_vectors(vectors, id_column, vector_column)
    schema = f"id long, dimensions int, vector {dict(valid_rows.dtypes)['vector']}, code binary, correction float"
    return BitIndex(
        store(map_slices(valid_rows, encode, schema, sized_by="vector")),
        code_bits,
        seed,
    )


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 2.5,
    block_values: int = BLOCK_VALUES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` neighbours found per query: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    ``confidence`` is the width of the error bound in standard deviations. Results exclude the query's own id and vectors
    of a different dimension, and a query gets fewer than ``k`` rows if there are too few candidates. Ties go to the
    smaller id, and ids are deduplicated by keeping the best score. Invalid queries are dropped as in ``build_index``.
    """
    rotation_params = {"code_bits": index.code_bits, "seed": index.seed}
    block_fraction = F.greatest("dimensions", F.lit(index.code_bits)) / block_values
    queries = _assign_blocks(
        store(_filter_valid_vectors(queries, id_column, vector_column)),
        [],
        "query_block",
        block_fraction,
    )
    query_blocks = broadcast_if_small(
        store(queries.select("dimensions", "query_block").distinct())
    )
    codes = _assign_blocks(
        index.rows.drop("vector"), [], "part", block_fraction / 8
    ).join(query_blocks, "dimensions")

    def rerank(candidates: DataFrame) -> DataFrame:
        shortlist = store(
            candidates.select("id", "dimensions", "query_block").distinct()
        )
        shortlist = _assign_blocks(shortlist, ["query_block"], "part", block_fraction)
        kernel = partial(_search_tile, k=k, confidence=confidence, **rotation_params)
        scored_pairs = _by_tile(
            queries,
            shortlist.join(index.rows, ["id", "dimensions"]),
            kernel,
            _CANDIDATE_SCHEMA,
        )
        return _rank_top_k(scored_pairs, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    count = k * _CANDIDATES_PER_NEIGHBOUR
    top_candidates = _by_tile(
        queries,
        codes,
        partial(_select_top_candidates, count=count, **rotation_params),
        _CANDIDATE_SCHEMA,
    )
    block_assignments = queries.selectExpr(
        "id AS query_id", "dimensions", "query_block"
    )
    initial_results = rerank(
        _rank_top_k(top_candidates, count)
        .join(block_assignments, "query_id")
        .withColumnRenamed("vec_id", "id")
    )
    thresholds = store(
        initial_results.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS bar"
        )
    )
    kernel = partial(_filter_by_score_bound, confidence=confidence, **rotation_params)
    return rerank(
        _by_tile(
            queries.join(thresholds, "id", "left"), codes, kernel, _SHORTLIST_SCHEMA
        )
    )


def _assign_blocks(
    rows: DataFrame, group_keys: list[str], name: str, block_fraction: Column
) -> DataFrame:
    """Add a hash-based block id as column ``name``, within each group of ``dimensions`` and ``group_keys``.

    ``block_fraction`` is the fraction of a block that one row occupies.
    """
    keys = ["dimensions", *group_keys]
    block_counts = broadcast_if_small(
        store(
            rows.groupBy(*keys).agg(F.ceil(F.count("*") * block_fraction).alias(name))
        )
    )
    return join_skewed(rows, block_counts, keys).withColumn(
        name, F.pmod(F.xxhash64("id"), name)
    )


def _by_tile(
    queries: DataFrame, rows: DataFrame, kernel: Callable, schema: str
) -> DataFrame:
    """Apply ``kernel`` to each query block paired with each ``part`` of the rows assigned to it."""
    tile_keys = ["dimensions", "query_block", "part"]
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    replicated_queries = queries.join(
        broadcast_if_small(store(rows.select(tile_keys).distinct())), tile_keys[:2]
    )
    left, right = (
        side.toDF(*side.columns)
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        for side in (replicated_queries, rows)
    )
    return left.cogroup(right).applyInArrow(
        lambda asked, indexed: kernel(asked, indexed), schema
    )


def _rank_top_k(candidates: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= count)


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('Infinity'), false))"
    rows = rows.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return rows.select("id", F.size("vector").alias("dimensions"), "vector")


def _build_rotation(dimensions: int, code_bits: int, seed: int) -> np.ndarray:
    """Build a matrix with orthonormal rows that maps vectors into code space. The seed makes it equal across tasks."""
    bits = -(-max(code_bits, dimensions) // 8) * 8
    q, r = np.linalg.qr(np.random.RandomState(seed).standard_normal((bits, dimensions)))
    return (q * np.sign(np.diag(r))).T


def _to_scaled_matrix(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors and their norms, scaled by powers of two to prevent overflow without rounding."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])
    return values, np.sqrt((values * values).sum(axis=1))


def _encode(batch: pa.RecordBatch, code_bits: int, seed: int) -> dict:
    batch = batch.sort_by("dimensions")
    dimensions = batch["dimensions"].to_numpy()
    codes = []
    corrections = []
    run_starts = find_run_starts(dimensions)
    for start, end in zip(run_starts, [*run_starts[1:], len(batch)]):
        values, norms = _to_scaled_matrix(batch["vector"][start:end])
        rotated = (
            values
            / norms[:, None]
            @ _build_rotation(dimensions[start], code_bits, seed)
        )
        packed = np.packbits(rotated > 0, axis=1)
        codes.append(
            split_bytes(packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1])
        )
        corrections.append(np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1]))
    columns = dict(zip(batch.schema.names, batch.columns))
    return {
        **columns,
        "code": pa.concat_arrays(codes),
        "correction": np.concatenate(corrections).astype(np.float32),
    }


def _build_estimators(indexed: pa.Table, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an estimator column and a standard error for each code.

    The inner product of a rotated query and an estimator column approximates the cosine similarity.
    """
    corrections = indexed["correction"].to_numpy()
    signs = (
        np.unpackbits(flatten_bytes(indexed["code"].combine_chunks())[0])
        .reshape(-1, bits)
        .astype(np.float32)
        * 2
        - 1
    )
    errors = np.sqrt(np.maximum(1 - corrections**2, 1e-6) / (bits - 1)) / corrections
    return (signs / (corrections * np.float32(np.sqrt(bits)))[:, None]).T, errors


def _scan(
    asked: pa.Table, codes: pa.Table, code_bits: int, seed: int
) -> Iterator[tuple]:
    """Yield (query slice, code slice, estimates, standard errors) batches, with self-matches masked to ``-inf``."""
    queries, norms = _to_scaled_matrix(asked["vector"].combine_chunks())
    rotated = (
        queries / norms[:, None] @ _build_rotation(queries.shape[1], code_bits, seed)
    ).astype(np.float32)
    query_ids = asked["id"].to_numpy()
    ids = codes["id"].to_numpy()
    bits = rotated.shape[1]
    for code_slice in _iter_slices(
        len(codes), max(1, _MAX_ESTIMATES_PER_BATCH // bits)
    ):
        estimators, errors = _build_estimators(codes[code_slice], bits)
        for query_slice in _iter_slices(
            len(asked), max(1, _MAX_ESTIMATES_PER_BATCH // len(errors))
        ):
            yield query_slice, code_slice, np.where(
                query_ids[query_slice, None] != ids[code_slice],
                rotated[query_slice] @ estimators,
                -np.inf,
            ), errors


def _iter_slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))


def _select_top_candidates(
    asked: pa.Table, codes: pa.Table, count: int, code_bits: int, seed: int
) -> pa.Table:
    query_ids = asked["id"].to_numpy()
    ids = codes["id"].to_numpy()
    top_by_slice = {}
    for query_slice, code_slice, estimates, _ in _scan(asked, codes, code_bits, seed):
        top = np.argpartition(estimates, -min(count, estimates.shape[1]))[:, -count:]
        columns = (
            np.repeat(query_ids[query_slice], top.shape[1]),
            ids[code_slice][top],
            np.take_along_axis(estimates, top, axis=1),
        )
        candidates = pa.table(
            [column.ravel() for column in columns], schema=_RESULT_SCHEMA
        )
        top_by_slice[query_slice.start] = _select_top_k(
            pa.concat_tables(
                [
                    candidates,
                    top_by_slice.get(query_slice.start, _RESULT_SCHEMA.empty_table()),
                ]
            ),
            count,
        )
    return pa.concat_tables(top_by_slice.values())


def _filter_by_score_bound(
    asked: pa.Table, codes: pa.Table, confidence: float, code_bits: int, seed: int
) -> pa.Table:
    thresholds = asked["bar"].fill_null(-np.inf).to_numpy()
    is_candidate = np.zeros(len(codes), bool)
    for query_slice, code_slice, estimates, errors in _scan(
        asked, codes, code_bits, seed
    ):
        is_candidate[code_slice] |= (
            estimates + confidence * errors >= thresholds[query_slice, None]
        ).any(axis=0)
    return codes.select(["id", "dimensions", "query_block"]).filter(is_candidate)


def _search_tile(
    asked: pa.Table,
    indexed: pa.Table,
    k: int,
    confidence: float,
    code_bits: int,
    seed: int,
) -> pa.Table:
    (queries, query_norms), (vectors, norms) = (
        _to_scaled_matrix(side["vector"].combine_chunks()) for side in (asked, indexed)
    )
    query_ids = asked["id"].to_numpy()
    ids = indexed["id"].to_numpy()
    rotation = _build_rotation(queries.shape[1], code_bits, seed)
    estimators, errors = _build_estimators(indexed, rotation.shape[1])

    def rerank(query_indices: np.ndarray, vector_indices: np.ndarray) -> pa.Table:
        step = max(1, _MAX_ESTIMATES_PER_BATCH // queries.shape[1])
        chunks = (
            slice(start, start + step)
            for start in range(0, len(query_indices) + 1, step)
        )
        dot_products = np.concatenate(
            [
                (queries[query_indices[chunk]] * vectors[vector_indices[chunk]]).sum(
                    axis=1
                )
                for chunk in chunks
            ]
        )
        scores = dot_products / (query_norms[query_indices] * norms[vector_indices])
        return _select_top_k(
            pa.table(
                [query_ids[query_indices], ids[vector_indices], scores],
                schema=_RESULT_SCHEMA,
            ),
            k,
        )

    results = []
    for rows in np.array_split(
        np.arange(len(queries)), -(-len(queries) * len(ids) // _MAX_ESTIMATES_PER_BATCH)
    ):
        estimates = (queries[rows] / query_norms[rows, None] @ rotation).astype(
            np.float32
        ) @ estimators
        is_not_self = query_ids[rows, None] != ids
        kth_estimates = np.partition(
            np.where(is_not_self, estimates, -np.inf), -min(k, len(ids))
        )[:, -min(k, len(ids))]
        query_indices, vector_indices = np.nonzero(
            is_not_self & (estimates >= kth_estimates[:, None])
        )
        thresholds = _kth_scores(
            rerank(rows[query_indices], vector_indices), query_ids[rows], k
        )
        query_indices, vector_indices = np.nonzero(
            is_not_self & (estimates + confidence * errors >= thresholds[:, None])
        )
        results.append(rerank(rows[query_indices], vector_indices))
    return _select_top_k(pa.concat_tables(results), k)


def _select_top_k(pairs: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` distinct ids per query, sorted by query id and descending score."""
    pairs = pairs.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    pairs = pairs.sort_by(
        [
            ("query_id", "ascending"),
            ("score_max", "descending"),
            ("vec_id", "ascending"),
        ]
    )
    query_ids = pairs["query_id"].to_numpy()
    return pairs.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    ).rename_columns(_RESULT_SCHEMA.names)


def _kth_scores(top_k: pa.Table, query_ids: np.ndarray, k: int) -> np.ndarray:
    """Return each query's ``k``-th best score, or ``-inf`` if it has fewer than ``k`` results."""
    result_query_ids = top_k["query_id"].to_numpy()
    scores = np.append(top_k["score"].to_numpy(), -np.inf)
    start = np.searchsorted(result_query_ids, query_ids)
    end = np.searchsorted(result_query_ids, query_ids, "right")
    return scores[np.where(end - start == k, end - 1, -1)]
