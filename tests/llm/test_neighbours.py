"""Tests for binary-quantized nearest neighbour search against exact search."""

import numpy as np
import pyarrow as pa
import pytest

from flawtrail.llm import neighbours
from flawtrail.llm.neighbours import build_index, search
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_df


def make_vectors_df(spark, rows):
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


@pytest.mark.parametrize("spread", [100.0, 0.1], ids=["scattered", "clustered"])
def test_recall_and_exact_scores_over_many_blocks(spark, spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(8, 48))[np.arange(3000) % 8] + spread * rng.normal(
        size=(3000, 48)
    )
    vectors_df = make_vectors_df(
        spark, [*enumerate(vectors * rng.uniform(0.1, 9, (3000, 1)))]
    )
    results = collect_sorted_rows(
        search(
            build_index(vectors_df),
            vectors_df.filter("vec_id % 2 = 0"),
            k=5,
            block_values=256 * 1000,
        )
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(3000)
    expected_pairs = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 2)
        for vec_id in np.argsort(-similarities[query_id])[:5]
    }
    assert [rank for _, rank, _, _ in results] == [1, 2, 3, 4, 5] * 1500
    assert len(
        expected_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) >= 0.98 * len(expected_pairs)
    assert all(
        abs(score - similarities[query_id, vec_id]) < 1e-12
        for query_id, _, vec_id, score in results
    )


def test_replicates_only_binary_codes_to_every_query_block(spark, monkeypatch):
    row_counts_by_has_vector = {False: [], True: []}
    original_by_tile = neighbours._by_tile

    def by_tile_spy(queries, rows, *args):
        row_counts_by_has_vector["vector" in rows.columns].append(rows.count())
        return original_by_tile(queries, rows, *args)

    monkeypatch.setattr(neighbours, "_by_tile", by_tile_spy)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 128))[np.arange(4000) // 10] + 0.5 * rng.normal(
        size=(4000, 128)
    )
    vectors_df = make_vectors_df(spark, [*enumerate(vectors)])
    result_df = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 50 = 0"),
        k=5,
        block_values=256 * 20,
    )
    assert result_df.filter("query_id DIV 10 = vec_id DIV 10").count() == 80 * 5
    assert row_counts_by_has_vector[False] == [4 * len(vectors)] * 2 and sum(
        row_counts_by_has_vector[True]
    ) < len(vectors)


def test_handles_invalid_vectors_ties_duplicates_and_extreme_values(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1e300, 0.0]),
        (3, [1e-300, 0.0]),
        (2, [5.0, 0.0]),
        (2, [5.0, 0.0]),
        (4, [-1.0, 0.0]),
        (5, [1.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    index = build_index(vectors_df)
    assert collect_sorted_rows(
        search(index, vectors_df.filter("vec_id NOT IN (3, 4)"), k=5)
    ) == [
        *[(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, -1.0)],
        *[(2, 1, 0, 1.0), (2, 2, 3, 1.0), (2, 3, 4, -1.0)],
    ]
    assert collect_sorted_rows(search(index, vectors_df.filter("vec_id = 4"), k=1)) == [
        (4, 1, 0, -1.0)
    ]


def test_handles_empty_input(spark):
    assert (
        search(
            build_index(make_vectors_df(spark, [])), make_vectors_df(spark, []), k=5
        ).collect()
        == []
    )
