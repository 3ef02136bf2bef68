"""Tests for hard negative mining against brute-force scoring with Python's arbitrary-precision integers."""

from math import floor, isfinite
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flawtrail.llm import strassen
from flawtrail.llm.negatives import quantize_vectors, mine_hard_negatives
from tests.compare import collect_sorted_rows
from tests.llm.corpus import make_df


def make_labelled_df(spark, rows, label_type=pa.int32()):
    return make_df(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=label_type,
    )


def naive_mine_negatives(
    rows: list[tuple], anchor_step: int, count: int = 5
) -> list[tuple]:
    valid_vectors = {
        row_id: (label, [floor(256 * x) for x in vector])
        for row_id, vector, label in rows
        if None not in (row_id, vector, label)
        and all(x is not None and isfinite(x) for x in vector)
    }
    triplets = []
    for anchor, (label, vector) in valid_vectors.items():
        if anchor % anchor_step == 0:
            scores = {
                vec_id: sum(map(mul, vector, candidate))
                for vec_id, (_, candidate) in valid_vectors.items()
                if vec_id != anchor
            }
            ranked_ids = sorted(
                (vec_id for vec_id in scores if abs(scores[vec_id]) < 2**63),
                key=lambda vec_id: (-scores[vec_id], vec_id),
            )
            negatives = [
                vec_id for vec_id in ranked_ids if valid_vectors[vec_id][0] != label
            ]
            for positive in [
                vec_id for vec_id in ranked_ids if valid_vectors[vec_id][0] == label
            ][:count]:
                hard_negatives = [
                    vec_id
                    for vec_id in negatives
                    if 80 * scores[positive]
                    <= 100 * scores[vec_id]
                    <= 100 * scores[positive]
                ]
                for rank, negative in enumerate(hard_negatives[:count], 1):
                    triplets.append(
                        (
                            anchor,
                            positive,
                            rank,
                            negative,
                            scores[positive],
                            scores[negative],
                        )
                    )
    return sorted(triplets)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 11), min_size=3, max_size=3),
    st.integers(1, 3),
    st.sampled_from([9, 2**62]),
)
def test_strassen_matches_matmul_for_any_shape_including_overflow(
    shape, leaf_size, max_value
):
    rng = np.random.default_rng(shape)
    left = rng.integers(-max_value, max_value, shape[:2])
    right = rng.integers(-max_value, max_value, shape[1:])
    assert np.array_equal(strassen.multiply(left, right, leaf_size), left @ right)


@pytest.mark.parametrize(
    ("levels", "block_values"),
    [(1000, 1 << 20), (2, 9000)],
    ids=["many_tiles", "tied_blocks"],
)
def test_merged_heaps_match_brute_force_with_skewed_labels(spark, levels, block_values):
    rng = np.random.default_rng(levels)
    vectors = (rng.integers(-levels // 2, levels, (1300, 37)) / levels).tolist()
    rows = [(i - 50, vector, max(i % 9 - 3, 0)) for i, vector in enumerate(vectors)]
    quantized_df = quantize_vectors(make_labelled_df(spark, rows))
    triplets_df = mine_hard_negatives(
        quantized_df, quantized_df.filter("id % 2 = 0"), block_values=block_values
    )
    assert collect_sorted_rows(triplets_df) == naive_mine_negatives(rows, 2) != []


def test_handles_edge_case_vectors_and_score_range_boundaries(spark):
    invalid_vectors = [None, [1.0, None], [float("nan")], [float("-inf")]]
    rows = [
        (0, [1.0], "a"),
        *[(1, [100.0], "a")] * 2,
        (2, [], "a"),
        (3, [-1.0], "a"),
        (100, [1.0], "lonely"),
    ]
    rows += [
        (vec_id, [float(x), 5.0], "b")
        for vec_id, x in enumerate([79, 80, 100, 101, 0, -1], 10)
    ]
    rows += [
        (200, [1e9] + [0.5] * 70_000, "c"),
        (201, [1e9], "c"),
        (202, [90.0] + [0.25] * 70_000, "c"),
    ]
    rows += [
        (None, [90.0], "b"),
        (30, [90.0], None),
        *((vec_id, vector, "b") for vec_id, vector in enumerate(invalid_vectors, 40)),
    ]
    quantized_df = quantize_vectors(
        make_labelled_df(
            spark, [*rows, (1, [0.0], "z"), (50, [1e300], "b")], pa.string()
        )
    )
    triplets = collect_sorted_rows(
        mine_hard_negatives(quantized_df, quantized_df.filter("id % 100 = 0"))
    )
    assert triplets == naive_mine_negatives(rows, 100)
    assert [row[1:4] for row in triplets if row[0] == 0] == [
        (1, 1, 12),
        (1, 2, 202),
        (1, 3, 11),
        (2, 1, 14),
    ]


def test_handles_empty_input(spark):
    quantized_df = quantize_vectors(make_labelled_df(spark, []))
    assert mine_hard_negatives(quantized_df, quantized_df).collect() == []
