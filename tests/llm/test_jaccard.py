"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from flawtrail.llm.jaccard import JaccardJoin
from flawtrail.storage import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    split_words,
)


def make_shingles(text: str | None, size: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def naive_similarity_join(
    texts: list[str | None], size: int, threshold: str
) -> tuple[list[tuple], list[tuple]]:
    shingle_sets = [make_shingles(text, size) for text in texts]
    roots, links = list(range(len(shingle_sets))), []
    for left, right in combinations(range(len(shingle_sets)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if intersection_size and (
            similarity := Fraction(intersection_size, union_size)
        ) >= Fraction(threshold):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
            if (
                shingle_sets.index(shingle_sets[left]) == left
                and shingle_sets.index(shingle_sets[right]) == right
            ):
                links.append((left, right, float(similarity)))
    return [
        (doc_id, len(shingles), roots[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ], links


@pytest.mark.parametrize(
    ("size", "threshold", "tile_nodes"), [(3, "0.9", 4), (5, "0.8", 256)]
)
def test_clusters_and_links_match_reference_near_threshold(
    spark, size, threshold, tile_nodes
):
    rng = Random(size)
    word_lists = []
    for length, num_copies in [(12, 6), (33, 12), (66, 25), (130, 60), (400, 20)]:
        base_words = generate_words(rng, length)
        word_lists += [
            apply_random_edits(rng, base_words, rng.randrange(2 + length // 25))
            for _ in range(num_copies)
        ]
    chain_words, boilerplate, long_doc = (
        generate_words(rng, 200),
        generate_words(rng, 100),
        generate_words(rng, 200_000),
    )
    word_lists += [
        chain_words := apply_random_edits(rng, chain_words, 3) for _ in range(15)
    ]
    word_lists += [
        boilerplate + generate_words(rng, rng.randrange(25)) for _ in range(40)
    ]
    distinct_words = [f"w{i}" for i in range(30)]
    word_lists += [
        distinct_words[: num_shingles + size - 1] for num_shingles in (8, 9, 10)
    ] + [long_doc, apply_random_edits(rng, long_doc, 50)]
    rng.shuffle(word_lists)
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "Two\nwords",
        "É",
        "é",
    ]

    expected_clusters, expected_links = naive_similarity_join(texts, size, threshold)
    join = JaccardJoin(
        documents(spark, [*enumerate(texts)]),
        size,
        float(threshold),
        tile_nodes=tile_nodes,
    )
    assert float(threshold) in {similarity for *_, similarity in expected_links}
    assert collect_sorted_rows(join.classes()) == expected_clusters
    assert collect_sorted_rows(join.links()) == expected_links
    assert dict(collect_sorted_rows(join.membership()))[
        texts.index("ONE")
    ] == texts.index("one")


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a, text_b, text_c = (
        " ".join(generate_words(Random(seed), 100)) for seed in range(3)
    )
    rows = [
        (None, text_a),
        (7, text_a + " more"),
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (8, None),
        (9, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = JaccardJoin(docs_df).without_duplicates()
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"), key=repr
    ) == sorted(rows[3:], key=repr)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many candidate pairs each step verifies by exact set intersection."""
    candidate_counts = []
    original_verified = JaccardJoin._verified

    def verified_spy(self, candidates, every=False):
        candidates = materialize(candidates)
        candidate_counts.append(candidates.count())
        return original_verified(self, candidates, every)

    monkeypatch.setattr(JaccardJoin, "_verified", verified_spy)
    return candidate_counts


def test_prunes_dissimilar_long_texts_before_verification(spark, compared):
    def make_words(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{i}" for i in range(count)]

    # Each pair is exactly at the threshold, and its two shingle sets get bitmaps of different widths.
    set_sizes = {"a": (1000, 1250), "b": (2000, 2500), "c": (8000, 10_000)}
    word_lists = [
        make_words(prefix, size + 4)
        for prefix, pair in set_sizes.items()
        for size in pair
    ]
    # These documents share the rarest third of their shingles and little else.
    word_lists += [
        make_words("rare", 3000) + generate_words(Random(seed), 6000, vocabulary=50)
        for seed in range(5)
    ]
    texts = [*map(" ".join, word_lists)]

    _, expected_links = naive_similarity_join(texts, 5, "0.8")
    assert (
        collect_sorted_rows(JaccardJoin(documents(spark, [*enumerate(texts)])).links())
        == expected_links
    )
    assert compared == [len(expected_links)] == [len(set_sizes)]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, compared):
    rng = Random(0)
    base_words = generate_words(rng, 300)
    rows = [
        (doc_id, " ".join([*apply_random_edits(rng, base_words, 2), f"copy{doc_id}"]))
        for doc_id in range(1000)
    ]
    assert set(
        collect_sorted_rows(
            JaccardJoin(documents(spark, rows)).classes(), "component_id"
        )
    ) == {(0,)}
    assert sum(compared) < 2 * len(rows)


def test_comparisons_scale_linearly_for_cluster_without_hub_node(spark, compared):
    def measure_pairs_per_doc(num_docs: int) -> float:
        rng, compared[:] = Random(num_docs), []
        edit_positions = [
            frozenset(rng.sample(range(5, 195, 5), 3)) for _ in range(num_docs)
        ]
        texts = [
            [
                f"c{doc_id}.{pos}" if pos in positions else f"w{pos}"
                for pos in range(200)
            ]
            for doc_id, positions in enumerate(edit_positions)
        ]
        # Two documents are linked if and only if they share at least two edit positions (about 1 in 60 pairs).
        expected_roots = list(range(num_docs))
        for left, right in combinations(range(num_docs), 2):
            if (
                len(edit_positions[left] & edit_positions[right]) > 1
                and expected_roots[left] != expected_roots[right]
            ):
                min_root, max_root = sorted(
                    (expected_roots[left], expected_roots[right])
                )
                expected_roots = [
                    min_root if root == max_root else root for root in expected_roots
                ]
        clusters_df = JaccardJoin(
            documents(spark, [*enumerate(map(" ".join, texts))])
        ).classes()
        assert collect_sorted_rows(clusters_df, "doc_id", "component_id") == [
            *enumerate(expected_roots)
        ]
        return sum(compared) / num_docs

    assert measure_pairs_per_doc(2000) < 1.2 * measure_pairs_per_doc(400) < 4


def test_handles_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).classes().collect() == []
