"""Tests for substring deduplication against brute-force n-gram counting."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest

from flawtrail.llm.substrings import remove_duplicate_substrings
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    split_words,
)


def naive_remove_substrings(rows: list[tuple], min_words: int) -> list[tuple]:
    def extract_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in set(rows) for ngram in extract_ngrams(split_words(text))
    )
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(words))
            if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(min_words)
        }
        removed_spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                [{"start": span[0], "end": span[-1] + 1} for span in removed_spans],
                deduplicated_text,
            )
        )
    return sort_rows(results)


def test_handles_shared_passages_duplicate_documents_and_edge_case_rows(spark):
    rng = Random(1)
    passage = generate_words(rng, 80)
    article = generate_words(rng, 300)
    texts = [
        [
            *generate_words(rng, 20),
            *passage[start : start + length],
            *generate_words(rng, 9),
        ]
        for start, length in [(0, 35), (0, 50)]
    ]
    texts += [
        [*generate_words(rng, 5), *passage[40 + n % 3 : 74], *generate_words(rng, 30)]
        for n in range(60)
    ]
    texts += [
        apply_random_edits(rng, article, num_edits)
        for num_edits in (0, 0, 3, 8, 20, 40)
    ]
    texts += [
        ["again"] * 35,
        ["twice"] * 36,
        ["tick", "tock"] * 400,
        generate_words(rng, 40) * 2,
    ]
    texts += [[*generate_words(rng, 250_000), *passage[:45]]]
    unique_text = " ".join(generate_words(rng, 60))
    rows = [
        *enumerate(
            [*(rng.choice(" \n\t").join(words) for words in texts), *EDGE_CASE_TEXTS]
        )
    ]
    rows += [
        (900, unique_text),
        (900, unique_text),
        (None, " ".join(article[:70])),
        (None, None),
        (0, " ".join(generate_words(rng, 50))),
    ]
    assert collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, rows), min_words=35)
    ) == naive_remove_substrings(rows, 35)


@pytest.mark.parametrize(("size", "anchor_words"), [(12, 3), (9, 9)])
def test_removes_duplicates_shared_by_a_subset_of_seed_matches(
    spark, size, anchor_words
):
    rng = Random(size)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(40))))
        for doc_id in range(size * 6)
    ]
    expected = naive_remove_substrings(rows, size)
    assert any(
        0 < num_removed < num_words for _, num_words, num_removed, *_ in expected
    )
    assert (
        collect_sorted_rows(
            remove_duplicate_substrings(documents(spark, rows), size, anchor_words)
        )
        == expected
    )


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_duplicate_substrings(documents(spark, []), min_words=5, anchor_words=6)
