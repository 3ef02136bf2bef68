"""Test benchmark leak detection against a reference that fingerprints and compares every window. All items are synthetic."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from corpus_pipeline import drop_contaminated
from flawtrail.llm import decontamination
from flawtrail.llm.decontamination import (
    contamination_report,
    find_leaks,
    without_leaks,
)
from flawtrail.llm.queries import benchmark_contamination
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_df,
    generate_words,
)


def items(spark, rows):
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string())


def simhash(words: list[str]) -> np.ndarray:
    hashes = np.array(
        [xxh64_intdigest(word.encode(), seed=42) for word in words], np.uint64
    )
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(
        int
    )
    return np.array([len(word) for word in words]) @ (2 * bits - 1) > 0


def similarity(window: list[str], item: list[str], containment: bool = False) -> float:
    shingle_size = min(len(item), 3)
    window_shingles, item_shingles = (
        {
            " ".join(words[i : i + shingle_size])
            for i in range(len(words) - shingle_size + 1)
        }
        for words in (window, item)
    )
    return sum(map(len, window_shingles & item_shingles)) / sum(
        map(len, item_shingles if containment else window_shingles | item_shingles)
    )


@pytest.mark.parametrize(("radius", "blocks"), [(14, 5), (5, 6)])
def test_finds_all_leaks_meeting_hamming_and_similarity_thresholds(
    spark, radius, blocks
):
    rng = Random(3)
    benchmark = [generate_words(rng, length) for length in (8, 14, 14, 25, 40)]
    texts = [
        generate_words(rng, rng.randrange(30))
        + apply_random_edits(rng, rng.choice(benchmark), n % 9)
        + generate_words(rng, n % 4)
        for n in range(90)
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        for item_id, item in enumerate(benchmark):
            windows = [words[start : start + len(item)] for start in range(len(words))]
            candidates = [
                (similarity(window, item), -start, window)
                for start, window in enumerate(windows)
            ]
            candidates = [
                (*sort_key, int((simhash(window) != simhash(item)).sum()))
                for *sort_key, window in candidates
                if sort_key[0] >= 0.5
            ]
            if best_match := max(
                (candidate for candidate in candidates if candidate[2] <= radius),
                default=None,
            ):
                expected.append(
                    (doc_id, item_id, -best_match[1], best_match[0], best_match[2])
                )
    docs_df = documents(spark, [*enumerate(map(" ".join, texts))])
    benchmark_df = items(spark, [*enumerate(map(" ".join, benchmark))])
    assert any(distance for *_, distance in expected) and len(expected) < len(texts)
    leaks_df = find_leaks(
        docs_df, benchmark_df, radius=radius, blocks=blocks, complete=False
    )
    assert collect_sorted_rows(leaks_df.drop("doc", "version")) == expected


@pytest.mark.parametrize(
    ("min_similarity", "containment"), [(0.3, False), (0.5, False), (0.5, True)]
)
def test_finds_similar_windows_regardless_of_simhash_distance(
    spark, monkeypatch, min_similarity, containment
):
    if min_similarity < 0.5:
        monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    rng = Random(5)
    shared_prefix = generate_words(rng, 14)
    benchmark = [generate_words(rng, length) for length in (1, 2, 3, 10, 25, 46)]
    benchmark += [shared_prefix + generate_words(rng, 6) for _ in range(3)]
    texts = [
        generate_words(rng, rng.randrange(20))
        + item[: len(item) * percent // 100]
        + generate_words(rng, suffix_length)
        for item in benchmark
        for percent in (50, 70, 75, 80, 100)
        for suffix_length in (0, 10, 20)
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        for item_id, item in enumerate(benchmark):
            windows = [words[start : start + len(item)] for start in range(len(words))]
            scored_windows = (
                (similarity(window, item, containment), -start, window)
                for start, window in enumerate(windows)
            )
            score, negated_start, best_window = max(scored_windows, default=(0, 0, []))
            if score >= min_similarity:
                expected.append(
                    (
                        doc_id,
                        item_id,
                        -negated_start,
                        score,
                        int((simhash(best_window) != simhash(item)).sum()),
                    )
                )
    docs_df = documents(spark, [*enumerate(map(" ".join, texts))])
    benchmark_df = items(spark, [*enumerate(map(" ".join, benchmark))])
    assert any(distance > 14 for *_, distance in expected)
    assert (
        collect_sorted_rows(
            find_leaks(
                docs_df, benchmark_df, min_similarity, containment=containment
            ).drop("doc", "version")
        )
        == expected
    )


def test_finds_short_items_and_unsegmented_scripts_standalone_and_embedded(spark):
    benchmark = [
        "Zugzwang",
        "Blue whales?",
        "小明有三个苹果又买了五个一共有几个",
        "ประเทศไทยมีกี่จังหวัด",
    ]
    embedded_texts = [
        "It is zugzwang now.",
        "On blue whales and krill",
        f"题目是{benchmark[2]}请回答",
        f"ถามว่า{benchmark[3]}ครับ",
    ]
    clean_texts = [
        "Zugzwangs",
        "Blue and grey whales",
        "小明今天没有去学校",
        "ประชุมวันนี้",
    ]
    docs_df = documents(spark, [*enumerate(benchmark + embedded_texts + clean_texts)])
    leaks_df = find_leaks(
        docs_df, items(spark, [*enumerate(benchmark)]), containment=True
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "similarity") == [
        (doc_id, doc_id % 4, 1.0) for doc_id in range(8)
    ]


def test_flags_half_contained_item_regardless_of_surrounding_text(spark, tmp_path):
    rng = Random(6)
    # Equal-length words produce 40 equally weighted shingles, so 22 words cover half of them.
    item = [f"w{i}" for i in range(10, 52)]
    fragments = [item[:21], item[:22], item[10:33], item[17:], item]
    texts = [
        " ".join(generate_words(rng, 50) + fragment + generate_words(rng, 50))
        for fragment in fragments
    ]
    docs_df = documents(spark, [*enumerate(texts)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    items(spark, [(1, " ".join(item))]).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert collect_sorted_rows(benchmark_contamination(spark, str(tmp_path))) == [
        (0, False, 0, 0.0),
        (1, True, 1, 20 / 40),
        (2, True, 1, 21 / 40),
        (3, True, 1, 23 / 40),
        (4, True, 1, 1.0),
    ]
    assert collect_sorted_rows(
        drop_contaminated(spark, docs_df, str(tmp_path)), "doc_id"
    ) == [(0,)]


def test_reports_edge_case_rows_and_keeps_clean_rows_without_python_udfs(spark):
    rng = Random(4)
    item = " ".join(generate_words(rng, 20))
    contaminated_rows = [(None, item), (20, f"Q: {item.upper().replace(' ', ', ')}?")]
    contaminated_rows.append((21, " ".join([*generate_words(rng, 200_000), item])))
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " ".join(generate_words(rng, 500))),
        (None, "other"),
    ]
    docs_df = documents(spark, [*contaminated_rows, contaminated_rows[1], *clean_rows])
    leaks_df = find_leaks(
        docs_df,
        items(spark, [(None, item), (None, item), (1, None), (2, ""), (3, "?!")]),
    )
    assert not re.search(
        "Python|Arrow|Pandas", leaks_df._jdf.queryExecution().executedPlan().toString()
    )
    report_df = contamination_report(docs_df, leaks_df)
    assert collect_sorted_rows(report_df.where("contaminated")) == [
        (doc_id, True, 1, 1.0) for doc_id in (None, 20, 20, 21)
    ]
    assert report_df.count() == docs_df.count()
    assert collect_sorted_rows(without_leaks(docs_df, leaks_df)) == collect_sorted_rows(
        documents(spark, clean_rows)
    )


def test_handles_empty_inputs(spark):
    assert (
        find_leaks(documents(spark, []), items(spark, [(1, "a b c d")])).collect() == []
    )
    assert (
        find_leaks(documents(spark, [(1, "a b c d")]), items(spark, [])).collect() == []
    )
