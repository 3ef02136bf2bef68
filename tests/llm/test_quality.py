"""Tests for pairwise quality ranking. All clean and deliberately noisy texts are synthetic."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa

from flawtrail.llm import quality, queries
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, generate_words


def labels(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def generate_noisy_text(rng: Random, noise_rate: float) -> str:
    return " ".join(
        word + "$$$" * (rng.random() < noise_rate) for word in generate_words(rng, 200)
    )


def test_strengths_match_preference_order_and_quantile_thresholds(spark):
    rng = Random(0)
    stats_df = quality.compute_text_statistics(
        documents(
            spark,
            [
                (noise_level, generate_noisy_text(rng, noise_level / 200))
                for noise_level in range(200)
            ],
        )
    )
    pairs = [sorted(rng.sample(range(0, 200, 2), 2)) for _ in range(2000)]
    preferences_df = make_df(spark, pairs, winner=pa.int64(), loser=pa.int64())
    ranked_df = quality.rank(stats_df, quality.fit_ranker(stats_df, preferences_df))
    strengths = dict(collect_sorted_rows(ranked_df, "doc_id", "strength"))
    assert all(
        strengths[noise_level] > strengths[noise_level + 40]
        for noise_level in range(1, 160, 2)
    )
    for quantile in (0.0, 0.25, 1.0):
        threshold = quality.strength_quantile(ranked_df, quantile)
        assert (
            200 * quantile - 2
            <= sum(strength < threshold for strength in strengths.values())
            <= 200 * quantile
        )


def test_classifies_unlabelled_documents_despite_label_noise_and_edge_case_rows(spark):
    rng = Random(1)
    texts = [
        generate_noisy_text(rng, 0.8 if doc_id % 5 == 0 else 0) for doc_id in range(400)
    ]
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, " ".join(generate_words(rng, 300_000))], 400),
        (None, texts[0]),
        (399, texts[399]),
    ]
    label_rows = [
        (doc_id, int(doc_id % 5 > 0) ^ (doc_id % 23 == 0)) for doc_id in range(200)
    ]
    docs_df = documents(spark, [*enumerate(texts), *edge_case_rows])
    classified_df = quality.classify(
        docs_df, labels(spark, [*label_rows, (1, 0), (300, None), (None, 1), (9999, 0)])
    )

    rows = collect_sorted_rows(classified_df, "doc_id", "score", "accepted")
    scores = {doc_id: score for doc_id, score, _ in rows}
    assert len(rows) == docs_df.count()
    assert all(
        0 <= score <= 1 and accepted == (score >= 0.7) for _, score, accepted in rows
    )
    assert (
        sum((scores[doc_id] >= 0.7) == (doc_id % 5 > 0) for doc_id in range(200, 400))
        >= 196
    )
    assert scores[None] == scores[0] and scores[400] == scores[401]
    accepted_df = quality.drop_rejected(docs_df, classified_df)
    assert accepted_df.columns == docs_df.columns
    assert collect_sorted_rows(accepted_df, "doc_id") == [
        (doc_id,) for doc_id, _, accepted in rows if accepted
    ]


def test_ranker_matches_bradley_terry_fit_by_gradient_descent(spark):
    rng = Random(2)
    stats_df = quality.compute_text_statistics(
        documents(
            spark,
            [
                (noise_level, generate_noisy_text(rng, noise_level / 40))
                for noise_level in range(40)
            ],
        )
    )
    pairs = [
        sorted(rng.sample(range(40), 2), reverse=rng.random() < 0.2) for _ in range(300)
    ]
    ranker = quality.fit_ranker(
        stats_df, make_df(spark, pairs, winner=pa.int64(), loser=pa.int64())
    )

    statistics = np.array(
        [
            doc_stats
            for _, doc_stats in collect_sorted_rows(stats_df, "doc_id", "statistics")
        ],
        np.float32,
    )
    features, (winners, losers) = (
        quality._build_features(statistics, ranker.knots).astype(float),
        np.array(pairs).T,
    )
    l2_penalty = 301 * (1e-3 + 2 / (min(len(set(winners)), len(set(losers))) + 1))
    weights = np.zeros(features.shape[1])
    for _ in range(5000):
        strengths = np.exp(features @ weights)
        residuals = strengths[losers] / (strengths[winners] + strengths[losers])
        weights += (
            residuals @ (features[winners] - features[losers]) - l2_penalty * weights
        ) / 2000
    assert np.allclose(ranker.strengths(statistics), features @ weights, atol=1e-3)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rng = Random(3)
    docs_df = documents(
        spark,
        [
            (doc_id, generate_noisy_text(rng, 0.8 * (doc_id % 3 == 0)))
            for doc_id in range(90)
        ],
    )

    def compute_scores(flipped_ids: set[int]) -> list[tuple]:
        docs_df.write.parquet(f"{tmp_path}/{len(flipped_ids)}/documents.parquet")
        label_rows = [
            (doc_id, int(doc_id % 3 > 0) ^ (doc_id in flipped_ids))
            for doc_id in range(90)
        ]
        labels(spark, label_rows).write.parquet(
            f"{tmp_path}/{len(flipped_ids)}/labels.parquet"
        )
        return collect_sorted_rows(
            queries.quality_scores(spark, f"{tmp_path}/{len(flipped_ids)}")
        )

    held_out_ids = {
        doc_id for doc_id in range(90) if crc32(str(doc_id).encode()) % 4 == 2
    }
    baseline_scores = compute_scores(set())
    assert {row[0] for row in baseline_scores if row[1]} == held_out_ids
    assert compute_scores(held_out_ids) == baseline_scores


def test_accepts_all_documents_with_single_class_labels_and_handles_empty_input(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "$$$")])
    assert collect_sorted_rows(
        quality.classify(docs_df, labels(spark, [(2, 0)])), "accepted"
    ) == [(True,), (True,)]
    assert quality.classify(documents(spark, []), labels(spark, [])).collect() == []
