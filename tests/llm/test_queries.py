"""Tests for the corpus queries on the sample tables against pure Python references and held-out labels."""

import hashlib
import html
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from flawtrail.llm import queries
from tests.compare import collect_sorted_rows
from tests.llm.test_alignment import naive_alignment_report
from tests.llm.test_jaccard import naive_similarity_join
from tests.llm.test_licences import split_licence_words
from tests.llm.test_negatives import naive_mine_negatives
from tests.llm.test_pii import naive_find_spans
from tests.llm.test_substrings import naive_remove_substrings
from tests.llm.test_warc import digest


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


def read_column(data_dir: str, table_name: str, column_name: str) -> list:
    """Return a column's values sorted by the table's zero-based ID column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column_name].to_pylist()


@pytest.fixture(scope="module")
def texts(data_dir) -> list[str]:
    return [text or "" for text in read_column(data_dir, "documents", "text")]


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def test_substring_dedup(spark, data_dir, texts):
    expected = [
        (*row[:3], sha256(row[4]))
        for row in naive_remove_substrings([*enumerate(texts)], 35)
    ]
    assert collect_sorted_rows(queries.substring_dedup(spark, data_dir)) == expected


def test_html_extraction(spark, data_dir):
    expected = []
    for page_id, page in enumerate(read_column(data_dir, "pages", "html")):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected.append((page_id, text := "\n".join(filter(None, blocks)), len(text)))
    assert (
        collect_sorted_rows(
            queries.html_extraction(spark, data_dir), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_secret_scan(spark, data_dir, texts):
    secret_pattern = re.compile(
        r'AKIA[A-Z0-9]{16}|(?<=password=)[0-9a-f]{18}|(?<=")[0-9a-f]{40}', re.IGNORECASE
    )
    expected = [
        (doc_id, *match.span())
        for doc_id, text in enumerate(texts)
        for match in secret_pattern.finditer(text)
    ]
    assert (
        collect_sorted_rows(
            queries.secret_scan(spark, data_dir), "doc_id", "start", "end"
        )
        == expected
        != []
    )


def test_warc_round_trip(spark, data_dir):
    payloads = [
        (page or "").encode() for page in read_column(data_dir, "pages", "html")
    ]
    last_page_ids = {payload: page_id for page_id, payload in enumerate(payloads)}
    assert collect_sorted_rows(queries.warc_round_trip(spark, data_dir)) == [
        (
            page_id,
            len(payload),
            digest(payload),
            *(
                ("response", None)
                if last_page_ids[payload] == page_id
                else ("revisit", last_page_ids[payload])
            ),
        )
        for page_id, payload in enumerate(payloads)
    ]


def test_bpe_round_trip(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    encoded = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == [
        (
            doc_id,
            len(token_ids),
            sha256(np.array(token_ids, "<u4").tobytes()),
            sha256(tokenizer.decode(token_ids, False)),
        )
        for doc_id, token_ids in enumerate(encoded)
    ]


def test_jaccard_join(spark, data_dir, texts):
    assert (
        collect_sorted_rows(queries.jaccard_join(spark, data_dir))
        == naive_similarity_join(texts, 3, "0.9")[0]
    )


def test_nearest_neighbours(spark, data_root):
    vectors = np.array(read_column(f"{data_root}/sf0.1", "embeddings", "embedding"))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    expected_pairs = {
        (query_id, vec_id)
        for query_id in range(0, len(unit_vectors), 50)
        for vec_id in np.argsort(-similarities[query_id])[:5]
    }
    actual_pairs = collect_sorted_rows(
        queries.nearest_neighbours(spark, f"{data_root}/sf0.1"), "query_id", "vec_id"
    )
    assert len(actual_pairs) == len(expected_pairs) and len(
        expected_pairs.intersection(actual_pairs)
    ) >= 0.98 * len(expected_pairs)


def test_personal_data(spark, data_dir, texts):
    kinds = ["email", "ip", "card", "phone"]
    rows = collect_sorted_rows(queries.personal_data(spark, data_dir))
    for text, (_, *counts, strict_digest, spans) in zip(texts, rows, strict=True):
        strict_spans = [
            f"{kinds[kind]}:{start}:{end}"
            for start, kind, end in naive_find_spans(text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in strict_spans) for kind in kinds
        ]
        assert strict_digest == sha256(",".join(strict_spans))
        assert [
            span for span in spans.split(",") if span in strict_spans
        ] == strict_spans
        assert strict_spans or not spans


def test_quality_scores(spark, data_root):
    scores_df = queries.quality_scores(spark, f"{data_root}/sf0.1")
    labelled_df = scores_df.filter("held_out").join(
        queries.read_corpus_table(spark, f"{data_root}/sf0.1", "labels"), "doc_id"
    )
    (_, false_positive_rate), (_, true_positive_rate) = collect_sorted_rows(
        labelled_df.groupBy("quality").avg("predicted")
    )
    assert false_positive_rate <= 0.02 and true_positive_rate >= 0.99


def test_benchmark_contamination(spark, data_dir, texts):
    items = [item for item in read_column(data_dir, "benchmark", "text") if item]
    is_contaminated = dict(
        collect_sorted_rows(
            queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
    )
    for doc_id, text in enumerate(texts):
        has_partial_match = any(
            item[start : start + 30] in text
            for item in items
            for start in range(0, len(item) - 30, 10)
        )
        assert (
            any(item in text for item in items)
            <= is_contaminated[doc_id]
            <= has_partial_match
        )
    assert any(is_contaminated.values())


def test_licence_scan(spark, data_dir, texts):
    licence_names = {
        "mit": b"mit license",
        "apache": b"apache license",
        "gpl": b"general public license",
    }
    rows = collect_sorted_rows(queries.licence_scan(spark, data_dir))
    for text, (_, *match_summary, labels, score) in zip(texts, rows, strict=True):
        words = split_licence_words(text)
        labels_by_offset = {
            start: label
            for label, name in licence_names.items()
            for start in range(len(words))
            if words[start : start + len(name.split())] == name.split()
        }
        first_offset = min(labels_by_offset, default=None)
        last_offset = max(labels_by_offset, default=None)
        families = sorted(set(labels_by_offset.values()))
        assert match_summary == [
            len(words),
            len(labels_by_offset),
            first_offset,
            last_offset,
            ",".join(families),
        ]
        assert set(families) <= set(labels.split(",")) and (score > 0) == bool(labels)
        assert ("cc-by-nc-4.0" in labels) == (
            "cc by-nc 4.0" in " ".join(text.lower().split())
        )


def test_token_alignment(spark, data_dir, texts):
    report, _ = naive_alignment_report([*enumerate(texts)])
    expected = [(*row[:5], *row[6:], row[5] and sha256(row[5])) for row in report]
    assert collect_sorted_rows(queries.token_alignment(spark, data_dir)) == expected


def test_hard_negatives(spark, data_root):
    dataset_dir = f"{data_root}/sf0.1"
    rows = zip(
        *(
            read_column(dataset_dir, "embeddings", column_name)
            for column_name in ("vec_id", "embedding", "label")
        )
    )
    triplets_df = queries.hard_negatives_of(
        queries.read_corpus_table(spark, dataset_dir, "embeddings")
    )
    assert (
        collect_sorted_rows(triplets_df) == naive_mine_negatives(list(rows), 100) != []
    )
