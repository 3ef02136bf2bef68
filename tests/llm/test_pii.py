"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flawtrail.llm.pii import (
    _select_additional_spans,
    find_personal_data,
    train_span_model,
)
from flawtrail.llm.pii_examples import example, generate_seed_examples
from flawtrail.llm.pii_spans import Span, find_strict_spans
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

CARD_NUMBER = "4111111111111111"
FRAGMENTS = [
    *"@.+- ()aé٣",
    "a@b.c",
    "@d.e",
    "1.2",
    "0255",
    "256",
    "10.0.0.1",
    "+1 555 0100",
    CARD_NUMBER,
]


def naive_find_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        doubled_sum = sum(
            2 * digit - 9 * (digit > 4) for digit in extract_digits(value)[-2::-2]
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and (doubled_sum + sum(extract_digits(value)[::-2])) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        (r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_seed_examples(spark))


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14))
def test_strict_spans_match_reference_regexes(fragments):
    assert find_strict_spans("".join(fragments)) == naive_find_spans("".join(fragments))


SPANS = st.sampled_from(
    [
        Span(start, kind, start + length)
        for start in range(9)
        for kind in (0, 1)
        for length in (1, 2, 4)
    ]
)


@given(
    st.lists(SPANS, max_size=2),
    st.dictionaries(SPANS, st.sampled_from([0.6, 0.9]), max_size=7),
)
def test_selects_top_ranked_non_overlapping_spans_including_ties(
    strict_spans, probabilities
):
    covered_offsets = {
        offset for span in strict_spans for offset in range(span.start, span.end)
    }
    candidates = [
        span
        for span in probabilities
        if not covered_offsets.issuperset(range(span.start, span.end))
    ]
    candidates.sort(
        key=lambda span: (
            -probabilities[span],
            -len(range(span.start, span.end)),
            span.start,
            span.kind,
        )
    )
    subsets = (
        subset
        for size in range(len(candidates) + 1)
        for subset in combinations(candidates, size)
    )
    non_overlapping = (
        subset
        for subset in subsets
        if all(a.end <= b.start or b.end <= a.start for a, b in combinations(subset, 2))
    )
    expected = max(
        non_overlapping, key=lambda subset: [span in subset for span in candidates]
    )
    assert [
        span
        for span, *_ in _select_additional_spans("x" * 12, strict_spans, probabilities)
    ] == list(expected)


def test_model_redacts_pii_missed_by_regexes_without_false_positives(spark, model):
    expected = {
        "🙂 write to ada [at] mail [dot] org or call (415) 555-0134.": "🙂 write to <EMAIL> or call <PHONE>.",
        f"two side by side: {CARD_NUMBER} 5500005555555559 paid": "two side by side: <CARD> <CARD> paid",
        "her SSN 123-45-6789, IBAN GB82WEST12345698765432, host 2001:db8::1f": "her SSN <SSN>, IBAN <IBAN>, host <IP>",
        "ada@mail.example from 10.0.0.1 on +1 (509) 555-6973": "<EMAIL> from <IP> on <PHONE>",
    }
    non_pii_texts = ["order 4111111111111112 of 2021-03-14 12:30:45"]
    non_pii_texts.append("version 2.0, kit@latest, in 1999 2000 2001, total 1 250 000")
    expected |= {text: text for text in non_pii_texts}
    result_df = find_personal_data(documents(spark, [*enumerate(expected)]), model)
    assert collect_sorted_rows(result_df, "doc_id", "redacted") == [
        *enumerate(expected.values())
    ]


def test_precision_and_recall_on_held_out_sentences(spark, model):
    examples = [example(Random(-seed)) for seed in range(1500)]
    result_df = find_personal_data(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]),
        model,
    )
    spans = collect_sorted_rows(
        result_df.selectExpr("doc_id", "inline(spans)"),
        "doc_id",
        "kind",
        "start",
        "end",
        "is_certain",
    )
    ground_truth = {
        (doc_id, *span)
        for doc_id, (_, labelled_spans) in enumerate(examples)
        for span in labelled_spans
    }
    strict_spans, model_spans = (
        {span[:-1] for span in spans if span[-1] == is_certain}
        for is_certain in (True, False)
    )
    assert len(model_spans & ground_truth) >= 0.95 * len(model_spans)
    assert len(model_spans & ground_truth) >= 0.9 * len(ground_truth - strict_spans)


def test_handles_edge_case_rows_empty_input_and_empty_training_set(spark, model):
    long_prefix = "a" * 500_000 + " " + "7" * 500_000 + ".1.1.1 "
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a@b.c"),
        (9, long_prefix + "a@b.c"),
        (9, long_prefix + "a@b.c"),
    ]
    expected = sort_rows(
        (doc_id, (text or "").replace("a@b.c", "<EMAIL>")) for doc_id, text in rows
    )
    for span_model in (model, train_span_model(generate_seed_examples(spark, 0))):
        assert (
            collect_sorted_rows(
                find_personal_data(documents(spark, rows), span_model),
                "doc_id",
                "redacted",
            )
            == expected
        )
    assert find_personal_data(documents(spark, []), model).collect() == []
