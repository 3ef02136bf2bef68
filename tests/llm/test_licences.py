"""Test the licence scan against a reference that tries every template at every word offset. All files and copyright holders are synthetic."""

import re
from collections import Counter
from math import log
from random import Random

import pytest

from flawtrail.llm.licence_templates import standard_templates
from flawtrail.llm.licences import Template, scan_licences
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
)

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
 * the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
 *    disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
 * {}
 * THIS SOFTWARE IS PROVIDED BY THE AUTHOR"""
THIRD_CLAUSE = """3. Neither the name of Kit and Caboodle Widgets, Inc. nor the names of its contributors may be used to
 endorse or promote products derived from this software without specific prior written permission."""
GNU = """# Kit is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public
# License as published by the Free Software Foundation; either version {} of the License, or any later version."""


def split_licence_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def naive_match_licences(
    texts: list[str], templates: list[Template], min_score: float, slack: int
) -> list[list[tuple]]:
    tokenized_docs = [split_licence_words(text) for text in texts]
    doc_freq = Counter(word for words in tokenized_docs for word in set(words))
    matches_by_doc = [[] for _ in tokenized_docs]
    shifts = range(-slack, slack + 1)
    for template_id, template in enumerate(templates):
        template_tokens, key_phrases = [], []
        for segment_index, segment in enumerate(re.split(r"[\[\]]", template.text)):
            segment_tokens = [
                *enumerate(split_licence_words(segment), len(template_tokens))
            ]
            template_tokens += segment_tokens
            key_phrases += [segment_tokens] * (segment_index % 2)
        key_phrases = key_phrases or [template_tokens]
        idf_weights = [
            1 + log((1 + len(tokenized_docs)) / (1 + doc_freq[word]))
            for _, word in template_tokens
        ]
        for matches, words in zip(matches_by_doc, tokenized_docs):
            words_by_pos = dict(enumerate(words))
            for start in range(-len(template_tokens), len(words)):

                def has_phrase(phrase: list[tuple], allowed_shifts=shifts) -> bool:
                    return any(
                        all(
                            words_by_pos.get(start + shift + offset) == word
                            for offset, word in phrase
                        )
                        for shift in allowed_shifts
                    )

                if has_phrase(key_phrases[0], [0]) and all(
                    map(has_phrase, key_phrases)
                ):
                    score = sum(
                        weight
                        for weight, token in zip(idf_weights, template_tokens)
                        if has_phrase([token])
                    ) / sum(idf_weights)
                    span = max(start, 0), min(start + len(template_tokens), len(words))
                    matches += [
                        (template_id, template.label, *span, pytest.approx(score))
                    ] * (score >= min_score)
    return [
        sorted(matches, key=lambda match: (match[2], match[0]))
        for matches in matches_by_doc
    ]


@pytest.mark.parametrize(("min_score", "slack"), [(0.7, 8), (0.4, 1)])
def test_indexed_scan_matches_reference_on_truncated_and_edited_notices(
    spark, min_score, slack
):
    rng = Random(slack)
    templates = standard_templates()
    texts = []
    for template in templates:
        words = re.sub(r"[\[\]]", "", template.text).split()
        for num_edits in range(1 + len(words) // 8):
            notice = apply_random_edits(rng, words, num_edits)[
                rng.randint(0, num_edits) : len(words) - rng.randint(0, num_edits)
            ]
            texts.append(
                " ".join(
                    generate_words(rng, rng.randrange(3))
                    + notice
                    + generate_words(rng, rng.randrange(3))
                )
            )
    expected = naive_match_licences(texts, templates, min_score, slack)
    scanned_df = scan_licences(
        documents(spark, [*enumerate(texts)]), templates, min_score, slack
    ).orderBy("doc_id")
    assert [
        [tuple(match) for match in row.matches] for row in scanned_df.collect()
    ] == expected
    assert [] in expected and any(
        match[4] != 1 for matches in expected for match in matches
    )


def test_key_phrases_distinguish_related_licences(spark):
    cases = {
        BSD.format(""): ["bsd-2-clause"],
        BSD.format(THIRD_CLAUSE): ["bsd-3-clause"],
        BSD.format("").replace("must retain", "need not retain"): [],
        GNU.format("General", 2): ["gpl-2.0", "gpl"],
        GNU.format("Lesser General", 2.1): ["lgpl-2.1", "gpl"],
        "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
        "We submit licenses, and an émit license is none either.": [],
    }
    scanned_df = scan_licences(
        documents(spark, [*enumerate(cases)]), standard_templates()
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "matches.label") == [
        *enumerate(cases.values())
    ]


def test_handles_edge_case_duplicate_and_long_rows_and_score_at_threshold(spark):
    templates = [
        Template("twice", "go go"),
        Template("tie", "[go] gone"),
        Template("same", "GO, go!"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "go gone"),
        *[(7, "gone x go")] * 2,
        (8, "gone " + "go " * 200_000),
    ]
    scanned_df = scan_licences(
        documents(spark, rows), templates, min_score=0.5, slack=0
    )
    assert collect_sorted_rows(
        scanned_df.selectExpr(
            "doc_id", "n_words", "size(matches)", "array_min(matches.score)"
        )
    ) == [
        (None, 2, 1, 1.0),
        *(
            (doc_id, len(split_licence_words(text)), 0, None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[(7, 3, 1, 0.5)] * 2,
        (8, 200_001, 3 * 200_000 - 2, 0.5),
    ]
    assert scan_licences(documents(spark, []), templates).collect() == []


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licences(documents(spark, []), [Template("vague", "some words [!]")])
