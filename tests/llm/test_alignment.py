"""Test token alignment against a reference that encodes full texts and compares all byte ranges. All texts are synthetic."""

import os
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flawtrail.llm import alignment, queries
from flawtrail.llm.alignment import PairCounts, align, compute_token_links
from flawtrail.llm.sparse import Csr
from flawtrail.llm.vocabularies import ByteLevelVocabulary
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words

TEXT_FRAGMENTS = [
    *"  \n\t\r\x00\xa0\u2003\u3000\x85'.,1",
    "'s",
    "the",
    "größe",
    "長さ",
    "🙂",
    "мир",
    "<s>",
    "<|endoftext|>",
]
SPACE_MARKER_TEXT = "a mark ▁ that one side reads as a space"


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    bpe_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    bpe_tokenizer.encode_special_tokens = True
    return bpe_tokenizer, SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    )


def naive_tokenize(text: str | None) -> list[list[tuple[int, int, int]]]:
    """Return a list of (token ID, start byte, end byte) tuples for each of the two tokenizers."""
    bpe_tokenizer, sp_tokenizer = tokenizers()
    bpe_encoding = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
    sp_ids = sp_tokenizer.encode(text or "")
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(sp_ids, sp_tokenizer.id_to_piece(sp_ids))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [[], []]
    return [
        [
            (token_id, *span)
            for token_id, span in zip(
                token_ids, pairwise(accumulate(map(len, tokens), initial=0))
            )
        ]
        for token_ids, tokens in (
            (bpe_encoding.ids, bpe_encoding.tokens),
            (sp_ids, pieces),
        )
    ]


def naive_align_tokens(text: str | None) -> list[tuple[list[int], list[int]]]:
    tokenizations = naive_tokenize(text)
    shared_boundaries = {end for *_, end in tokenizations[0]} & {
        end for *_, end in tokenizations[1]
    }
    groups = [([], []) for _ in shared_boundaries]
    for side, tokens in enumerate(tokenizations):
        group_index = 0
        for token_id, _, end in tokens:
            groups[group_index][side].append(token_id)
            group_index += end in shared_boundaries
    return groups


def naive_alignment_report(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    groups = {row: naive_align_tokens(row[1]) for row in rows}
    links = {
        row: [pair for group in row_groups for pair in product(*group)]
        for row, row_groups in groups.items()
    }
    counts = Counter(pair for row_links in links.values() for pair in set(row_links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    report = [
        (
            row[0],
            *(sum(len(group[side]) for group in groups[row]) for side in (0, 1)),
            len(groups[row]),
            len(links[row]),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group)
                for group in groups[row]
            ),
            sum(counts[pair] == max_counts[pair[0]] for pair in links[row]),
            sum(counts[pair] for pair in links[row]),
        )
        for row in rows
    ]
    return sort_rows(report), sorted(
        (*pair, count, count == max_counts[pair[0]]) for pair, count in counts.items()
    )


def generate_mixed_texts(count: int) -> list[str | None]:
    rng = Random(0)
    return [
        *EDGE_CASE_TEXTS,
        SPACE_MARKER_TEXT,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30)))
            for _ in range(count)
        ),
    ]


def as_csr(dense: np.ndarray) -> Csr:
    rows, columns = np.nonzero(dense)
    return Csr(
        np.searchsorted(rows, np.arange(len(dense) + 1)),
        columns,
        dense[rows, columns],
        dense.shape[1],
    )


@given(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6), st.integers(0, 99))
def test_sparse_matmul_matches_dense(num_rows, inner_dim, num_cols, seed):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.integers(-2, 3, (outer_dim, inner_dim)).clip(0)
        for outer_dim in (num_rows, num_cols)
    )
    result = as_csr(left) @ as_csr(right).transposed()
    expected = as_csr(left @ right.T)
    for attr in ("offsets", "columns", "values", "width"):
        assert np.array_equal(getattr(result, attr), getattr(expected, attr))


@pytest.mark.parametrize(
    "broadcast_rows", [50, 10**6], ids=["partly_shuffled", "broadcast"]
)
def test_groups_and_counts_match_reference_for_edge_case_duplicate_and_long_rows(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 4096)
    long_text = " ".join(generate_words(Random(1), 200_000))
    rows = [
        *enumerate(generate_mixed_texts(400)),
        (3, "one"),
        (3, "another"),
        (None, "one"),
        (None, None),
        (999, long_text),
    ]
    pair_counts = PairCounts(
        align(documents(spark, rows), *queries.vocabulary_pair()), broadcast_rows
    )
    expected_report, expected_counts = naive_alignment_report(rows)
    assert collect_sorted_rows(pair_counts.by_document()) == expected_report
    assert collect_sorted_rows(pair_counts.table()) == expected_counts
    assert (len(EDGE_CASE_TEXTS), 0, 0, 0, 0, "", 0, 0) in expected_report
    assert (
        max(
            Counter(a_id for a_id, _, _, is_best in expected_counts if is_best).values()
        )
        > 1
    )


def test_links_tokens_by_byte_overlap_and_by_group(spark):
    texts = generate_mixed_texts(60)
    link_rows = (
        compute_token_links(
            documents(spark, [*enumerate(texts)]), *queries.vocabulary_pair()
        )
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, link_rows, strict=True):
        a_tokens, b_tokens = naive_tokenize(text)
        assert [row.a_ids, row.b_ids] == [
            [token_id for token_id, *_ in tokens] for tokens in (a_tokens, b_tokens)
        ]
        pairs = list(product(enumerate(a_tokens), enumerate(b_tokens)))
        overlaps = [
            (i, j, min(a[2], b[2]) - max(a[1], b[1])) for (i, a), (j, b) in pairs
        ]
        assert row.overlaps == [link for link in overlaps if link[2] > 0]
        shared_boundaries = {end for *_, end in a_tokens} & {
            end for *_, end in b_tokens
        }
        assert row.links == [
            (i, j)
            for (i, a), (j, b) in pairs
            if all((a[1] < end) == (b[1] < end) for end in shared_boundaries)
        ]


def test_handles_empty_input_and_null_text(spark):
    vocabularies = queries.vocabulary_pair()
    assert (
        PairCounts(align(documents(spark, []), *vocabularies)).by_document().collect()
        == []
    )
    null_text_counts = PairCounts(align(documents(spark, [(1, None)]), *vocabularies))
    assert collect_sorted_rows(null_text_counts.by_document()) == [
        (1, 0, 0, 0, 0, "", 0, 0)
    ]


def test_rejects_tokenizer_that_normalizes_text():
    with pytest.raises(ValueError, match="normalises nothing"):
        ByteLevelVocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
