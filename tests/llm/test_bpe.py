"""Test BPE encoding with chunk reuse against the reference tokenizer run on full texts."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flawtrail.llm.bpe import ByteBpe, decode_documents, encode_documents
from flawtrail.llm.queries import VOCABULARY_FILE, standard_vocabulary
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, generate_words

# Fragments that a chunk boundary or a naive split would cause to tokenize differently.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "　",
    " ",
    "\x1c",
    "\x00",
    "\x7f",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    "<|endof",
    "'s",
    "'ll",
    "don't",
    "1234",
    "...",
    "é",
    "à",
    "é",
    "長さ",
    "🙂",
    "word",
    " the",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


@pytest.mark.parametrize("chunk_bytes", [24, 512])
def test_chunked_encoding_matches_reference_and_round_trips(
    spark, tokenizer, chunk_bytes
):
    rng = Random(chunk_bytes)

    def make_edge_case_text(length: int) -> str:
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=length))

    passages = [
        make_edge_case_text(1500),
        " ".join(generate_words(rng, 900)),
        "".join(generate_words(rng, 900)),
    ]
    texts = [
        make_edge_case_text(9)
        + rng.choice(passages)[rng.randrange(99) :]
        + make_edge_case_text(9)
        for _ in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, "a" * 50_000, " ".join(generate_words(rng, 250_000))]
    rows = [*enumerate(texts), (3, texts[3]), (3, texts[4]), (None, texts[5])]
    vocabulary = standard_vocabulary()
    encoded_df = encode_documents(
        documents(spark, rows), vocabulary, chunk_bytes
    ).cache()

    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(encoded_df, "doc_id", "ids") == sort_rows(expected)
    assert encoded_df.groupBy().sum("reused_bytes").first()[0] > 0.6 * len(
        "".join(texts[:40]).encode()
    )
    packed_ids = [np.array(ids, "<u4").tobytes() for _, ids in expected]
    expected_decoded = [
        (doc_id, text or "", id_bytes)
        for (doc_id, text), id_bytes in zip(rows, packed_ids)
    ]
    assert collect_sorted_rows(decode_documents(encoded_df, vocabulary)) == sort_rows(
        expected_decoded
    )
    encoded_df.unpersist()


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer):
    rng = Random(0)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(51_000)]) for _ in range(40)]
        for _ in range(50)
    ]
    id_lists += [[], None, [None, 50256]]
    encoded_df = make_df(
        spark, [*enumerate(id_lists)], doc_id=pa.int64(), ids=pa.list_(pa.int32())
    )
    non_null_ids = (
        [token_id for token_id in ids or [] if token_id is not None] for ids in id_lists
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in non_null_ids
    ]
    assert collect_sorted_rows(
        decode_documents(encoded_df, standard_vocabulary()), "doc_id", "text"
    ) == [*enumerate(expected)]


def test_handles_empty_input(spark):
    vocabulary = standard_vocabulary()
    assert (
        decode_documents(
            encode_documents(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_vocabulary_that_normalizes_text():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
