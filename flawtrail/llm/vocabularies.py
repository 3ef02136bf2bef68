"""A common interface for pretrained tokenizers: encode text segments to token ids and look up each token's bytes.

A *segment* starts with a space and runs to the next space that follows a word. Neither tokenizer type lets a token
cross a segment boundary (validated when its file is loaded), so segments can be encoded independently.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Byte-level vocabularies map these bytes to themselves, and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Encoder:
    """A loaded tokenizer for use within a task. Special token strings are encoded as plain text."""

    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: pa.Array


class ByteLevelVocabulary:
    """A byte-level BPE in the JSON format of the ``tokenizers`` library. Executors do not need the file."""

    def __init__(self, path: str):
        self._json = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._json)
        splitter = config.get("pre_tokenizer") or {}
        if (
            config.get("normalizer")
            or splitter.get("type") != "ByteLevel"
            or not splitter.get("use_regex", True)
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer that splits words and normalises nothing."
            )

    def encoder(self) -> Encoder:
        """Load the tokenizer."""
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)).difference(_PRINTABLE)), 0x100)
        )
        tokens = (
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(tokenizer.get_vocab_size())
        )

        def encode(segments: list[str]) -> list[list[int]]:
            return [
                tokenizer.encode(segment, add_special_tokens=False).ids
                for segment in segments
            ]

        token_bytes = [
            token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]
        return Encoder(encode, pa.array(token_bytes, pa.large_binary()))


class SentencePieceVocabulary:
    """A SentencePiece model that prepends a space to every input. Executors do not need the file."""

    def __init__(self, path: str):
        self._model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._model)
        if any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK)
            for piece in processor.id_to_piece([*range(len(processor))])
        ):
            raise ValueError(f"{path} has pieces that span words.")

    def encoder(self) -> Encoder:
        """Load the tokenizer."""
        processor = SentencePieceProcessor(model_proto=self._model)
        space_ids = [processor.piece_to_id(_SPACE_MARK)]

        def encode(segments: list[str]) -> list[list[int]]:
            return [
                ids or space_ids
                for ids in processor.encode(
                    [segment[1:] for segment in segments], num_threads=1
                )
            ]

        def id_to_bytes(idx: int) -> bytes:
            piece = processor.id_to_piece(idx)
            return (
                bytes.fromhex(piece[3:-1])
                if processor.is_byte(idx)
                else piece.replace(_SPACE_MARK, " ").encode()
            )

        return Encoder(
            encode, pa.array(map(id_to_bytes, range(len(processor))), pa.large_binary())
        )


Vocabulary = ByteLevelVocabulary | SentencePieceVocabulary
