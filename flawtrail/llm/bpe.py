"""Byte-level BPE encoding that encodes text shared between documents only once.

Texts are split by content-defined chunking with a rolling hash, so duplicated passages produce identical chunks
regardless of their position. Spark finds the duplicate chunks and encodes one occurrence of each. Each document is then
assembled from those shared tokens and the tokens of its unique text. A chunk boundary may split a word or a special
token, so the text around it is re-encoded, out to the nearest safe boundary on each side, where chunked and whole-text
encoding must agree. The result is identical to encoding each text as a whole.
"""

import json
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest, xxh32_intdigest

from flawtrail.llm.batches import (
    split_bytes,
    flatten_bytes,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    flatten_struct_fields,
)
from flawtrail.llm.frames import KEY, select_keyed_texts, store
from flawtrail.operators.skew import broadcast_if_small

CHUNK_BYTES = 512
# A task clears its token cache once it holds more than this many words.
WORD_CACHE_SIZE = 300_000
_WINDOW_BYTES = 16
_DECODED_SCHEMA = "doc_id long, text string, packed_ids binary"
_BYTE_HASHES = np.array(
    [xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32
)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_END_IN_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


class ByteBpe:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library, without truncation or padding.

    The file is read on construction and its contents are serialized with the job. Vocabularies that modify the text
    before encoding are rejected, since their tokens do not align with the original bytes.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        added_tokens = spec.get("added_tokens", [])
        if (
            spec.get("normalizer")
            or spec["model"].get("dropout")
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"]
                or token["rstrip"]
                or any(map(str.isspace, token["content"]))
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self._spec = json.dumps(spec)
        self._remembered: dict[bytes, bytes] = {}
        # Printable bytes map to themselves in the vocabulary; the rest map to code points starting at 256.
        printable = [
            value for value in range(256) if chr(value).isprintable() and value != 32
        ]
        non_printable = [value for value in range(256) if value not in printable]
        to_byte = {256 + index: value for index, value in enumerate(non_printable)}
        id_to_bytes = {
            **{
                index: token.translate(to_byte).encode("latin-1")
                for token, index in spec["model"]["vocab"].items()
            },
            **{token["id"]: token["content"].encode() for token in added_tokens},
        }
        self._tokens = pa.array(
            [id_to_bytes.get(index, b"") for index in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )
        self.token_bytes = pc.binary_length(self._tokens).to_numpy()
        self.id_type = np.dtype("<u2" if len(self._tokens) <= 1 << 16 else "<u4")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._spec)

    def encode(self, chunks: pa.Array) -> np.ndarray:
        """Encode each chunk independently and return the concatenated token ids."""
        data, bounds = flatten_bytes(chunks)
        words = split_bytes(
            data, _find_safe_boundaries(data, bounds)
        ).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        if len(self._remembered) > WORD_CACHE_SIZE:
            self._remembered.clear()
        if uncached := [word for word in distinct if word not in self._remembered]:
            texts = [word.decode() for word in uncached]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [texts], is_pretokenized=True, add_special_tokens=False
            )
            packed = self.pack(
                np.array(encoding.ids, self.id_type),
                lengths_to_offsets([len(word) for word in uncached]),
            )
            self._remembered.update(
                zip(uncached, packed.to_numpy(zero_copy_only=False))
            )
        return self.unpack(
            pa.array([self._remembered[word] for word in distinct], pa.binary()).take(
                words.indices
            )
        )

    def token_bounds(self, ids: np.ndarray, byte_bounds: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the text to token offsets in ``ids``."""
        return np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), byte_bounds)

    def pack(self, ids: np.ndarray, byte_bounds: np.ndarray) -> pa.Array:
        """Pack the token ids of each byte range into one binary value."""
        return split_bytes(
            ids.view(np.uint8), self.token_bounds(ids, byte_bounds) * ids.itemsize
        )

    def unpack(self, packed: pa.Array) -> np.ndarray:
        """Unpack the output of ``pack`` into a flat array of token ids."""
        return flatten_bytes(packed)[0].view(self.id_type)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Decode the ids between consecutive bounds. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        is_known = (ids >= 0) & (ids < len(self._tokens))
        data, byte_bounds = flatten_bytes(self._tokens.take(ids[is_known]))
        texts = split_bytes(data, byte_bounds[lengths_to_offsets(is_known)[bounds]])
        return [text.decode(errors="replace") for text in texts.to_pylist()]


def encode_documents(
    docs: DataFrame,
    vocabulary: ByteBpe,
    chunk_bytes: int = CHUNK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each input row, returning ``doc_id``, the token ``ids`` of its full text, and ``reused_bytes``.

    No special tokens are added, but those already in the text are recognised. Null or empty text yields no tokens,
    and invalid UTF-8 is replaced with U+FFFD. Duplicate rows and rows with null ids are encoded like any other row.
    ``chunk_bytes`` is the average chunk size and does not affect the tokens.
    """
    prepared = _with_shared_tokens(
        docs, vocabulary, chunk_bytes, id_column, text_column
    )
    schema = "doc_id long, ids array<int>, reused_bytes long"
    return map_slices(
        prepared,
        partial(_assemble_tokens, vocabulary=vocabulary),
        schema,
        sized_by="size",
    )


def decode_documents(
    encoded: DataFrame,
    vocabulary: ByteBpe,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each input row, returning ``doc_id``, the ``text`` including special tokens, and ``packed_ids``.

    ``packed_ids`` holds the ids as little-endian 32-bit integers, the format that training data loaders memory-map.
    A null list is treated as empty, and null token ids are skipped.
    """
    df = encoded.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(ids_column).alias("ids")
    )
    return map_slices(
        df, partial(_decode, vocabulary=vocabulary), _DECODED_SCHEMA, sized_by="ids"
    )


def round_trip(
    docs: DataFrame,
    vocabulary: ByteBpe,
    chunk_bytes: int = CHUNK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents``, using one Python worker per task instead of two."""
    prepared = _with_shared_tokens(
        docs, vocabulary, chunk_bytes, id_column, text_column
    )
    return map_slices(
        prepared,
        lambda batch: _decode(_assemble_tokens(batch, vocabulary), vocabulary),
        _DECODED_SCHEMA,
        "size",
    )


def _with_shared_tokens(
    docs: DataFrame,
    vocabulary: ByteBpe,
    chunk_bytes: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's compressed text, with the byte ranges and tokens of its shared chunks in ``reused``."""
    sanitized = docs.select(
        F.col(id_column).alias("id"), F.make_valid_utf8(text_column).alias("text")
    )
    texts = select_keyed_texts(sanitized, "id", "text")
    key_schema = "doc long, version int"
    split_chunks = partial(_split_chunks, chunk_bytes=chunk_bytes)
    chunks = store(
        map_slices(
            texts.drop("doc_id"),
            split_chunks,
            f"{key_schema}, chunk binary, start int, length int",
        )
    )

    first_occurrences = store(
        chunks.groupBy("chunk")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*KEY, "start", "length")).alias("first"),
        )
        .filter("copies > 1")
        .select("chunk", "first.*")
        .groupBy(*KEY)
        .agg(F.collect_list(F.struct("chunk", "start", "length")).alias("wanted"))
    )
    encode_shared = partial(_encode_shared, vocabulary=vocabulary)
    source_texts = texts.join(
        broadcast_if_small(first_occurrences.select(KEY)), KEY, "left_semi"
    ).join(first_occurrences, KEY)
    shared_tokens = store(
        map_slices(source_texts, encode_shared, "chunk binary, ids binary")
    )
    reused = chunks.join(shared_tokens, "chunk").groupBy(*KEY)
    reused = reused.agg(
        F.sort_array(F.collect_list(F.struct("start", "length", "ids"))).alias("reused")
    )
    compressed = map_slices(
        texts, _compress, f"doc_id long, {key_schema}, text binary, size int"
    )
    return compressed.join(reused, KEY, "left")


def _find_safe_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return offsets that no token or pre-tokenizer lookahead crosses: text boundaries and whitespace after a word."""
    is_safe = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[1:] <= 32) + 1
    prev_bytes = data[candidates - 1]
    after_word = (prev_bytes > 32) & (
        (prev_bytes < 127) | ~_MAY_END_IN_SPACE[data[candidates - 2]]
    )
    is_safe[candidates[_IS_SPACE[data[candidates]] & after_word]] = True
    is_safe[bounds] = True
    return np.flatnonzero(is_safe)


def _split_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> dict:
    """Split texts before characters where the rolling hash of the last ``_WINDOW_BYTES`` bytes is below a threshold."""
    data, bounds = flatten_bytes(batch["text"])
    hashes, window_size = _BYTE_HASHES.take(data), 1
    while window_size < _WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << np.uint32(window_size)
        window_size *= 2
    chunk_bounds = np.flatnonzero(hashes < (1 << 32) // chunk_bytes)
    chunk_bounds = np.union1d(chunk_bounds[data[chunk_bounds] & 0xC0 != 0x80], bounds)
    chunk_bounds = np.union1d(
        chunk_bounds[np.diff(chunk_bounds, prepend=0) >= _WINDOW_BYTES], bounds
    )
    rows = np.searchsorted(bounds, chunk_bounds[:-1], "right") - 1
    return {
        **{name: batch[name].take(rows) for name in KEY},
        "chunk": [
            xxh3_128_digest(data[start:end])
            for start, end in pairwise(chunk_bounds.tolist())
        ],
        "start": chunk_bounds[:-1] - bounds[rows],
        "length": np.diff(chunk_bounds),
    }


def _compress(batch: pa.RecordBatch) -> dict:
    """Compress texts with Zstandard before the shuffle; the output is a third smaller than with Spark's default codec."""
    compress = zstandard.ZstdCompressor(level=1).compress
    texts = [
        compress(text) for text in batch["text"].cast(pa.large_binary()).to_pylist()
    ]
    return {
        **{name: batch[name] for name in ("doc_id", *KEY)},
        "text": texts,
        "size": pc.binary_length(batch["text"]),
    }


def _decompress(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(
        pa.array(
            map(zstandard.ZstdDecompressor().decompress, texts.to_pylist()),
            pa.large_binary(),
        )
    )


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return pa.array(
        [data[start:end].tobytes() for start, end in zip(starts, starts + lengths)],
        pa.large_binary(),
    )


def _encode_shared(batch: pa.RecordBatch, vocabulary: ByteBpe) -> dict:
    data, bounds = flatten_bytes(batch["text"])
    rows, starts, lengths = flatten_struct_fields(batch["wanted"], "start", "length")
    ids = vocabulary.encode(_extract_byte_ranges(data, bounds[rows] + starts, lengths))
    return {
        "chunk": batch["wanted"].flatten().field("chunk"),
        "ids": vocabulary.pack(ids, lengths_to_offsets(lengths)),
    }


def _assemble_tokens(batch: pa.RecordBatch, vocabulary: ByteBpe) -> dict:
    data, bounds = _decompress(batch["text"])
    rows, starts, lengths = flatten_struct_fields(batch["reused"], "start", "length")
    dedup_indices = find_run_starts(rows, starts)
    rows, starts, lengths = (
        rows[dedup_indices],
        bounds[rows[dedup_indices]] + starts[dedup_indices],
        lengths[dedup_indices],
    )

    chunk_bounds = np.unique(np.concatenate([bounds, starts, starts + lengths]))
    is_unique = ~np.isin(chunk_bounds[:-1], starts)
    unique_starts = chunk_bounds[:-1][is_unique]
    unique_lengths = np.diff(chunk_bounds)[is_unique]
    unique_chunks = vocabulary.pack(
        vocabulary.encode(_extract_byte_ranges(data, unique_starts, unique_lengths)),
        lengths_to_offsets(unique_lengths),
    )
    reused_chunks = (
        batch["reused"]
        .flatten()
        .field("ids")
        .take(dedup_indices)
        .cast(unique_chunks.type)
    )
    sorted_chunks = pa.concat_arrays([unique_chunks, reused_chunks]).take(
        np.argsort(np.concatenate([unique_starts, starts]))
    )
    ids = _reencode_boundaries(
        vocabulary.unpack(sorted_chunks), chunk_bounds, data, bounds, vocabulary
    )
    return {
        "doc_id": batch["doc_id"],
        "ids": pa.LargeListArray.from_arrays(vocabulary.token_bounds(ids, bounds), ids),
        "reused_bytes": np.bincount(rows, lengths, len(batch)).astype(np.int64),
    }


def _reencode_boundaries(
    ids: np.ndarray,
    chunk_bounds: np.ndarray,
    data: np.ndarray,
    bounds: np.ndarray,
    vocabulary: ByteBpe,
):
    """Re-encode the text around each unsafe chunk boundary, out to the nearest safe boundary on each side."""
    safe_bounds = _find_safe_boundaries(data, bounds)
    end_indices = np.searchsorted(safe_bounds, chunk_bounds)
    end_indices = np.unique(end_indices[safe_bounds[end_indices] != chunk_bounds])
    starts = safe_bounds[end_indices - 1]
    ends = safe_bounds[end_indices]
    reencoded = vocabulary.encode(_extract_byte_ranges(data, starts, ends - starts))
    token_starts, token_ends = vocabulary.token_bounds(ids, np.stack([starts, ends]))
    insert_positions = token_starts - lengths_to_offsets(token_ends - token_starts)[:-1]
    counts = np.diff(
        vocabulary.token_bounds(reencoded, lengths_to_offsets(ends - starts))
    )
    return np.insert(
        np.delete(ids, concat_ranges(token_starts, token_ends - token_starts)),
        np.repeat(insert_positions, counts),
        reencoded,
    )


def _decode(encoded: pa.RecordBatch | dict, vocabulary: ByteBpe) -> dict:
    ids = encoded["ids"].flatten()
    lengths = pc.list_value_length(encoded["ids"]).fill_null(0).to_numpy()
    bounds = lengths_to_offsets(ids.is_valid().to_numpy(zero_copy_only=False))[
        lengths_to_offsets(lengths)
    ]
    ids = ids.drop_null().to_numpy()
    packed = split_bytes(ids.astype("<u4").view(np.uint8), 4 * bounds)
    return {
        "doc_id": encoded["doc_id"],
        "text": vocabulary.decode(ids, bounds),
        "packed_ids": packed,
    }
