"""Byte-level BPE tokenization from a ranks file, backed by SentencePiece.

The ranks are serialized directly into a SentencePiece BPE model. Each byte maps to one character,
each token is a piece scored by its negated rank, and normalization is disabled. Merging the
highest-scoring pair is therefore equivalent to merging the lowest-ranked one. Texts are
pre-tokenized with a regex, each pre-token is encoded independently, and decoding maps the pieces'
characters back to bytes.
"""

import base64
import struct
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterflow.llm.batches import (
    Columns,
    WorkerLocal,
    select_id_and_text,
    map_slices,
    lengths_to_offsets,
    pack,
    unpack,
)
from meterflow.llm.chunks import WORD_DELIMITERS, ChunkCache, RaggedArray

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to U+0100..U+01FF, which SentencePiece never treats as whitespace or control characters.
_BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

# Field numbers and enum values from the SentencePiece model protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _TYPE, _UNKNOWN = 1, 2, 3, 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def parse_ranks(ranks_data: bytes) -> dict[bytes, int]:
    """Parse a ranks file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in ranks_data.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must rank all 256 bytes")
    return {token: rank for token, rank in ranks.items() if token}


def serialize_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialize a SentencePiece model whose first pieces are the given tokens, in order."""
    pieces = [
        _encode_protobuf_field(_PIECE, _token_to_piece(token).encode())
        + _encode_protobuf_field(_SCORE, -float(rank))
        for token, rank in ranks.items()
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE, b"<unk>")
        + _encode_protobuf_field(_TYPE, _UNKNOWN)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normalizer_spec = _encode_protobuf_field(_NAME, b"identity") + b"".join(
        _encode_protobuf_field(flag, 0) for flag in disabled_flags
    )
    return (
        b"".join(_encode_protobuf_field(_PIECES, piece) for piece in pieces)
        + _encode_protobuf_field(
            _TRAINER_SPEC, _encode_protobuf_field(_MODEL_TYPE, _BPE)
        )
        + _encode_protobuf_field(_NORMALIZER_SPEC, normalizer_spec)
    )


class ByteBpe:
    """Byte-level BPE encoder and decoder for Arrow arrays. A token's ID is its rank."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._model = SentencePieceProcessor(model_proto=serialize_model(ranks))
        self._ranks = np.array(list(ranks.values()))
        self._split = regex.compile(pattern).finditer
        # Skip chunking for custom patterns, which may join a word with its trailing whitespace.
        delimiters = WORD_DELIMITERS if pattern == SPLIT_PATTERN else b""
        self._cache = ChunkCache(self._encode_chunks, delimiters)
        tokens = [None] * (self._ranks.max() + 1)
        for piece_id, rank in enumerate(self._ranks):
            tokens[rank] = _piece_to_token(self._model.id_to_piece(piece_id))
        self._tokens = pa.array(tokens, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        ids, offsets = self._cache.apply(texts)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or null if it is null or has an unknown ID."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        data, token_offsets = unpack(tokens)
        row_offsets = lengths_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        is_valid = ids.is_valid().to_numpy(zero_copy_only=False)
        unknown_indices = pc.indices_nonzero(tokens.is_null()).to_numpy()
        is_valid[np.searchsorted(row_offsets, unknown_indices, side="right") - 1] = (
            False
        )
        return pc.if_else(is_valid, pack(data, token_offsets[row_offsets]), None)

    def _encode_chunks(self, chunks: list[str]) -> RaggedArray:
        model, unk_id = self._model, len(self._ranks)
        piece_ids, offsets = [], [0]
        for chunk in chunks:
            for match in self._split(chunk):
                # Emit an in-vocabulary pre-token as one token, even if no merges produce it.
                piece = _token_to_piece(match[0].encode())
                piece_id = model.piece_to_id(piece)
                piece_ids += model.encode(piece) if piece_id == unk_id else [piece_id]
            offsets.append(len(piece_ids))
        return self._ranks[piece_ids], np.array(offsets)


def encode_documents(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize `text` and return `doc_id` and `ids`, without truncation or special tokens.

    Null or empty text yields an empty list. Each input row produces one output row, including
    duplicates and rows with a null `doc_id`. Other columns are ignored. No shuffle is required.
    """
    codec = _get_shared_codec(documents.sparkSession, ranks_path, pattern)

    def encode(batch: pa.RecordBatch) -> Columns:
        return [batch["doc_id"], codec.get().encode(batch["text"])]

    return map_slices(
        select_id_and_text(documents), encode, "doc_id long, ids array<int>"
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `ids` into a binary `decoded` column; null if `ids` is null or has an unknown ID."""
    codec = _get_shared_codec(encoded.sparkSession, ranks_path, SPLIT_PATTERN)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.get().decode(ids)

    return encoded.withColumn("decoded", decode("ids"))


def round_trip(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode documents in one pass, returning `doc_id`, `ids` and `decoded`."""
    codec = _get_shared_codec(documents.sparkSession, ranks_path, pattern)

    def encode_and_decode(batch: pa.RecordBatch) -> Columns:
        ids = codec.get().encode(batch["text"])
        return [batch["doc_id"], ids, codec.get().decode(ids)]

    schema_ddl = "doc_id long, ids array<int>, decoded binary"
    return map_slices(select_id_and_text(documents), encode_and_decode, schema_ddl)


def _get_shared_codec(
    spark: SparkSession, ranks_path: str, pattern: str
) -> WorkerLocal[ByteBpe]:
    ranks_data = Path(ranks_path).read_bytes()
    return WorkerLocal(spark, lambda: ByteBpe(parse_ranks(ranks_data), pattern))


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_CHARACTER_TO_BYTE).encode("latin-1")


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
