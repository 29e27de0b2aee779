"""Encode documents using a tokenizer file from the `tokenizers` library."""

import os
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from meterflow.llm.batches import WorkerLocal, lengths_to_offsets
from meterflow.llm.chunks import WORD_DELIMITERS, ChunkCache, RaggedArray

# Places words next to every kind of delimiter to detect tokens that span chunk boundaries.
_PROBE_TEXT = "Of the 12 cats,  it's  (one).\nNew line;\n\n  x = 1 \n\tend!\r\nété 34\n東京 in a.b,c. "
_SEPARATOR = "\N{INFORMATION SEPARATOR ONE}"


def vocabulary_path(filename: str) -> str:
    """Return the path to `filename` under the TOKENIZER_DIR environment variable's directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class DocumentEncoder:
    """Encodes texts without special tokens and appends an end-of-document id to each.

    Special token strings are encoded as plain text, so input cannot inject a document boundary.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._end_id = end_id
        self._plain = _load_tokenizer(tokenizer_json)
        self._separating = _load_tokenizer(tokenizer_json)
        self._separating.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator_id = self._separating.token_to_id(_SEPARATOR)
        self._cache = ChunkCache(self._encode_chunks, WORD_DELIMITERS)
        if not np.array_equal(
            self._cache.apply(pa.array([_PROBE_TEXT]))[0],
            _encode_text(self._plain, _PROBE_TEXT),
        ):
            self._cache = ChunkCache(self._encode_each, breaks=b"")

    @property
    def greatest_id(self) -> int:
        """Upper bound on the token ids this encoder can produce."""
        return max(self._end_id, *self._plain.get_vocab().values())

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return all token ids as a flat uint32 array, along with the offset of each text."""
        ids, offsets = self._cache.apply(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_chunks(self, chunks: list[str]) -> RaggedArray:
        encoded = [self._encode_together(list(batch)) for batch in batched(chunks, 256)]
        lengths = np.concatenate([np.diff(offsets) for _, offsets in encoded])
        return np.concatenate([ids for ids, _ in encoded]), lengths_to_offsets(lengths)

    def _encode_together(self, chunks: list[str]) -> RaggedArray:
        """Encode separator-joined chunks in one call, or one by one if any contains a separator."""
        ids = _encode_text(self._separating, _SEPARATOR.join([*chunks, ""]))
        chunk_ends = np.flatnonzero(ids == self._separator_id)
        if len(chunk_ends) != len(chunks):
            return self._encode_each(chunks)
        return np.delete(ids, chunk_ends), np.append(
            0, chunk_ends - np.arange(len(chunk_ends))
        )

    def _encode_each(self, texts: list[str]) -> RaggedArray:
        encoded = [_encode_text(self._plain, text) for text in texts]
        return np.concatenate(encoded), lengths_to_offsets(list(map(len, encoded)))


def get_shared_encoder(
    spark: SparkSession, path: str, end_id: int
) -> WorkerLocal[DocumentEncoder]:
    """Return a per-worker encoder. The file is read on the driver, so executors do not need it."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    return WorkerLocal(spark, lambda: DocumentEncoder(tokenizer_json, end_id))


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"
    )
