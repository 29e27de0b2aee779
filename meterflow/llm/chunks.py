"""Word-level caching of tokenization results.

Most tokenizers never merge a word with the whitespace or period that follows it. Text can
therefore be split into chunks at those boundaries, and concatenating the chunks' tokens gives the
tokens of the full text. Nearly all chunks in a corpus are duplicates, so their results are kept in
a size-bounded cache.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterflow.llm.batches import as_list, pack, unpack

WORD_DELIMITERS = b" \n.,"
CACHE_BYTES = 64 * 2**20

_SLOTS = 2**23

RaggedArray = tuple[np.ndarray, np.ndarray]


def split_chunks(texts: pa.Array, breaks: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the delimiters in `breaks`, returning all chunks and per-text offsets.

    A whitespace delimiter starts a chunk only if the previous character cannot be whitespace. Any
    other delimiter starts a chunk only after an ASCII letter.
    """
    data, offsets = unpack(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    for delimiter in breaks:
        positions = np.flatnonzero(data == delimiter)
        prev1, prev2, prev3 = (
            data.take(positions - lag, mode="clip") for lag in (1, 2, 3)
        )
        if delimiter > ord(" "):
            is_boundary[positions] = (ord("a") <= prev1 | 0x20) & (
                prev1 | 0x20 <= ord("z")
            )
        else:
            # Non-ASCII whitespace in UTF-8 has lead byte C2 (two bytes) or E1 to E3 (three bytes).
            may_be_space = (prev2 == 0xC2) | ((0xE1 <= prev3) & (prev3 <= 0xE3))
            is_boundary[positions] = (prev1 > ord(" ")) & ~may_be_space
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class ChunkCache:
    """Memoizes a function over text chunks, clearing the cache when it exceeds `CACHE_BYTES`.

    The function maps each chunk to a sequence of uint32 values. Like `apply`, it returns a flat
    array of values and the offsets into it.
    """

    def __init__(self, func: Callable[[list[str]], RaggedArray], breaks: bytes) -> None:
        self._compute = func
        self._breaks = breaks
        self._forget()

    def apply(self, texts: pa.Array) -> RaggedArray:
        """Return the concatenated results for all chunks, along with per-text offsets."""
        chunks, chunk_offsets = split_chunks(texts, self._breaks)
        encoded = chunks.dictionary_encode()
        values, offsets = unpack(
            self._results_of(encoded.dictionary).take(encoded.indices), "<u4"
        )
        return values, offsets[chunk_offsets]

    def _results_of(self, unique_chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._results.nbytes > CACHE_BYTES:
            self._forget()
        # A slot points to its most recent entry, which may be another chunk after a hash collision.
        slots = (
            np.fromiter(map(hash, as_list(unique_chunks)), np.int64, len(unique_chunks))
            % _SLOTS
        )
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._chunks.take(entries), unique_chunks).to_numpy(
            zero_copy_only=False
        )
        if len(misses := unique_chunks.filter(is_miss)):
            values, offsets = self._compute(as_list(misses))
            entries[is_miss] = len(self._chunks) + np.arange(len(misses))
            results = pa.concat_arrays(
                [self._results, pack(values.astype("<u4"), offsets)]
            )
            self._chunks, self._results = (
                pa.concat_arrays([self._chunks, misses]),
                results,
            )
            self._entries[slots[is_miss]] = entries[is_miss]
        return self._results.take(entries)

    def _forget(self) -> None:
        self._entries = np.zeros(_SLOTS, np.int32)
        self._chunks, self._results = pa.array([""]), pa.array([b""])
