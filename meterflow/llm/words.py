"""Vectorized word tokenization and shingling. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterflow.llm.batches import as_list, lengths_to_offsets, run_starts

WHITE_SPACE = " \t\n\v\f\r"


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in order: `codes` index `vocabulary`, `owners` index the texts."""

    codes: np.ndarray
    owners: np.ndarray
    vocabulary: pa.Array
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in input order."""
        vocab_bytes = as_list(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split non-null texts into words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    word_counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedWords(
        encoded.indices.to_numpy(), text_indices, encoded.dictionary, word_counts
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    ASCII letters are lowercased. A text shorter than `width` words yields a single shingle, and a
    text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so a short text's shingle does not include words from the next text.
    starts = lengths_to_offsets(words.per_text + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners] = words.hashes()
    shingle_hashes = padded[:-width].copy()
    for step in range(1, width):
        shingle_hashes ^= shingle_hashes >> 29
        shingle_hashes *= 0x9E3779B97F4A7C15
        shingle_hashes += padded[step : step - width]
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    hashes_per_text = (
        np.sort(shingle_hashes[i : i + n])
        for i, n in zip(starts[:-1], counts, strict=True)
    )
    return [hashes[run_starts(hashes)] for hashes in hashes_per_text]
