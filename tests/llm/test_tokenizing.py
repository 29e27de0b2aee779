"""Tests that chunked encoding produces the same token IDs as encoding the full text."""

from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from meterflow.llm import chunks
from meterflow.llm.batches import SLICE_BYTES, slice_bounds
from meterflow.llm.tokenizing import DocumentEncoder, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, generate_text

TOKENIZER_NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
EDGE_CASE_TEXT = st.text(" \n\t\r.,'sStA1!é́  \u0085\x1fΣ東😀", max_size=30)


@cache
def encoder(name: str) -> DocumentEncoder:
    return DocumentEncoder(
        Path(vocabulary_path(name)).read_text(encoding="utf-8"), end_id=7
    )


def encode_texts(
    document_encoder: DocumentEncoder, texts: list[str]
) -> list[list[int]]:
    ids, offsets = document_encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@settings(deadline=None, max_examples=300, database=None)
@given(
    texts=st.lists(
        EDGE_CASE_TEXT | st.text(max_size=20) | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    assert encode_texts(encoder(name), texts) == [
        reference_token_ids(name, text, 7) for text in texts
    ]


def test_small_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(chunks, "CACHE_BYTES", 3000)
    monkeypatch.setattr(chunks, "_SLOTS", 16)
    small_cache_encoder = encoder.__wrapped__(TOKENIZER_NAMES[0])
    for seed in [1, 2, 1, 3, 1]:
        assert encode_texts(small_cache_encoder, [generate_text(seed, 90)]) == [
            reference_token_ids(TOKENIZER_NAMES[0], generate_text(seed, 90), 7)
        ]


def test_skips_chunking_when_tokenizer_merges_across_word_boundaries():
    char_vocab = {char: id_ for id_, char in enumerate("Of the")}
    tokenizer = Tokenizer(models.BPE(char_vocab | {"f ": 6}, [("f", " ")]))
    assert encode_texts(DocumentEncoder(tokenizer.to_str(), 9), ["Of the"]) == [
        [0, 6, 3, 4, 5, 9]
    ]


def test_slices_are_bounded_and_cover_all_rows():
    texts = pa.array(["a" * (SLICE_BYTES // 4)] * 9 + ["b" * 3 * SLICE_BYTES, "", "c"])
    bounds = slice_bounds(texts)
    assert [row for span in bounds for row in range(span.start, span.stop)] == list(
        range(len(texts))
    )
    assert max(span.stop - span.start for span in bounds) <= 4
