from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import models

from meterflow.llm import queries
from meterflow.llm.byte_bpe import _encode_protobuf_field
from meterflow.llm.token_counts import UnigramCounter, count_tokens
from meterflow.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_rows

TOKENIZER_NAME = "piece_bpe_32k.model"
# Use a small vocabulary and score range so that most texts have tied segmentations.
SCORES = st.dictionaries(
    st.text("ab▁.é", min_size=1, max_size=3),
    st.integers(-4, -1),
    min_size=1,
    max_size=14,
)


def build_unigram_model(scores: dict[str, int], byte_fallback: bool) -> bytes:
    pieces = [("<unk>", 0, 2), *((piece, score, 1) for piece, score in scores.items())]
    pieces += [(f"<0x{byte:02X}>", 0, 6) for byte in range(256) if byte_fallback]
    encoded_pieces = (
        _encode_protobuf_field(1, p.encode())
        + _encode_protobuf_field(2, float(s))
        + _encode_protobuf_field(3, t)
        for p, s, t in pieces
    )
    trainer_spec = _encode_protobuf_field(3, 1) + _encode_protobuf_field(
        35, int(byte_fallback)
    )
    specs = _encode_protobuf_field(2, trainer_spec) + _encode_protobuf_field(
        3, _encode_protobuf_field(1, b"identity")
    )
    return (
        b"".join(_encode_protobuf_field(1, piece) for piece in encoded_pieces) + specs
    )


@cache
def plain_counter():
    """Build a reference token counter by loading the vocabulary into a `tokenizers` unigram model."""
    model = SentencePieceProcessor(model_file=vocabulary_path(TOKENIZER_NAME))
    scores = [
        (model.id_to_piece(id_), model.get_score(id_)) for id_ in range(len(model))
    ]
    unigram = models.Unigram(scores, unk_id=model.unk_id(), byte_fallback=True)
    return lambda text: len(unigram.tokenize(model.normalize(text or "")))


@pytest.mark.parametrize("byte_fallback", [False, True])
@settings(deadline=None, max_examples=250, database=None)
@given(scores=SCORES, texts=st.lists(st.text("aab .é東\n", max_size=25), max_size=8))
def test_tie_breaking_and_unknown_tokens_match_sentencepiece(
    byte_fallback, scores, texts
):
    model_proto = build_unigram_model(scores, byte_fallback)
    expected = [
        len(SentencePieceProcessor(model_proto=model_proto).encode(text))
        for text in texts
    ]
    assert (
        UnigramCounter(model_proto).count(pa.array(texts, pa.string())).tolist()
        == expected
    )


def test_segmentation_prefers_highest_score_over_fewest_tokens():
    counter = UnigramCounter(
        build_unigram_model({"▁": -1, "a": -1, "b": -1, "ab": -3}, False)
    )
    assert counter.count(pa.array(["ab"])).tolist() == [3]


def test_counts_tokens_in_edge_case_documents(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)]),
        (4, "one"),
        (None, "no key"),
    ]
    df = with_conflicting_columns(make_documents(spark, rows), "n_tokens").coalesce(2)
    assert collect_rows(count_tokens(df, vocabulary_path(TOKENIZER_NAME))) == sort_rows(
        (doc_id, plain_counter()(text)) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(make_documents(spark, []), vocabulary_path(TOKENIZER_NAME)).count()
        == 0
    )


def test_query_matches_reference_unigram_tokenizer(spark, sample_dir: Path):
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = sorted((doc_id, plain_counter()(text)) for doc_id, text in texts)
    assert (
        collect_rows(queries.unigram_token_counts(spark, str(sample_dir))) == expected
    )
