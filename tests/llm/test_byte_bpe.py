import hashlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm import queries
from meterflow.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
    parse_ranks,
)
from meterflow.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    plain_bpe,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_rows

TOKENIZER_NAME = "byte_bpe_50k.tiktoken"
EDGE_CASE_TEXT = st.text(" \n\t\r.,'sStaA1!é́  \u0085\x1c\x00▁東😀", max_size=30)
ASSIGNED_UNICODE_TEXT = st.text(
    st.characters(exclude_categories=["Cn", "Cs"]), max_size=20
)


@cache
def codec(name: str, pattern: str) -> ByteBpe:
    return ByteBpe(parse_ranks(Path(vocabulary_path(name)).read_bytes()), pattern)


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        (TOKENIZER_NAME, SPLIT_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", SPLIT_PATTERN),
        (TOKENIZER_NAME, r"\S+ ?|\s"),
    ],
)
@settings(deadline=None, max_examples=300, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT | ASSIGNED_UNICODE_TEXT, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(name, pattern, texts):
    ids = codec(name, pattern).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        plain_bpe(name, pattern).encode_ordinary(text) for text in texts
    ]
    assert codec(name, pattern).decode(ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_token_unreachable_by_merges_requires_exact_match():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 1000}
    assert ByteBpe(ranks).encode(pa.array(["abc", "abcd"])).to_pylist() == [
        [1000],
        [*b"abcd"],
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        parse_ranks(b"YQ== 0\n")


def test_edge_case_documents_round_trip(spark):
    pairs = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 400_000)]),
        (4, "one"),
        (None, "no key"),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(make_documents(spark, pairs), "ids"),
        vocabulary_path(TOKENIZER_NAME),
    )
    decoded_df = decode_documents(
        with_conflicting_columns(encoded_df.coalesce(1), "decoded"),
        vocabulary_path(TOKENIZER_NAME),
    )
    assert collect_rows(decoded_df) == sort_rows(
        (
            doc_id,
            plain_bpe(TOKENIZER_NAME).encode_ordinary(text or ""),
            (text or "").encode(),
        )
        for doc_id, text in pairs
    )


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[64], [], None, [64, None], [-1], [50_256], [65]]
    df = make_df(spark, "n int, ids array<int>", enumerate(id_lists)).coalesce(1)
    assert [
        row[-1]
        for row in collect_rows(decode_documents(df, vocabulary_path(TOKENIZER_NAME)))
    ] == [*(b"a", b"", None, None, None, None, b"b")]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(
            make_documents(spark, []), vocabulary_path(TOKENIZER_NAME)
        ).count()
        == 0
    )


def test_query_matches_tiktoken(spark, sample_dir):
    expected = []
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        ids = plain_bpe(TOKENIZER_NAME).encode_ordinary(text or "")
        digests = (
            hashlib.sha256(value.encode())
            for value in (" ".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert collect_rows(queries.byte_bpe_round_trip(spark, str(sample_dir))) == sorted(
        expected
    )
