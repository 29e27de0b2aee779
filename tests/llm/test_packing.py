import math
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm import queries
from meterflow.llm.packing import assemble_sequences, pack_documents, pack_pieces
from meterflow.llm.packing_plan import (
    PackingPattern,
    best_fit_decreasing,
    plan_patterns,
)
from meterflow.llm.tokenizing import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_uint32_bytes,
    make_documents,
    reference_token_ids,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_rows

TOKENIZER_NAME = "word_bpe_49k.json"
HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=15)


def reference_chunks(pairs, capacity):
    for doc_id, text in pairs:
        ids = reference_token_ids(TOKENIZER_NAME, text, 0)
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), to_uint32_bytes(chunk)


def get_validated_sequence_lengths(packed_df, capacity) -> list[int]:
    """Return each sequence's token count, asserting that none has gaps or exceeds `capacity`."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert all(end <= capacity for end in end_offsets.values())
    return list(end_offsets.values())


@settings(deadline=None, max_examples=300, database=None)
@given(counts=HISTOGRAMS)
def test_plan_assigns_every_chunk_exactly_once(counts):
    assigned_counts = Counter()
    for parts, n_sequences in plan_patterns(counts, 40):
        assert 0 < sum(length * n_chunks for length, n_chunks in parts) <= 40
        for length, n_chunks in parts:
            assigned_counts[length] += n_chunks * n_sequences
    assert assigned_counts == counts


@settings(deadline=None, max_examples=200, database=None)
@given(counts=HISTOGRAMS)
def test_histogram_best_fit_matches_per_chunk_best_fit(counts):
    remaining_capacities = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_fit = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=None,
        )
        if best_fit:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or 40) - length)
    actual = Counter()
    for parts, n_sequences in best_fit_decreasing(counts, 40):
        actual[40 - sum(length * n_chunks for length, n_chunks in parts)] += n_sequences
    assert actual == Counter(remaining_capacities)


def test_fills_remaining_capacity_with_one_two_or_three_chunks():
    counts = {90: 1, 10: 1, 75: 1, 12: 1, 13: 1, 40: 1, 20: 3}
    assert plan_patterns(counts, 100) == [
        PackingPattern(((90, 1), (10, 1)), 1),
        PackingPattern(((75, 1), (13, 1), (12, 1)), 1),
        PackingPattern(((40, 1), (20, 3)), 1),
    ]


def test_exact_fit_uses_fewer_sequences_than_best_fit_at_scale():
    counts = {4: 2 * 10**12, 3: 4 * 10**12}
    assert plan_patterns(counts, 10) == [PackingPattern(((4, 1), (3, 2)), 2 * 10**12)]
    assert (
        sum(pattern.sequences for pattern in best_fit_decreasing(counts, 10))
        > 2.3 * 10**12
    )


def test_preserves_all_token_ids_for_edge_case_documents(spark):
    pairs = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 9000), "a " * 15]),
        (4, "one"),
        (None, "no key"),
    ]
    df = with_conflicting_columns(
        make_documents(spark, pairs), "length", "offset", "ids"
    )
    packed_df = pack_documents(df, vocabulary_path(TOKENIZER_NAME), 0, capacity=16)
    expected = sort_rows(reference_chunks(pairs, 16))
    assert (
        collect_rows(packed_df, "doc_id", "piece", "start", "length", "ids") == expected
    )
    assert (
        len(get_validated_sequence_lengths(packed_df, 16))
        <= math.ceil(sum(row[3] for row in expected) / 16) + 1
    )

    ids_by_chunk = {row[:2]: row[4] for row in expected}
    for sequence in assemble_sequences(packed_df).collect():
        assert sequence.ids == b"".join(
            ids_by_chunk[p.doc_id, p.piece] for p in sequence.pieces
        )
        assert len(sequence.ids) == 4 * sequence.n_tokens


def test_placement_is_independent_of_partitioning(spark):
    length_expr = "if(id % 3 = 0, 5, id % 9 + 1) AS length"
    chunks_df = spark.range(3000).selectExpr("id AS doc_id", "0 AS piece", length_expr)
    chunks_df = with_conflicting_columns(
        chunks_df, "row", "rank", "block", "sequence_id"
    )
    single_partition_df, multi_partition_df = (
        pack_pieces(chunks_df.repartition(n, "doc_id"), 10) for n in (1, 7)
    )
    placement_columns = ("doc_id", "sequence_id", "offset")
    assert collect_rows(single_partition_df, *placement_columns) == collect_rows(
        multi_partition_df, *placement_columns
    )
    assert (
        sum(get_validated_sequence_lengths(single_partition_df, 10))
        == chunks_df.groupBy().sum("length").first()[0]
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = make_df(
        spark, "doc_id long, piece int, length long", [(1, 0, 11), (2, 0, None)]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(chunks_df, 10)


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_documents(
            make_documents(spark, []), vocabulary_path(TOKENIZER_NAME), 0
        ).count()
        == 0
    )


def test_query_packs_sample_with_near_optimal_sequence_count(spark, sample_dir):
    chunks = sort_rows(
        reference_chunks(
            read_table_rows(sample_dir, "documents", "doc_id", "text"), 2048
        )
    )
    packed_df = queries.packed_pieces(spark, str(sample_dir))
    assert collect_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert (
        len(get_validated_sequence_lengths(packed_df, 2048))
        <= math.ceil(sum(chunk[3] for chunk in chunks) / 2048) + 1
    )
