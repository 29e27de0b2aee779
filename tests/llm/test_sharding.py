import re
from collections import Counter

import pytest
import xxhash

from meterflow.llm import queries, sharding
from meterflow.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_slot_table,
    plan_moves,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import get_final_plan, sort_rows, collect_rows


def reference_hash_slot(key: int | None, table_size: int = TABLE_SIZE) -> int:
    if key is None:
        return 42 % table_size
    digest = xxhash.xxh64_digest(key.to_bytes(8, "little", signed=True), seed=42)
    return int.from_bytes(digest, signed=True) % table_size


def test_slots_are_assigned_round_robin_by_shard_preference(monkeypatch):
    preferences = {
        0: [3, 0, 4, 1, 5, 2, 6],
        1: [0, 2, 4, 6, 1, 3, 5],
        2: [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, _: iter(preferences[shard])
    )
    assert build_slot_table([2, 0, 1], 7) == [1, 0, 1, 0, 2, 2, 0]
    assert build_slot_table([0, 2], 7) == [0, 0, 0, 0, 2, 2, 2]


@pytest.mark.parametrize("n_shards", [1, 7, 64, 1000])
def test_slots_are_balanced_across_shards(n_shards):
    slot_counts = Counter(build_slot_table(range(n_shards)))
    assert len(slot_counts) == n_shards
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), (range(8), 7), ([1], 9), ([1], 2**31 - 1)]
)
def test_build_slot_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_slot_table(shards, size)


def test_adding_shard_causes_near_minimal_data_movement(spark):
    df = spark.range(20_000).toDF("doc_id")
    moves_by_target = Counter(
        row.to_shard for row in plan_moves(df, range(19), range(20)).collect()
    )
    assert 900 < moves_by_target[19] < 1100
    assert moves_by_target.total() < 1.1 * moves_by_target[19]


def test_assigns_edge_case_rows_without_shuffle(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "same key"),
        (3, "same key"),
        (None, "no key"),
        (-1, ""),
    ]
    df = with_conflicting_columns(make_documents(spark, rows), "slot", "shard", "a.b")
    assigned_df = assign_shards(df, range(5), table_size=101)
    slot_table = build_slot_table(range(5), 101)
    assert collect_rows(assigned_df, "doc_id", "text", "shard") == sort_rows(
        (doc_id, text, slot_table[reference_hash_slot(doc_id, 101)])
        for doc_id, text in rows
    )
    assert assigned_df.columns[-3:] == ["a.b", "slot", "shard"]
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_final_plan(assigned_df)
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    assigned_df = assign_shards(make_documents(spark, []), [0], table_size=7)
    assert write_shards(assigned_df, str(tmp_path / "shards")).count() == 0


def test_query_returns_every_document_with_expected_shard(spark, sample_dir):
    slot_table = build_slot_table(range(64))
    sharded_df = queries.sharded_documents(spark, str(sample_dir))
    assert collect_rows(sharded_df, "doc_id", "text", "shard") == [
        (doc_id, text, slot_table[reference_hash_slot(doc_id)])
        for doc_id, text in sorted(
            read_table_rows(sample_dir, "documents", "doc_id", "text")
        )
    ]
