import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext

from meterflow.llm import perfect_hash, queries, token_store
from meterflow.llm.token_store import TokenStore, write_token_store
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
from tests.support import make_df, collect_rows

TOKENIZER_NAME = "byte_bpe_50k.json"
TEXTS = dict(
    zip(
        [2**63 - 1, -(2**63), -5, *range(0, 900, 7)],
        [*EDGE_CASE_TEXTS, generate_text(1, 150_000)],
    )
)


def write(df, store_dir, end_id=2):
    return write_token_store(
        df, str(store_dir), vocabulary_path(TOKENIZER_NAME), end_id
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("a store")
    null_and_duplicate_key_rows = [
        (None, "no key"),
        (7, TEXTS[7]),
        (14, "the greater of two texts"),
    ]
    write(
        with_conflicting_columns(
            make_documents(spark, [*TEXTS.items(), *null_and_duplicate_key_rows]),
            "shard",
            "ids",
            "bucket",
        ),
        path,
    )
    return path


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 10, 5000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.arange(n_keys) * 2**40 - 17
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.hash_to_groups(keys, n_keys)]
    assert sorted(perfect_hash.hash_to_slots(keys, pilots, n_keys)) == list(
        range(n_keys)
    )


def test_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_pilots(np.array([4, 4]))


def test_shards_contain_only_token_ids_in_doc_id_order(folder):
    payload = b"".join(
        path.read_bytes() for path in sorted(folder.glob("shards/*.ids"))
    )
    expected = [
        id_
        for doc_id in sorted(TEXTS)
        for id_ in reference_token_ids(TOKENIZER_NAME, TEXTS[doc_id], 2)
    ]
    assert np.frombuffer(payload, "<u2").tolist() == expected


def test_point_lookup_by_doc_id(spark, folder):
    store = TokenStore.open(spark, str(folder))
    for doc_id, text in TEXTS.items():
        assert store.get(doc_id).tolist() == reference_token_ids(
            TOKENIZER_NAME, text, 2
        )
    assert all(store.get(doc_id) is None for doc_id in range(1000, 1200))


def test_batch_lookup_by_doc_id(spark, folder):
    keys_df = make_df(
        spark,
        "doc_id int",
        [(doc_id,) for doc_id in (7, 7, None, -5, *range(999, 1099))],
    )
    fetched_df = TokenStore.open(spark, str(folder)).fetch(keys_df)
    assert collect_rows(fetched_df, "doc_id", "start", "ids") == [
        (-5, 1, to_uint32_bytes(reference_token_ids(TOKENIZER_NAME, " ", 2))),
        (
            7,
            3 + len(reference_token_ids(TOKENIZER_NAME, TEXTS[0], 2)),
            to_uint32_bytes(reference_token_ids(TOKENIZER_NAME, "one", 2)),
        ),
    ]


def test_write_rejects_non_empty_directory(spark, folder):
    with pytest.raises(FileExistsError):
        write(make_documents(spark, []), folder)


def test_empty_input_writes_empty_store(spark, tmp_path):
    store = write(make_documents(spark, []), tmp_path)
    assert store.read(spark).count() == 0
    assert store.get(0) is None


def test_32_bit_token_ids_round_trip_after_write_task_retry(
    spark, tmp_path, monkeypatch
):
    original_slices = token_store.slices

    def fail_first_attempt(batches):
        yield from original_slices(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the task was lost")

    monkeypatch.setattr(token_store, "slices", fail_first_attempt)
    store = write(make_documents(spark, [(1, "a b")]), tmp_path, end_id=70_000)
    assert collect_rows(store.read(spark), "doc_id", "ids") == [
        (1, to_uint32_bytes(reference_token_ids(TOKENIZER_NAME, "a b", 70_000)))
    ]


def test_query_matches_reference_encoding(spark, sample_dir):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = reference_token_ids(TOKENIZER_NAME, text, 2)
        expected.append((doc_id, offset, len(ids), zlib.crc32(to_uint32_bytes(ids))))
        offset += len(ids)
    result_df = queries.stored_token_ids(spark, str(sample_dir))
    assert (
        collect_rows(result_df, "doc_id", "start", "n_tokens", "ids_crc32") == expected
    )
