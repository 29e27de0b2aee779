from collections import defaultdict

import pytest
from pyspark import TaskContext

import corpus_pipeline
from meterflow.llm.queries import PACKING_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_uint32_bytes,
    replace_random_words,
    make_documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, settings


def run_pipeline(spark, df, input_dir):
    df.write.parquet(f"{input_dir}/documents.parquet")
    return corpus_pipeline.run(spark, str(input_dir))


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = {doc_id: generate_text(doc_id, 200) for doc_id in range(20)} | {
        20: generate_text(20, 30_000)
    }
    low_quality_docs = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "### ".join(generate_text(50, 200).split())], start=100
        )
    ]
    duplicates = [
        (200, clean_docs[3]),
        (201, replace_random_words(clean_docs[4], 1, 2)),
        (5, clean_docs[5]),
        (None, clean_docs[6]),
    ]
    # The password is a dummy test value.
    secret_template = generate_text(60, 200) + ' password = "{}"'
    pairs = [
        *clean_docs.items(),
        *low_quality_docs,
        *duplicates,
        (300, secret_template.format("made-up-123")),
    ]
    df = with_conflicting_columns(
        make_documents(spark, pairs), "kept", "row", "blob", "ids"
    ).coalesce(2)

    ids_by_doc = defaultdict(bytes)
    for doc_id, _, ids in collect_rows(
        run_pipeline(spark, df, tmp_path), "doc_id", "piece", "ids"
    ):
        ids_by_doc[doc_id] += ids
    expected = clean_docs | {300: secret_template.format("[REDACTED]")}
    assert ids_by_doc == {
        doc_id: to_uint32_bytes(reference_token_ids(PACKING_TOKENIZER, text, 0))
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [20]),
        ("jaccard_join", [21]),
        ("secret_scan", []),
        ("best_fit_packing", []),
    ],
)
def test_stage_does_not_lose_or_duplicate_rows_on_task_retry(spark, name, dropped):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the task was lost")
            yield batch

    texts = [
        *(generate_text(seed, 200) for seed in range(20)),
        "too short",
        replace_random_words(generate_text(3, 200), 1, 2),
    ]
    df = make_documents(spark, enumerate(texts)).coalesce(1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        result_df = dict(corpus_pipeline.STAGES)[name](
            spark, df.mapInArrow(fail_first_attempt, df.schema), ""
        )
        assert collect_rows(result_df, "doc_id") == [
            (n,) for n in range(len(texts)) if n not in dropped
        ]


def test_empty_input_returns_no_chunks(spark, tmp_path):
    assert run_pipeline(spark, make_documents(spark, []), tmp_path).count() == 0
