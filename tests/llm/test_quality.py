import random
import re
from collections import Counter

import numpy as np
import pytest

from meterflow.llm import queries
from meterflow.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_language_profiles,
    jensen_shannon_distance,
    evaluate_documents,
)
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_rows, collect_values

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    metrics = (len(words), len("".join(words)), n_symbols, len(lines) - len(set(lines)))
    return doc_id, *metrics, len(repeated_positions), failed


def make_bilingual_df(spark):
    english_df = make_documents(spark, [(n, generate_text(n, 300)) for n in range(30)])
    return english_df.union(
        make_documents(
            spark, [(n, generate_text(n, 300, "de")) for n in range(30, 50)], "de"
        )
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    counts = np.array([[5, 5, 0], [0, 0, 9], [1, 0, 0]])
    expected = [0, 1, np.sqrt(1.5 - 0.75 * np.log2(3))]
    assert jensen_shannon_distance(counts, np.array([0.5, 0.5, 0])) == pytest.approx(
        expected
    )


def test_base_metrics_match_reference(spark):
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c",
        "a b c",
        "x\n \nx\n \nx\r\nX #|<>",
        generate_text(3, 400_000),
    ]
    texts += [
        generate_text(4, 49),
        generate_text(4, 50),
        half_repeated,
        half_repeated.replace(generate_text(2, 50), generate_text(2, 49)),
    ]
    evaluated_df = evaluate_documents(
        with_conflicting_columns(documents(spark, texts), "kept", "verdict").coalesce(1)
    )
    expected = [reference_base_metrics(*pair) for pair in enumerate(texts)]
    assert collect_rows(evaluated_df, *BASE_COLUMNS) == expected
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]


def test_language_profiles_ignore_non_prose_and_partitioning(spark):
    uppercase_df = make_documents(
        spark, [(n, generate_text(n, 300).upper()) for n in range(100, 200)]
    )
    baseline_profiles = fit_language_profiles(
        make_bilingual_df(spark).coalesce(1), QualityRules()
    )
    profiles = fit_language_profiles(
        make_bilingual_df(spark).union(uppercase_df), QualityRules()
    )
    for lang, common_words in COMMON_WORDS.items():
        assert set(baseline_profiles[lang].words[:8]) == set(common_words.split())
        assert all(
            np.array_equal(a, b)
            for a, b in zip(baseline_profiles[lang], profiles[lang])
        )


def test_drops_low_quality_and_keeps_prose_with_any_language_label(spark):
    words = generate_text(77, 400).split()
    rare_words = [
        word
        for word in words
        if word.lower().strip(".") not in COMMON_WORDS["en"].split()
    ]
    # Synthetic low-quality documents.
    low_quality_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " | ".join(rare_words),
        " ".join(rare_words),
        " ".join(str(n * 7919) for n in range(300)),
        "again and " * 100,
        None,
    ]
    lang_labels = [None, "xx", "de"]
    df = make_bilingual_df(spark).union(
        make_documents(spark, enumerate(low_quality_texts, start=100))
    )
    for doc_id, lang in enumerate(lang_labels, start=50):
        df = df.union(
            make_documents(spark, [(doc_id, generate_text(doc_id, 300))] * 2, lang)
        )
    df = with_conflicting_columns(df.coalesce(2), "kept")
    filtered_df = drop_low_quality(df)
    assert filtered_df.dtypes == df.dtypes
    assert collect_values(filtered_df, "doc_id") == [*range(50), 50, 50, 51, 51, 52, 52]


def test_large_near_duplicate_cluster_does_not_skew_language_profile(spark):
    jargon = [f"term{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
    spam_text = " ".join(
        random.Random(0).choices(jargon, k=200) + generate_text(99, 100).split()
    )
    near_duplicates = [replace_random_words(spam_text, seed, 1) for seed in range(1000)]
    evaluated_df = evaluate_documents(
        documents(
            spark, [*(generate_text(n, 300) for n in range(150)), *near_duplicates]
        )
    )
    assert collect_values(evaluated_df.filter("doc_id < 150"), "kept") == [True] * 150


def test_falls_back_to_base_rules_without_language_profile(spark):
    evaluated_df = evaluate_documents(documents(spark, [generate_text(1, 60), "short"]))
    expected = [(0, True, None), (1, False, None)]
    assert collect_rows(evaluated_df, "doc_id", "kept", "class_distance") == expected


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(documents(spark, [])).count() == 0


def test_query_matches_reference_metrics_and_held_out_labels(spark, sample_dir):
    verdicts = collect_rows(
        queries.quality_verdicts(spark, str(sample_dir)), *BASE_COLUMNS, "kept"
    )
    texts = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert [row[:-1] for row in verdicts] == sorted(
        reference_base_metrics(*pair) for pair in texts
    )

    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels[doc_id], kept)
        for doc_id, *_, failed, kept in verdicts
        if doc_id in labels and not failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
