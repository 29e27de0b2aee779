import random

import numpy as np
import pyarrow as pa
import pytest

from meterflow.llm import queries, region_join, voronoi
from meterflow.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    similarity_join,
)
from meterflow.llm.voronoi import LinkConfig, ShingleSets, join_region
from meterflow.llm.words import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_documents,
    reference_components,
    reference_similar_pairs,
    plain_shingles,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_values


def generate_near_duplicates(
    n_groups: int, group_size: int, n_words: int = 110
) -> list[str]:
    """Generate groups of near-duplicate texts with Jaccard similarities above and below 0.8."""
    texts = [
        replace_random_words(
            generate_text(group, n_words), group * group_size + variant, variant % 4
        )
        for group in range(n_groups)
        for variant in range(group_size)
    ]
    random.Random(0).shuffle(texts)
    return texts


def reference_clusters(pairs):
    shingles = {doc_id: plain_shingles(text) for doc_id, text in pairs}
    components = reference_components(shingles, reference_similar_pairs(shingles))
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    )


def region(texts: list[str]) -> pa.Table:
    serialized = [shingles.tobytes() for shingles in shingle_sets(pa.array(texts), 5)]
    all_true = [True] * len(texts)
    ids = range(len(texts))
    return pa.table(
        {
            "doc_id": ids,
            "shingles": serialized,
            "is_left": all_true,
            "is_right": all_true,
        }
    )


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    counts, original_compare = [], ShingleSets.compare

    def compare_spy(self, left_rows, right_rows):
        counts.append(len(left_rows) * len(right_rows))
        return original_compare(self, left_rows, right_rows)

    monkeypatch.setattr(ShingleSets, "compare", compare_spy)
    return counts


def test_pivot_pruning_finds_all_pairs_and_skips_most_comparisons(
    comparisons, monkeypatch
):
    monkeypatch.setattr(voronoi, "_CELLS_AT_ONCE", 5000)
    texts = generate_near_duplicates(12, 40)
    links = (
        join_region(region(texts), LinkConfig(80, spanning=False)).to_pydict().values()
    )
    assert set(zip(*links)) == set(
        reference_similar_pairs(dict(enumerate(map(plain_shingles, texts))))
    )
    assert sum(comparisons) < len(texts) ** 2 / 3


def test_comparison_count_is_linear_for_large_near_duplicate_group(comparisons):
    texts = [
        replace_random_words(generate_text(1, 300), seed, 1) for seed in range(1000)
    ]
    links = join_region(region(texts), LinkConfig(80, spanning=True))
    assert links.to_pydict() == {"doc_id": [0] * 999, "other_id": list(range(1, 1000))}
    assert sum(comparisons) <= voronoi.NUM_PIVOTS * len(texts)


def test_similarity_threshold_is_inclusive():
    words = generate_text(1, 14).split()
    table = region([" ".join(words[:n]) for n in (14, 12, 11)])
    _, is_linked = ShingleSets(table["shingles"], 80).compare(
        np.array([0]), np.array([1, 2])
    )
    assert is_linked.tolist() == [[True, False]]


def test_groups_match_brute_force_when_regions_are_split_and_tiled(spark, monkeypatch):
    divide_calls = []
    original_divide = region_join._divide_regions
    monkeypatch.setattr(
        region_join,
        "_divide_regions",
        lambda *args: divide_calls.append(1) or original_divide(*args),
    )
    long_text = generate_text(99, 60_000)
    words = generate_text(98, 400).split()
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c",
        "A\tB\nC",
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    texts += [
        *sliding_windows,
        *generate_near_duplicates(6, 50),
        *[generate_text(97, 60)] * 200,
    ]
    df = with_conflicting_columns(
        documents(spark, texts), "version", "digest", "n_shingles"
    ).coalesce(2)
    groups_df = find_near_duplicate_groups(df, block_documents=12)
    assert collect_rows(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == reference_clusters(enumerate(texts))
    assert divide_calls


def test_finds_all_links_between_classes_with_small_vocabulary(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 14))) for _ in range(250)]
    result = similarity_join(
        documents(spark, texts), width=2, percent=60, block_documents=20
    )
    doc_shingles = [plain_shingles(text, 2) for text in texts]
    class_ids = [
        doc_shingles.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(doc_shingles)
    ]
    assert collect_rows(result.classes, "doc_id", "class_id") == list(
        enumerate(class_ids)
    )
    assert collect_rows(result.links) == sorted(
        reference_similar_pairs(
            {class_id: doc_shingles[class_id] for class_id in class_ids}, 60
        )
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    pairs = [
        (5, text),
        (-3, replace_random_words(text, 1, 1)),
        (7, ""),
        (8, None),
        (None, text),
    ]
    pairs += [(9, "twice"), (9, "twice"), (10, "one id"), (10, "two texts")]
    df = with_conflicting_columns(
        make_documents(spark, pairs), "row", "rank", "version", "component_id"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert collect_values(deduplicated_df, "doc_id") == [-3, 7, 8, 9, 10]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    expected = reference_clusters(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    groups_df = queries.near_copy_components(spark, str(sample_dir))
    assert collect_rows(groups_df, "doc_id", "n_shingles", "component_id") == expected
