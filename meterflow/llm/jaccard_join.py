"""Exact near-duplicate detection via a metric-space join on the Jaccard distance of word shingles.

A document's shingle set is its distinct sequences of `width` words, with ASCII letters lowercased.
A shorter document is a single shingle. A document that is null or has no words has an empty set
and never matches. Two documents are linked if their Jaccard similarity is at least `percent`
percent. Shingles are compared as 64-bit hashes.

Documents with identical sets form an equivalence class, represented by its minimum `doc_id`.
`assign_regions` assigns the classes to regions, which `region_join` partitions around pivots and
joins.

Rows with a null `doc_id` are dropped. Rows sharing a `doc_id` are deduplicated, keeping the text
with the highest hash. Empty input produces no rows, and other columns are ignored.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.batches import (
    Columns,
    select_id_and_text,
    map_slices,
    lengths_to_offsets,
    pack,
    sanitize_text,
)
from meterflow.llm.neighbourhoods import (
    find_common_shingles,
    assign_regions,
    profile_documents,
)
from meterflow.llm.region_join import BLOCK_DOCUMENTS, join_regions
from meterflow.llm.voronoi import LinkConfig
from meterflow.llm.words import shingle_sets
from meterflow.operators.components import find_component_roots
from meterflow.operators.skew import join_dimension
from meterflow.sources.folders import ScratchFolder

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80


class SimilarityJoin(NamedTuple):
    """`classes` has `doc_id`, `n_shingles` and `class_id`; `links` has pairs of class IDs."""

    classes: DataFrame
    links: DataFrame


def similarity_join(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_documents: int = BLOCK_DOCUMENTS,
) -> SimilarityJoin:
    """Return each document's class and all similar class pairs, with `doc_id` < `other_id`."""
    classes, links = _run_similarity_join(
        documents, width, LinkConfig(percent, spanning=False), block_documents
    )
    return SimilarityJoin(classes, links.distinct())


def find_near_duplicate_groups(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `class_id` for each document.

    `component_id` is the minimum `doc_id` in the document's connected component, including its own.
    """
    classes, links = _run_similarity_join(
        documents, width, LinkConfig(percent, spanning=True), block_documents
    )
    roots = find_component_roots(links).toDF("class_id", "root")
    component_id = F.coalesce("root", "class_id").alias("component_id")
    classes_with_roots = join_dimension(classes, roots, ["class_id"])
    return classes_with_roots.select("doc_id", "n_shingles", component_id, "class_id")


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each connected component, with all its columns."""
    groups = find_near_duplicate_groups(documents, width, percent)
    representative_ids = groups.filter("doc_id = component_id").select("doc_id")
    versioned_rows = documents.select(
        "doc_id", _text_version_hash(), F.struct("*").alias("row")
    )
    return _deduplicate_by_id(
        versioned_rows.join(representative_ids, "doc_id", "semi")
    ).select("row.*")


def _text_version_hash() -> Column:
    return F.xxhash64(sanitize_text()).alias("version")


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    version_window = Window.partitionBy("doc_id").orderBy(F.desc("version"))
    return df.withColumn("rank", F.row_number().over(version_window)).filter("rank = 1")


def _run_similarity_join(
    documents: DataFrame, width: int, link_config: LinkConfig, block_documents: int
) -> SimilarityJoin:
    if width < 1 or not 0 < link_config.percent <= 100:
        raise ValueError(
            "Shingles need a word or more, and links a percentage from 1 to 100"
        )
    scratch = ScratchFolder(documents.sparkSession, "jaccard")
    texts = (
        select_id_and_text(documents)
        .filter("doc_id IS NOT NULL")
        .select("*", _text_version_hash())
    )
    common_shingles = find_common_shingles(texts, width)
    profiles = scratch.save(profile_documents(texts, width, common_shingles))

    by_digest = profiles.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "n_common"
    )
    representatives = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies")
    )
    representatives = scratch.save(representatives)
    duplicate_classes = representatives.filter("n_copies > 1").select(
        "digest", F.col("doc_id").alias("class_id")
    )
    classes = join_dimension(profiles, duplicate_classes, ["digest"]).select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")
    )

    def pack_shingle_sets(batch: pa.RecordBatch) -> Columns:
        shingles = shingle_sets(batch["text"], width)
        return [
            batch["doc_id"],
            pack(
                np.concatenate(shingles), lengths_to_offsets(list(map(len, shingles)))
            ),
        ]

    region_members = scratch.save(
        assign_regions(
            texts, representatives, width, link_config.percent, common_shingles
        )
    )
    candidate_texts = _deduplicate_by_id(
        texts.join(region_members.select("doc_id"), "doc_id", "semi")
    )
    packed_shingles = scratch.save(
        map_slices(candidate_texts, pack_shingle_sets, "doc_id long, shingles binary")
    )
    return SimilarityJoin(
        classes,
        join_regions(region_members, packed_shingles, link_config, block_documents),
    )
