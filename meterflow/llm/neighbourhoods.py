"""Candidate generation for the Jaccard join: block documents by shared rare shingles.

Unrelated documents are all at distance 1 from each other and from any pivot, so pivots cannot
partition a whole corpus. It is first split into candidate regions, within which distances vary.

Shingles are grouped into *families* by frequency and by *anchor*, the smallest ID of any document
containing them. Families are ordered from rare to common. A document's *reach* in a family is its
suffix length: the number of its shingles in that family or a later one. The overlap of two
documents is bounded by the reach of either in their first shared family, so a document is assigned
only to regions of anchors where its reach can meet the similarity threshold. This produces no false
negatives, regardless of the frequency counts. It is the prefix filter of Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (2008).
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.batches import (
    Columns,
    map_slices,
    lengths_to_offsets,
    pack,
    run_starts,
    unpack,
)
from meterflow.llm.words import shingle_sets
from meterflow.operators.frames import task_count
from meterflow.operators.skew import join_dimension

MAX_COMMON_SHINGLES = 2**16

_SLICE_FREQUENCY_THRESHOLD = 8
_POSTINGS_PER_BUCKET = 1_500_000
_MAX_LEVEL = 64


def find_common_shingles(texts: DataFrame, shingle_size: int) -> np.ndarray:
    """Return up to `MAX_COMMON_SHINGLES` shingles that are frequent enough to be hot keys.

    These form the last family and are never shuffled. Missing one affects runtime, not correctness.
    """

    def count_frequent_shingles(batch: pa.RecordBatch) -> Columns:
        shingles = np.sort(np.concatenate(shingle_sets(batch["text"], shingle_size)))
        starts = run_starts(shingles)
        counts = np.diff(starts, append=len(shingles))
        is_common = counts >= _SLICE_FREQUENCY_THRESHOLD
        return [shingles[starts[is_common]].view(np.int64), counts[is_common]]

    partial_counts = map_slices(
        texts, count_frequent_shingles, "shingle long, documents long"
    )
    totals = partial_counts.groupBy("shingle").agg(
        F.sum("documents").alias("documents")
    )
    top_shingles = totals.orderBy(F.desc("documents"), "shingle").limit(
        MAX_COMMON_SHINGLES
    )
    return top_shingles.toArrow()["shingle"].to_numpy().view(np.uint64)


def profile_documents(
    texts: DataFrame, shingle_size: int, common_shingles: np.ndarray
) -> DataFrame:
    """Return `n_shingles`, `n_common` and a `digest` of the shingle set for each `doc_id`.

    `texts` must have `doc_id`, `text` and `version`. Rows are deduplicated by `doc_id`, keeping the
    highest version.
    """

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], shingle_size)
        sizes = _sizes(sets)
        n_common = np.diff(
            lengths_to_offsets(_is_in(np.concatenate(sets), common_shingles))[
                lengths_to_offsets(sizes)
            ]
        )
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return [batch["doc_id"], batch["version"], sizes, n_common, digests]

    schema = "doc_id long, version long, n_shingles long, n_common long, digest binary"
    profiles = map_slices(texts, profile_batch, schema)
    max_version_profile = F.max(
        F.struct("version", "n_shingles", "n_common", "digest")
    ).alias("chosen")
    return (
        profiles.groupBy("doc_id").agg(max_version_profile).select("doc_id", "chosen.*")
    )


def assign_regions(
    texts: DataFrame,
    distinct_profiles: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    common_shingles: np.ndarray,
) -> DataFrame:
    """Assign the documents in `distinct_profiles` (which must include `n_copies`) to regions.

    Returns `region`, `doc_id`, `size`, `reach`, `is_left` and `is_right`. Any pair with a Jaccard
    similarity of at least `threshold_pct` percent shares a region in which the smaller document is
    on the left side of the join and the larger is on the right.
    """
    total_postings = F.sum(
        (F.col("n_shingles") - F.col("n_common")) * F.col("n_copies")
    )
    n_buckets = math.ceil(
        (distinct_profiles.agg(total_postings).first()[0] or 0) / _POSTINGS_PER_BUCKET
    )
    rare_counts = _count_shingles_by_family(
        texts, shingle_size, common_shingles, max(n_buckets, task_count(texts))
    )
    common_counts = distinct_profiles.filter("n_common > 0").selectExpr(
        "doc_id", str(_MAX_LEVEL), "NULL", "n_common"
    )
    suffix_window = Window.partitionBy("doc_id").orderBy(
        F.desc("level"), F.desc("anchor")
    )
    candidates = (
        rare_counts.union(common_counts)
        .withColumn("reach", F.sum("shingles").over(suffix_window))
        .groupBy("doc_id", "anchor")
        .agg(F.max("reach").alias("reach"))
        .join(
            distinct_profiles.select("doc_id", F.col("n_shingles").alias("size")),
            "doc_id",
        )
        .filter(f"100 * reach >= {threshold_pct} * size")
    )
    # Matching documents fall in the same or adjacent size bands and are compared in the lower one.
    size_band = F.floor(F.log(120 / threshold_pct, "size")) - F.col("below")
    members = candidates.withColumn("below", F.explode(F.lit([0, 1]))).select(
        F.xxhash64(F.isnull("anchor"), "anchor", size_band).alias("region"),
        "doc_id",
        "size",
        "reach",
        F.expr(
            f"below = 0 AND {100 + threshold_pct} * reach >= {2 * threshold_pct} * size"
        ).alias("is_left"),
        F.lit(True).alias("is_right"),
    )
    return filter_viable_members(members, threshold_pct)


def filter_viable_members(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Drop singleton regions and right-side members with too little reach for any left-side one."""
    min_left_size = F.min(F.when(F.col("is_left"), F.col("size"))).alias("smallest")
    region_stats = members.groupBy("region").agg(
        min_left_size, F.count("*").alias("members")
    )
    joined = join_dimension(
        members,
        region_stats.filter("members > 1 AND smallest > 0"),
        ["region"],
        "inner",
    )
    can_match = f"size >= smallest AND {100 + threshold_pct} * reach >= {threshold_pct} * (size + smallest)"
    pruned = joined.withColumn("is_right", F.expr(f"is_right AND {can_match}"))
    return pruned.filter("is_left OR is_right").select(members.columns)


def _count_shingles_by_family(
    texts: DataFrame, shingle_size: int, common_shingles: np.ndarray, n_buckets: int
) -> DataFrame:
    """Return partial `shingles` counts per document and family (`level`, `anchor`).

    Shingles are shuffled as 32-bit hashes, with one bucket per task. A hash collision only
    overestimates frequency. Shingles unique to one document come first in the family order and
    produce no rows.
    """

    def bucket_postings(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], shingle_size)
        shingles = np.concatenate(sets)
        is_rare = ~_is_in(shingles, common_shingles)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), _sizes(sets))[is_rare]
        shingles = shingles[is_rare]
        bucket_ids, order = _sort_keys((shingles >> 32) % n_buckets)
        starts = run_starts(bucket_ids)
        offsets = np.append(starts, len(bucket_ids))
        keys = shingles.astype("<u4")[order]
        return [
            bucket_ids[starts].astype(np.int32),
            pack(keys, offsets),
            pack(doc_ids[order], offsets),
        ]

    def count_by_family(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (partition_batches := list(batches)):
            return
        bucket = pa.Table.from_batches(partition_batches)
        keys, order = _sort_keys(unpack(bucket["keys"], "<u4")[0])
        counts = np.diff(run_starts(keys), append=len(keys))
        doc_ids = unpack(bucket["holders"], "<i8")[0][
            order[np.repeat(counts > 1, counts)]
        ]
        counts = counts[counts > 1]
        anchors = np.minimum.reduceat(doc_ids, lengths_to_offsets(counts)[:-1])
        family = {"level": np.log2(counts).astype(np.int32), "anchor": anchors}
        shared_postings = pa.table(
            {"doc_id": doc_ids} | {n: v.repeat(counts) for n, v in family.items()}
        )
        grouped = shared_postings.group_by(
            shared_postings.column_names, use_threads=False
        )
        totals = grouped.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "shingles"}
        )
        yield from totals.to_batches()

    postings = map_slices(
        texts, bucket_postings, "bucket int, keys binary, holders binary"
    )
    schema = "doc_id long, level int, anchor long, shingles long"
    return postings.repartitionById(n_buckets, "bucket").mapInArrow(
        count_by_family, schema
    )


def _sizes(sets: Iterable[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64)


def _is_in(shingles: np.ndarray, common_shingles: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(shingles), pa.array(common_shingles)).to_numpy(
        zero_copy_only=False
    )


def _sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted 32-bit keys and their original indices. Much faster than a stable `argsort`."""
    packed = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    return packed >> 32, (packed & 0xFFFFFFFF).view(np.int64)
