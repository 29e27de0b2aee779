"""Distributed similarity join within candidate regions.

A region too large for one task is recursively partitioned around pivots, as long as each round at
least halves its candidate pairs. Otherwise it is split into tiles, each pairing a block of
left-side members with a block of right-side members. This keeps the result exact and task size
independent of region size.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.neighbourhoods import filter_viable_members
from meterflow.llm.voronoi import (
    LINK_SCHEMA,
    NUM_PIVOTS,
    LinkConfig,
    ShingleSets,
    partition_region,
    join_region,
)
from meterflow.operators.frames import spread
from meterflow.operators.skew import join_dimension
from meterflow.sources.folders import ScratchFolder

BLOCK_DOCUMENTS = 512

_MEMBER_COLUMNS = ("region", "doc_id", "size", "reach", "is_left", "is_right")
# For block sizing, a document has a weight of 1, plus 1 per this many shingles.
_SHINGLES_PER_WEIGHT = 2_048


def join_regions(
    members: DataFrame,
    sets: DataFrame,
    linking: LinkConfig,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return the links (`doc_id`, `other_id`) within each region, possibly with duplicates.

    `members` is the output of `assign_regions`, and `sets` holds the packed `shingles` for each
    `doc_id`. Both are scanned multiple times.
    """
    scratch = ScratchFolder(members.sparkSession, "regions")
    leaf_members, pivot_links = [], []
    regions = scratch.save(_compute_region_sizes(members, ["region"], block_documents))
    while True:
        members = join_dimension(
            members.select(*_MEMBER_COLUMNS), regions, ["region"], "inner"
        )
        is_large = F.col("left_blocks") * F.col("right_blocks") > 1
        if regions.filter(is_large).isEmpty():
            leaf_members.append(members)
            break
        cells = scratch.save(_divide_regions(members.filter(is_large), sets, linking))
        pivot_links.append(cells.filter("pivot != doc_id").select("doc_id", "pivot"))
        cells = scratch.save(filter_viable_members(cells, linking.percent))
        children = scratch.save(
            _compute_region_sizes(cells, ["region", "parent"], block_documents)
        )
        child_pair_counts = children.groupBy(F.col("parent").alias("region")).agg(
            F.sum("pairs").alias("after")
        )
        split_stats = regions.filter(is_large).join(child_pair_counts, "region", "left")
        halved_regions = split_stats.filter("2 * coalesce(after, 0) <= pairs").select(
            "region"
        )
        halved_regions = scratch.save(
            halved_regions.withColumn("is_halved", F.lit(True))
        )
        unsplit_members = join_dimension(members, halved_regions, ["region"]).filter(
            "is_halved IS NULL"
        )
        leaf_members.append(unsplit_members.drop("is_halved"))
        next_regions = children.join(
            halved_regions.select(F.col("region").alias("parent")), "parent"
        )
        members = cells
        regions = scratch.save(next_regions.drop("parent"))

    links = _join_tiles(reduce(DataFrame.unionByName, leaf_members), sets, linking)
    return reduce(DataFrame.union, pivot_links if linking.spanning else [], links)


def _compute_region_sizes(
    members: DataFrame, key: list[str], block_documents: int
) -> DataFrame:
    """Count candidate `pairs` and blocks per side for each region, dropping those with no pairs."""
    weight = 1 + F.floor(F.col("size") / _SHINGLES_PER_WEIGHT)

    def count_blocks(side: str) -> Column:
        return F.ceil(F.sum(F.when(F.col(side), weight)) / block_documents)

    regions = members.groupBy(*key).agg(
        (F.count_if("is_left").cast("double") * F.count_if("is_right")).alias("pairs"),
        count_blocks("is_left").alias("left_blocks"),
        count_blocks("is_right").alias("right_blocks"),
    )
    return regions.filter("pairs > 0")


def _assign_block(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)


def _all_blocks(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0), n_blocks - 1)


def _divide_regions(
    members: DataFrame, sets: DataFrame, linking: LinkConfig
) -> DataFrame:
    """Assign members to Voronoi cells, adding the `parent` region and `pivot` (null unless linked)."""

    def partition_block(block: pa.Table) -> pa.Table:
        # Sort pivots first, in the same order in every block of the region.
        block = block.sort_by("seat")
        n_pivots = len(block) - block["seat"].null_count
        shingle_sets = ShingleSets(block["shingles"], linking.percent)
        distances, is_linked = shingle_sets.compare(
            np.arange(len(block)), np.arange(n_pivots)
        )
        side_masks = (
            block[side].fill_null(False).to_numpy() for side in ("is_left", "is_right")
        )
        left_mask, right_mask = partition_region(
            distances, is_linked, *side_masks, linking
        )
        rows, cells = np.nonzero(left_mask | right_mask)
        pivot_indices = pa.array(
            cells % n_pivots, mask=~is_linked[rows, cells % n_pivots]
        )
        passthrough_columns = {
            "parent": "region",
            "doc_id": "doc_id",
            "size": "size",
            "reach": "reach",
        }
        output_columns = {
            name: block[source].take(rows)
            for name, source in passthrough_columns.items()
        }
        output_columns |= {
            "is_left": left_mask[rows, cells],
            "is_right": right_mask[rows, cells],
        }
        return pa.table(
            output_columns
            | {"cell": cells, "pivot": block["doc_id"].take(pivot_indices)}
        )

    members = members.select(
        *_MEMBER_COLUMNS, F.greatest("left_blocks", "right_blocks").alias("blocks")
    )
    sampling_hash = F.xxhash64("region", "doc_id")
    pivot_buckets = members.filter("is_left").groupBy(
        "region", "blocks", F.pmod(sampling_hash, NUM_PIVOTS).alias("seat")
    )
    # Prefer members with few rarer shingles, as they lie near the centre of their duplicate cluster.
    pivot_sort_key = F.struct(F.col("size") / F.col("reach"), sampling_hash)
    pivots = pivot_buckets.agg(F.min_by("doc_id", pivot_sort_key).alias("doc_id"))
    block_members = members.withColumn("block", _assign_block("blocks")).unionByName(
        pivots.withColumn("block", F.explode(_all_blocks(F.col("blocks")))),
        allowMissingColumns=True,
    )
    with_shingles = join_dimension(block_members, sets, ["doc_id"], "inner", salts=1)
    schema = (
        "parent long, doc_id long, size long, reach long, is_left boolean, is_right boolean, "
        "cell long, pivot long"
    )
    by_block = spread(with_shingles, "region", "block").groupBy("region", "block")
    cells = by_block.applyInArrow(partition_block, schema)
    return cells.withColumn("region", F.xxhash64("parent", "cell"))


def _join_tiles(members: DataFrame, sets: DataFrame, linking: LinkConfig) -> DataFrame:
    """Join by tile, replicating left members across a tile row and right members down a column."""

    def make_tile(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    row = _assign_block("left_blocks")
    column = _assign_block("right_blocks")
    row_tiles = F.transform(
        _all_blocks(F.col("right_blocks")), lambda block: make_tile(row, block)
    )
    column_tiles = F.transform(
        _all_blocks(F.col("left_blocks")), lambda block: make_tile(block, column)
    )
    tiles = F.array_union(
        F.filter(row_tiles, lambda _: F.col("is_left")),
        F.filter(column_tiles, lambda _: F.col("is_right")),
    )
    with_shingles = join_dimension(members, sets, ["doc_id"], "inner", salts=1).select(
        "*", F.inline(tiles)
    )
    key = ("region", "row", "column")
    tile_members = with_shingles.select(
        *key,
        "doc_id",
        "shingles",
        (F.col("is_left") & (F.col("row") == row)).alias("is_left"),
        (F.col("is_right") & (F.col("column") == column)).alias("is_right"),
    )
    by_tile = spread(tile_members, *key).groupBy(*key)
    return by_tile.applyInArrow(lambda tile: join_region(tile, linking), LINK_SCHEMA)
