"""Exact top-k inner product search using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot. A pivot's vectors are
sorted by distance and grouped into annuli. The triangle inequality gives an upper bound on the
scores in each annulus, so a query scans annuli in descending order of that bound and stops when
none can beat its k-th score. See Jagadish et al., "iDistance: An Adaptive B+-tree Based Indexing
Method" (2005).

Each query first searches one block of its nearest pivot. The k-th score from that pass is the
threshold for pruning other pivots. Large pivot partitions and the queries are both split into
blocks of bounded size, and only the pivots are broadcast. Pivots are fitted on a sample, which
affects performance but not results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.batches import lengths_to_offsets, run_starts
from meterflow.operators.frames import spread
from meterflow.sources.folders import materialize

MAX_PIVOTS = 1_024
PIVOT_SAMPLE_ROWS = 8_192

_KEYED_VECTOR_SCHEMA = (
    "vec_id long, vector array<long>, pivot int, distance double, norm double"
)
_HITS_SCHEMA = "query_id long, vec_id long, score long"
_NO_SCORE_THRESHOLD = -(2**63)
# Squared norms below this limit guarantee that inner products fit in 64 bits.
_MAX_SQUARED_NORM = 2.0**62
_MAX_BATCH_ROWS = 1_024


@dataclass(frozen=True)
class BlockingConfig:
    """Target number of vectors per pivot, block and annulus, and of queries per query block."""

    pivot_rows: int = 2_048
    block_rows: int = 8_192
    annulus_rows: int = 256
    query_rows: int = 4_096


class _Annuli(NamedTuple):
    """The pivot, inner radius, outer radius and maximum vector norm of each annulus."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norms: np.ndarray

    def score_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each (query, annulus) pair."""
        query_sq_norms = np.square(queries, dtype=float).sum(axis=1, keepdims=True)
        pivot_sq_norms = np.square(self.pivots).sum(axis=1)
        products = queries @ self.pivots.T
        pivot_dist = np.sqrt(
            np.maximum(query_sq_norms + pivot_sq_norms - 2 * products, 0)
        )
        min_dist = np.maximum(
            np.maximum(pivot_dist - self.outer, self.inner - pivot_dist), 0
        )
        distance_bound = (query_sq_norms + self.norms**2 - min_dist**2) / 2
        radius_bound = products + np.sqrt(query_sq_norms) * self.outer
        tolerance = 1e-6 * (1 + query_sq_norms + pivot_sq_norms + self.norms**2)
        return np.minimum(distance_bound, radius_bound) + tolerance


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or null if x is null or not finite."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    config: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, or all of them if there are fewer.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. Returns
    `query_id`, `rank` (1-based), `vec_id` and `score`. Ties go to the smaller `vec_id`, and
    self-matches are excluded. Shorter vectors are zero-padded. Inputs are deduplicated by id,
    keeping the vector that sorts first. Rows are dropped if the id, vector or any component is
    null, or if the norm is at least 2**31, since scores could overflow. Empty input yields no rows.
    """
    queries_df = _clean_vectors(queries_df)
    candidates_df = materialize(_clean_vectors(candidates_df), "vectors")
    n_candidates, dimensions = candidates_df.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    if not n_candidates:
        return _select_top_k(
            candidates_df.selectExpr("vec_id AS query_id", "vec_id", "0L AS score"), k
        )
    pivots = _fit_pivots(
        candidates_df, math.ceil(n_candidates / config.pivot_rows), dimensions
    )
    index_df = materialize(_key_by_pivot(candidates_df, pivots), "pivot-index")
    keyed_queries_df = materialize(_key_by_pivot(queries_df, pivots), "queries")

    pivot_stats_df = index_df.groupBy("pivot").agg(
        F.count("*"), F.min("distance"), F.max("distance"), F.max("norm")
    )
    pivot_stats = np.zeros((4, len(pivots)))
    for pivot, *stats in pivot_stats_df.collect():
        pivot_stats[:, pivot] = stats
    block_counts = np.ceil(pivot_stats[0] / config.block_rows).astype(int)
    block_count_col = F.lit(block_counts.tolist())[F.col("pivot")]
    index_df = index_df.withColumn("block", F.pmod(F.hash("vec_id"), block_count_col))
    n_query_blocks = max(math.ceil(keyed_queries_df.count() / config.query_rows), 1)

    def search(probes_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
        def search_block(probes: pa.Table, block: pa.Table) -> pa.Table:
            return _search_block(probes, block, pivots, k, config.annulus_rows)

        group_keys = ("pivot", "block", "query_block")
        probes_df = probes_df.withColumn(
            "query_block", F.pmod(F.hash("vec_id"), F.lit(n_query_blocks))
        )
        query_block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1)))
        sides = (probes_df, vectors_df.withColumn("query_block", query_block_ids))
        probe_groups, vector_groups = (
            spread(df, *group_keys).groupBy(*group_keys) for df in sides
        )
        return probe_groups.cogroup(vector_groups).applyInArrow(
            search_block, _HITS_SCHEMA
        )

    initial_probes_df = keyed_queries_df.withColumns(
        {"block": F.lit(0), "floor": F.lit(_NO_SCORE_THRESHOLD)}
    )
    initial_hits_df = materialize(
        search(initial_probes_df, index_df.filter("block = 0")), "first-hits"
    )
    kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
    thresholds_df = initial_hits_df.groupBy(F.col("query_id").alias("vec_id")).agg(
        kth_score
    )
    with_threshold_df = keyed_queries_df.join(thresholds_df, "vec_id", "left").select(
        "vec_id",
        "vector",
        F.col("pivot").alias("home"),
        F.coalesce("floor", F.lit(_NO_SCORE_THRESHOLD)),
    )
    routed_df = _route_queries(
        with_threshold_df, _Annuli(pivots, *pivot_stats[1:]), is_filled=block_counts > 0
    )
    probes_df = routed_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), block_count_col - 1))
    )
    remaining_hits_df = search(
        probes_df.filter("pivot != home OR block != 0"), index_df
    )
    return _select_top_k(initial_hits_df.unionByName(remaining_hits_df), k)


def _clean_vectors(vectors_df: DataFrame) -> DataFrame:
    df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.filter(F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    return df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _select_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = hits_df.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating to the candidates' dimensions."""
    vectors = pc.list_slice(vectors, 0, max(dimensions, 1))
    has_value = (
        np.arange(max(dimensions, 1))
        < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin(np.square(pivots).sum(axis=1) - 2 * points @ pivots.T, axis=1)


def _fit_pivots(candidates_df: DataFrame, n_pivots: int, dimensions: int) -> np.ndarray:
    """Run a few k-means iterations on a hash-based sample of up to `PIVOT_SAMPLE_ROWS` vectors."""
    sample = (
        candidates_df.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE_ROWS).toArrow()
    )
    points = _to_matrix(sample["vector"], dimensions).astype(float)
    pivots = points[: min(n_pivots, MAX_PIVOTS)].copy()
    for _ in range(5):
        nearest = _find_nearest_pivots(points, pivots)
        for pivot in np.unique(nearest):
            pivots[pivot] = points[nearest == pivot].mean(axis=0)
    return pivots


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(i, _MAX_BATCH_ROWS)
            for i in range(0, len(batch), _MAX_BATCH_ROWS)
        )


def _key_by_pivot(vectors_df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            points = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
            nearest = _find_nearest_pivots(points, pivots).astype(np.int32)
            distances_and_norms = np.linalg.norm(
                [points - pivots[nearest], points], axis=2
            )
            column_names = ["vec_id", "vector", "pivot", "distance", "norm"]
            yield pa.record_batch(
                [*batch.columns, nearest, *distances_and_norms], column_names
            )

    return vectors_df.mapInArrow(assign_pivots, _KEYED_VECTOR_SCHEMA)


def _route_queries(
    queries_df: DataFrame, cells: _Annuli, is_filled: np.ndarray
) -> DataFrame:
    """Replicate each query to the non-empty pivots whose score bound meets its threshold."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            bounds = cells.score_bounds(
                _to_matrix(batch["vector"], cells.pivots.shape[1])
            )
            should_probe = is_filled & (bounds >= batch["floor"].to_numpy()[:, None])
            offsets = pa.array(lengths_to_offsets(should_probe.sum(axis=1)), pa.int32())
            pivots = pa.ListArray.from_arrays(
                offsets, np.nonzero(should_probe)[1].astype(np.int32)
            )
            yield batch.append_column("pivots", pivots)

    schema = "vec_id long, vector array<long>, home int, floor long, pivots array<int>"
    routed_df = queries_df.toDF("vec_id", "vector", "home", "floor").mapInArrow(
        route, schema
    )
    return routed_df.withColumn("pivot", F.explode("pivots")).drop("pivots")


def _search_block(
    probes: pa.Table, block: pa.Table, pivots: np.ndarray, k: int, annulus_rows: int
) -> pa.Table:
    """Return each query's top `k` hits in one block that meet its score threshold (`floor`)."""
    column_names = ["query_id", "vec_id", "score"]
    hits = np.empty((3, 0), np.int64)
    if not len(probes) or not len(block):
        return pa.table(list(hits), column_names)
    block = block.sort_by("distance")
    ids = block["vec_id"].to_numpy()
    distances = block["distance"].to_numpy()
    queries, points = (
        _to_matrix(side["vector"], pivots.shape[1]) for side in (probes, block)
    )
    query_ids = probes["vec_id"].to_numpy()
    thresholds = probes["floor"].to_numpy().copy()
    starts = np.arange(0, len(block), annulus_rows)
    outer, norms = np.maximum.reduceat(
        [distances, block["norm"].to_numpy()], starts, axis=1
    )
    pivot = pivots[[block["pivot"][0].as_py()]]
    bounds = _Annuli(pivot, distances[starts], outer, norms).score_bounds(queries)

    for next_annuli in np.argsort(-bounds, axis=1).T:
        is_active = bounds[np.arange(len(queries)), next_annuli] >= thresholds
        if not is_active.any():
            break
        hit_batches = [hits]
        for annulus in np.unique(next_annuli[is_active]):
            query_rows = np.flatnonzero(is_active & (next_annuli == annulus))
            point_rows = slice(starts[annulus], starts[annulus] + annulus_rows)
            scores = _inner_products(queries[query_rows], points[point_rows])
            is_hit = (scores >= thresholds[query_rows, None]) & (
                query_ids[query_rows, None] != ids[point_rows]
            )
            rows, columns = np.nonzero(is_hit)
            hit_batches.append(
                [query_rows[rows], ids[point_rows][columns], scores[is_hit]]
            )
        hits = _prune_to_top_k(np.concatenate(hit_batches, axis=1), k, thresholds)
    return pa.table([query_ids[hits[0]], *hits[1:]], column_names)


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products. Doubles are much faster than integers and exact below 2**53."""
    if (
        float(np.abs(queries).max()) * float(np.abs(points).max()) * points.shape[1]
        < 2**53
    ):
        return (queries.astype(float) @ points.astype(float).T).astype(np.int64)
    return queries @ points.T


def _prune_to_top_k(hits: np.ndarray, k: int, thresholds: np.ndarray) -> np.ndarray:
    """Keep each query's top `k` (query, id, score) hits and set its threshold to the k-th score."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    starts = run_starts(hits[0])
    ranks = np.arange(hits.shape[1]) - np.repeat(
        starts, np.diff(starts, append=hits.shape[1])
    )
    query_rows, _, kth_scores = hits[:, ranks == k - 1]
    thresholds[query_rows] = kth_scores
    return hits[:, ranks < k]
