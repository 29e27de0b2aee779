"""Pack tokenized documents into as few fixed-capacity sequences as possible.

A single packing plan is computed from the corpus's length histogram, which has at most `capacity`
rows. The plan maps the n-th piece of each length to a position and is broadcast. Pieces are ranked
within each length using two small windows, so a dominant length does not cause skew.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.batches import (
    Columns,
    arrow_schema,
    select_id_and_text,
    map_slices,
    lengths_to_offsets,
    pack,
)
from meterflow.llm.packing_plan import PackingPattern, plan_patterns
from meterflow.llm.tokenizing import get_shared_encoder
from meterflow.sources.folders import materialize

CAPACITY = 2048

_PLACEMENT_SCHEMA = "length long, first_rank long, end_rank long, each long, first_sequence long, place long"


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split only documents that exceed `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and
    `ids` as little-endian unsigned 32-bit integers. Null or empty text yields only `end_id`. All
    rows are processed, including duplicates and rows with a null `doc_id`. Other columns are ignored.
    """
    encoder = get_shared_encoder(documents.sparkSession, tokenizer_path, end_id)

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        ids, doc_offsets = encoder.get().encode(batch["text"])
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
        )
        starts = piece_indices * capacity
        piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
        return [
            batch["doc_id"].take(doc_indices),
            piece_indices,
            starts,
            np.diff(piece_offsets),
            pack(ids, piece_offsets),
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(select_id_and_text(documents), tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and `offset`, with no gaps between pieces.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`. Other columns pass
    through, except that existing `sequence_id` and `offset` columns are replaced. Equal-length
    pieces are placed by ID, so the result is independent of partitioning. Empty input yields no rows.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    rows = materialized.select(F.struct("*").alias("row"), F.col("length").cast("long"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    placements = _create_local_df(
        spark,
        list(_iter_placements(plan_patterns(counts, capacity))),
        _PLACEMENT_SCHEMA,
    )
    assigned = _rank_within_length(rows, counts).join(F.broadcast(placements), "length")
    assigned = assigned.filter("first_rank <= rank AND rank < end_rank")
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "place + (rank - first_rank) % each * length AS offset",
    )


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize, split and pack documents, returning each piece with its token IDs and position."""
    return pack_pieces(
        split_into_pieces(documents, tokenizer_path, end_id, capacity), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, `n_tokens` and `pieces` metadata."""
    piece_struct = F.struct("offset", "doc_id", "piece", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece_struct)).alias("members"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("members", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the piece rank range and target position for each part of each pattern."""
    next_rank, first_sequence = Counter(), 0
    for parts, n_sequences in patterns:
        offset = 0
        for length, pieces_per_sequence in parts:
            first_rank = next_rank[length]
            next_rank[length] += pieces_per_sequence * n_sequences
            yield length, first_rank, next_rank[
                length
            ], pieces_per_sequence, first_sequence, offset
            offset += pieces_per_sequence * length
        first_sequence += n_sequences


def _rank_within_length(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Rank the n pieces of each length from 0, using window partitions of about sqrt(n) rows."""
    length_counts = _create_local_df(
        rows.sparkSession, list(counts.items()), "length long, pieces long"
    )
    block = F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.ceil(F.sqrt("pieces")))
    salted = rows.join(F.broadcast(length_counts), "length").select(
        "row", "length", block.alias("block")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    )
    blocks = salted.groupBy("length", "block").count()
    blocks = blocks.select(
        "length", "block", (cumulative_count - F.col("count")).alias("before")
    )
    block_window = Window.partitionBy("length", "block").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("before") + F.row_number().over(block_window) - 1
    return salted.join(blocks, ["length", "block"]).select(
        "row", "length", rank.alias("rank")
    )


def _create_local_df(
    spark: SparkSession, rows: list[tuple[int, ...]], schema_ddl: str
) -> DataFrame:
    schema = arrow_schema(schema_ddl)
    values = np.array(rows, np.int64).reshape(-1, len(schema))
    return spark.createDataFrame(pa.table(list(values.T), schema=schema))
