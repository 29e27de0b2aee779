"""Queries that run each operator on a full table from a data directory with production settings.

Tokenizer files are loaded from the directory set by the TOKENIZER_DIR environment variable. Large
outputs, such as token IDs, are returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.byte_bpe import round_trip
from meterflow.llm.html_text import extract_main_text
from meterflow.llm.jaccard_join import find_near_duplicate_groups
from meterflow.llm.packing import split_into_pieces, pack_pieces
from meterflow.llm.quality import evaluate_documents
from meterflow.llm.sharding import assign_shards, write_shards
from meterflow.llm.token_counts import count_tokens
from meterflow.llm.token_store import write_token_store
from meterflow.llm.tokenizing import vocabulary_path
from meterflow.llm.top_k import quantize, top_k
from meterflow.sources.datasets import load
from meterflow.sources.folders import ScratchFolder

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token IDs to binary shards and read them back through the index."""
    store = write_token_store(
        load(spark, data_dir, "documents"),
        ScratchFolder(spark, "token-store").path,
        vocabulary_path("byte_bpe_50k.json"),
        end_id=2,
    )
    return store.read(spark).select(
        "doc_id", "start", "n_tokens", _ids_crc32(), "shard"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and return each piece's position."""
    documents = load(spark, data_dir, "documents")
    pieces = split_into_pieces(
        documents, vocabulary_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", _ids_crc32())
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard threshold 0.8, five-word shingles)."""
    return find_near_duplicate_groups(load(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards and read them back with their slot and shard."""
    assigned = assign_shards(load(spark, data_dir, "documents"), range(64))
    return write_shards(assigned, ScratchFolder(spark, "shards") / "documents")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token IDs and of the decoded bytes."""
    round_tripped = round_trip(
        load(spark, data_dir, "documents"), vocabulary_path("byte_bpe_50k.tiktoken")
    )
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = load(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    return evaluate_documents(load(spark, data_dir, "documents"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in the highest-scoring segmentation of each document."""
    return count_tokens(
        load(spark, data_dir, "documents"), vocabulary_path("piece_bpe_32k.model")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(load(spark, data_dir, "pages"))


def _ids_crc32() -> Column:
    return F.crc32("ids").alias("ids_crc32")
