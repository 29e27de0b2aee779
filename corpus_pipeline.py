"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first because it is the cheapest stage. Near-duplicate removal, secret
redaction, tokenization and packing follow. Each stage is written to Parquet and read back, so
losing an executor only reruns tasks from the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.jaccard_join import drop_near_duplicates
from meterflow.llm.packing import pack_documents
from meterflow.llm.quality import drop_low_quality
from meterflow.llm.queries import PACKING_END_ID, PACKING_TOKENIZER
from meterflow.llm.secret_scan import SecretLedger, redact_secrets
from meterflow.llm.tokenizing import vocabulary_path
from meterflow.sources.datasets import load
from meterflow.sources.folders import ScratchFolder


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document id in each group."""
    return drop_near_duplicates(docs)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in all documents, replacing each with a placeholder."""
    return redact_secrets(
        docs, SecretLedger(spark, ScratchFolder(spark, "secret-ledger").path)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids, checksum and position."""
    packed = pack_documents(docs, vocabulary_path(PACKING_TOKENIZER), PACKING_END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("jaccard_join", keep_one_of_each),
    ("secret_scan", blank_out_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table in `sf_dir`."""
    scratch = ScratchFolder(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
