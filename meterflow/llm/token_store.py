"""Store token ids in binary shards, indexed by a minimal perfect hash of the document id.

A store is a directory containing:

- `shards/<n>.ids`: raw little-endian token ids, 16-bit if all ids fit and 32-bit otherwise.
  Documents are sorted by ascending `doc_id` within and across shards.
- `index/<n>.mph`: the index for one hash bucket. It holds the document count (64 bits), the perfect
  hash pilots, and one slot per document: fingerprint, shard, offset and token count.
- `contents/`: a Parquet manifest of the stored documents.
- `store.json`: the token id dtype, bucket count and start offset of each shard. It is written last
  as a commit marker, so a store without it is incomplete.

A fingerprint is the XXH64 hash of a `doc_id`. The hash is bijective on 64-bit integers, so lookups
have no false positives. Each task writes to its own temporary file and then renames it. Retries
write identical bytes, so writes are idempotent and tolerate executor loss.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import perfect_hash
from meterflow.llm.batches import (
    WorkerLocal,
    select_id_and_text,
    lengths_to_offsets,
    pack,
    slices,
)
from meterflow.llm.tokenizing import DocumentEncoder, get_shared_encoder
from meterflow.operators.frames import spread, task_count
from meterflow.sources.folders import (
    list_entries,
    qualify_path,
    read_marker,
    write_marker,
)
from meterflow.sources.named_files import exists, open_input_file, writing

DOCUMENTS_PER_SHARD = 100_000

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<u4")]
)
_HEADER_BYTES = 8
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_LOCATION_COLUMNS = ["doc_id", "shard", "offset", "n_tokens"]
_IDS_PER_READ = 2**20
# Matches the seed used by Spark's xxhash64 function.
_SEED = 42


@dataclass(frozen=True)
class TokenStore:
    """Reader for a committed store. `starts` holds the global token offset of each shard."""

    path: str
    id_type: str
    buckets: int
    starts: list[int]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the store written to `path` by `write_token_store`."""
        return cls(
            qualify_path(spark, path),
            **json.loads(read_marker(spark, f"{path}/store.json")),
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Uses four small reads at any store size."""
        digest = xxhash.xxh64_intdigest(
            doc_id.to_bytes(8, "little", signed=True), _SEED
        )
        fingerprint = np.array([digest], np.uint64).view(np.int64)
        index_path = _index_file(self.path, int(fingerprint[0]) % self.buckets)
        if not exists(index_path):
            return None
        with open_input_file(index_path) as file:
            n_keys = int(_read_array(file, "<i8", 0, 1)[0])
            group = perfect_hash.hash_to_groups(fingerprint, n_keys)[0]
            pilot = _read_array(file, perfect_hash.PILOT, group, 1, after=_HEADER_BYTES)
            slot_index = perfect_hash.hash_to_slots(fingerprint, pilot, n_keys)[0]
            slot = _read_array(
                file, _SLOT_DTYPE, slot_index, 1, after=_slots_offset(n_keys)
            )[0]
        if slot["fingerprint"] != fingerprint[0]:
            return None
        with open_input_file(_shard_file(self.path, slot["shard"])) as file:
            return _read_array(file, self.id_type, slot["offset"], slot["n_tokens"])

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Read the document for each distinct `doc_id` in `keys_df`, skipping unknown ids.

        Returns `doc_id`, `start` (the document's global token offset), `n_tokens`, `shard`, and
        `ids` as little-endian unsigned 32-bit integers.
        """
        doc_ids_df = keys_df.select(F.col("doc_id").cast("long")).dropna().distinct()
        path = self.path
        id_type = self.id_type
        starts = self.starts
        by_bucket = doc_ids_df.withColumns(_hash_columns(self.buckets)).groupBy(
            "bucket"
        )
        locations_df = by_bucket.applyInArrow(
            lambda bucket: _locate_documents(bucket, path), _LOCATION_SCHEMA
        )
        ranges_df = locations_df.withColumn(
            "stretch", F.floor(F.col("offset") / _IDS_PER_READ)
        )
        by_range = spread(ranges_df, "shard", "stretch").groupBy("shard", "stretch")
        schema = "doc_id long, start long, n_tokens long, shard int, ids binary"
        return by_range.applyInArrow(
            lambda locations: _read_shard_range(locations, path, id_type, starts),
            schema,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored documents through the index, with the same schema as `fetch`."""
        return self.fetch(
            spark.read.schema(_LOCATION_SCHEMA).parquet(f"{self.path}/contents")
        )


def write_token_store(
    documents_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> TokenStore:
    """Tokenize each `text`, append `end_id`, and write the ids to a new store keyed by `doc_id`.

    Null or empty text is stored as just `end_id`, and long text is never truncated. Rows with a
    null `doc_id` are dropped. Rows are deduplicated by `doc_id`, keeping the text that sorts first.
    Empty input produces an empty store. Other columns are ignored.

    `path` must be on a file system accessible to pyarrow and every executor. Texts are shuffled
    once to range-partition them by `doc_id`; the index is built from one narrow row per document.
    """
    spark = documents_df.sparkSession
    if list_entries(spark, path):
        raise FileExistsError(f"{path} is not empty")
    path = qualify_path(spark, path)
    encoder = get_shared_encoder(spark, tokenizer_path, end_id)
    id_type = "<u2" if encoder.get().greatest_id < 2**16 else "<u4"
    valid_df = select_id_and_text(documents_df).filter(F.col("doc_id").isNotNull())
    n_shards = max(
        math.ceil(valid_df.count() / documents_per_shard), task_count(valid_df)
    )

    sorted_df = valid_df.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    _write_shards(sorted_df, path, encoder, id_type).write.parquet(f"{path}/contents")
    locations_df = spark.read.schema(_LOCATION_SCHEMA).parquet(f"{path}/contents")
    _write_index(locations_df, path, buckets=n_shards)

    sizes = dict(locations_df.groupBy("shard").agg(F.sum("n_tokens")).collect())
    starts = lengths_to_offsets(
        [sizes.get(shard, 0) for shard in range(max(sizes, default=0))]
    )
    metadata = {"id_type": id_type, "buckets": n_shards, "starts": starts.tolist()}
    write_marker(spark, f"{path}/store.json", json.dumps(metadata))
    return TokenStore.open(spark, path)


def _write_shards(
    sorted_df: DataFrame, path: str, encoder: WorkerLocal[DocumentEncoder], id_type: str
) -> DataFrame:
    """Stream each partition to one shard file and return the document locations."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written, last_key = 0, None
        with writing(_shard_file(path, shard)) as file:
            for batch in slices(batches):
                keys = batch["doc_id"].to_numpy()
                is_new_key = np.concatenate(
                    [[keys[0] != last_key], keys[1:] != keys[:-1]]
                )
                ids, offsets = encoder.get().encode(batch["text"].filter(is_new_key))
                file.write(ids.astype(id_type).tobytes())
                shard_ids = np.full(is_new_key.sum(), shard, np.int32)
                location_cols = [
                    shard_ids,
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                ]
                yield pa.record_batch(
                    [keys[is_new_key], *location_cols], _LOCATION_COLUMNS
                )
                tokens_written, last_key = tokens_written + len(ids), keys[-1]

    return sorted_df.mapInArrow(write_partition, _LOCATION_SCHEMA)


def _write_index(locations_df: DataFrame, path: str, buckets: int) -> None:
    def write_bucket(bucket: pa.Table) -> pa.Table:
        keys = bucket["fingerprint"].to_numpy()
        pilots = perfect_hash.find_pilots(keys)
        key_pilots = pilots[perfect_hash.hash_to_groups(keys, len(keys))]
        slot_indices = perfect_hash.hash_to_slots(keys, key_pilots, len(keys))
        slots = np.empty(len(keys), _SLOT_DTYPE)
        for field in _SLOT_DTYPE.names:
            slots[field][slot_indices] = bucket[field].to_numpy()
        with writing(_index_file(path, bucket["bucket"][0].as_py())) as file:
            file.write(len(keys).to_bytes(_HEADER_BYTES, "little"))
            file.write(pilots.tobytes() + slots.tobytes())
        return bucket.select(["bucket"])[:1]

    by_bucket = locations_df.withColumns(_hash_columns(buckets)).groupBy("bucket")
    by_bucket.applyInArrow(write_bucket, "bucket long").write.format("noop").mode(
        "append"
    ).save()


def _locate_documents(keys: pa.Table, path: str) -> pa.Table:
    """Look up document locations in one bucket, dropping keys with no matching fingerprint."""
    index_path = _index_file(path, keys["bucket"][0].as_py())
    fingerprints = keys["fingerprint"].to_numpy()
    slots = np.zeros(len(keys), _SLOT_DTYPE)
    is_stored = np.zeros(len(keys), bool)
    if exists(index_path):
        with open_input_file(index_path) as file:
            n_keys = int(_read_array(file, "<i8", 0, 1)[0])
            n_pilots = perfect_hash.pilot_count(n_keys)
            pilots = _read_array(
                file, perfect_hash.PILOT, 0, n_pilots, after=_HEADER_BYTES
            )
            slot_table = _read_array(
                file, _SLOT_DTYPE, 0, n_keys, after=_slots_offset(n_keys)
            )
        key_pilots = pilots[perfect_hash.hash_to_groups(fingerprints, n_keys)]
        slots = slot_table[perfect_hash.hash_to_slots(fingerprints, key_pilots, n_keys)]
        is_stored = slots["fingerprint"] == fingerprints
    location_cols = [
        slots["shard"].copy(),
        slots["offset"].copy(),
        slots["n_tokens"].astype(np.int64),
    ]
    return pa.table([keys["doc_id"], *location_cols], _LOCATION_COLUMNS).filter(
        is_stored
    )


def _read_shard_range(
    locations: pa.Table, path: str, id_type: str, starts: list[int]
) -> pa.Table:
    """Fetch documents with nearby offsets in one shard using a single range read."""
    shard = locations["shard"][0].as_py()
    offsets = locations["offset"].to_numpy()
    lengths = locations["n_tokens"].to_numpy()
    min_offset = offsets.min()
    with open_input_file(_shard_file(path, shard)) as file:
        ids = _read_array(
            file, id_type, min_offset, (offsets + lengths).max() - min_offset
        )
    doc_tokens = [
        ids[i : i + n] for i, n in zip(offsets - min_offset, lengths, strict=True)
    ]
    return pa.table(
        {
            "doc_id": locations["doc_id"],
            "start": offsets + starts[shard],
            "n_tokens": lengths,
            "shard": locations["shard"],
            "ids": pack(
                np.concatenate(doc_tokens, dtype="<u4"), lengths_to_offsets(lengths)
            ),
        }
    )


def _hash_columns(buckets: int) -> dict[str, Column]:
    fingerprint = F.xxhash64("doc_id")
    return {"fingerprint": fingerprint, "bucket": F.pmod(fingerprint, F.lit(buckets))}


def _shard_file(path: str, shard: int) -> str:
    return f"{path}/shards/{shard:08d}.ids"


def _index_file(path: str, bucket: int) -> str:
    return f"{path}/index/{bucket:08d}.mph"


def _slots_offset(n_keys: int) -> int:
    return (
        _HEADER_BYTES + perfect_hash.pilot_count(n_keys) * perfect_hash.PILOT.itemsize
    )


def _read_array(
    file: pa.NativeFile,
    dtype: np.dtype | str,
    start_index: int,
    count: int,
    after: int = 0,
) -> np.ndarray:
    """Read `count` elements from `start_index` of the array stored at byte offset `after`."""
    item_size = np.dtype(dtype).itemsize
    data = file.read_at(int(count) * item_size, after + int(start_index) * item_size)
    return np.frombuffer(data, dtype, int(count))
