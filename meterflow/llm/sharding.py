"""Assign rows to shards using Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled
round-robin, with each shard taking the next free slot in its permutation. Slot counts per shard
differ by at most one, and few slots are reassigned when a shard is added or removed. See Eisenbud
et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016).

The lookup table is independent of the data and bounded in size. It is applied with a broadcast
join, so assignment costs one hash and one lookup per row, with no shuffle or Python on executors.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.text import named
from meterflow.operators.frames import single_row_df

TABLE_SIZE = 65_537
MAX_SLOTS = 2**21


def build_slot_table(shards: Iterable[int], table_size: int = TABLE_SIZE) -> list[int]:
    """Return the shard for each slot. With 100 slots per shard, imbalance is at most 1%."""
    shard_ids = sorted(set(shards))
    if not 0 < len(shard_ids) <= table_size <= MAX_SLOTS:
        raise ValueError(
            f"A table needs a shard, a slot for each, and at most {MAX_SLOTS} slots"
        )
    if table_size < 2 or any(
        table_size % d == 0 for d in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(f"The table size must be prime, and {table_size} is not")
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _preferences(shard, table_size)) for shard in shard_ids]
    )
    for shard, preferences in islice(round_robin, table_size):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(table_size)]


def build_slot_lookup_df(
    spark: SparkSession, shards: Iterable[int], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Return the result of `build_slot_table` as a DataFrame of `slot` and `shard`."""
    # A single JSON string is much faster to send to the JVM than one literal per slot.
    shard_array = F.from_json(
        F.lit(str(build_slot_table(shards, table_size))), "array<int>"
    )
    return single_row_df(spark).select(F.posexplode(shard_array).alias("slot", "shard"))


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the `slot` that each row's key hashes to and the corresponding `shard`.

    Rows with equal keys, including null keys, go to the same shard. Duplicate rows are preserved.
    Existing `slot` and `shard` columns are overwritten; all other columns are unchanged.
    """
    lookup_df = build_slot_lookup_df(df.sparkSession, shards, table_size)
    hashed_df = df.withColumn("slot", _slot(key, table_size)).drop("shard")
    other_cols = [named(name) for name in df.drop("slot", "shard").columns]
    return hashed_df.join(F.broadcast(lookup_df), "slot").select(
        *other_cols, "slot", "shard"
    )


def plan_moves(
    df: DataFrame,
    shards_before: Iterable[int],
    shards_after: Iterable[int],
    key: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Return `key` (a struct), `from_shard` and `to_shard` for rows that resharding would move."""
    before_df = build_slot_lookup_df(df.sparkSession, shards_before, table_size).toDF(
        "slot", "from_shard"
    )
    after_df = build_slot_lookup_df(df.sparkSession, shards_after, table_size).toDF(
        "slot", "to_shard"
    )
    moved_df = before_df.join(after_df, "slot").filter(
        F.col("from_shard") != F.col("to_shard")
    )
    keys_df = df.select(
        F.struct(*key).alias("key"), _slot(key, table_size).alias("slot")
    )
    return keys_df.join(F.broadcast(moved_df), "slot").drop("slot")


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write `assign_shards` output to a new Parquet table partitioned by shard, and read it back.

    Rows are rebalanced so that large shards are split evenly across tasks and files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _slot(key: Sequence[str], table_size: int) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(table_size)).cast("int")


def _preferences(shard: int, table_size: int) -> Iterator[int]:
    """Return the shard's slot permutation. The size is prime, so any stride covers every slot."""
    digest = int.from_bytes(hashlib.sha256(str(shard).encode()).digest())
    quotient, start = divmod(digest, table_size)
    stride = quotient % (table_size - 1) + 1
    return ((start + step * stride) % table_size for step in range(table_size))
