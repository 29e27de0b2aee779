"""Upserts with SQL MERGE semantics.

The source must have one row per key and every target column. Keys containing a null never match.
If the target has duplicate keys, every matching row is updated. Rows are never deleted.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.frames import all_not_null, task_count
from meterflow.operators.skew import HOT_KEY_ROWS, hot_keys, join_dimension
from meterflow.schema import KEY
from meterflow.sources.folders import materialize


def merge_update_matched(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str] = KEY,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return the matched target rows, updated with the source values (including nulls)."""
    return join_by_key(target.select(*key), source, key, "inner", hot_rows).select(
        *target.columns
    )


def merge_insert_unmatched(
    target: DataFrame, source: DataFrame, key: Sequence[str] = KEY
) -> DataFrame:
    """Return the source rows to insert: those whose key is not in the target."""
    target_keys = target.select(*key).distinct()
    return source.join(target_keys, list(key), "left_anti").select(*target.columns)


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str] = KEY,
    version: str | None = None,
    hot_rows: int | None = HOT_KEY_ROWS,
) -> DataFrame:
    """Return the full target after the upsert: unchanged, updated and inserted rows.

    With a `version` column, a target row is replaced only if the source row is greater, compared
    by version and then by the other columns. This makes merges order-independent and idempotent.
    """
    value_cols = [
        name for name in target.columns if name not in key and name != version
    ]
    if version:
        value_cols.insert(0, version)
    existing = target.select(*key, F.struct(*value_cols).alias("_old"))
    incoming = source.select(*key, F.struct(*value_cols).alias("_new"))
    joined = join_by_key(existing, incoming, key, "full_outer", hot_rows)
    merged = F.greatest("_new", "_old") if version else F.coalesce("_new", "_old")
    return (
        joined.select(*key, merged.alias("_row"))
        .select(*key, "_row.*")
        .select(*target.columns)
    )


def join_by_key(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    how: Literal["inner", "right", "full_outer"],
    hot_rows: int | None = HOT_KEY_ROWS,
) -> DataFrame:
    """Join target and source with hot-key salting, shuffling each side once.

    Spark cannot split skewed partitions in these outer joins, so keys with at least `hot_rows`
    target rows are salted and their single source row is replicated for each salt value. Pass
    `hot_rows=None` to skip hot-key detection when the target is known to have none.
    """
    if hot_rows is None:
        return target.join(source, list(key), how)
    skewed_keys = hot_keys(target, key, hot_rows).select(
        *key, F.lit(True).alias("_hot")
    )
    if skewed_keys.isEmpty():
        return target.join(source, list(key), how)
    skewed_keys = materialize(skewed_keys, "hot-keys")
    num_salts = task_count(target)
    # Rows with a null in the join key never match, so they are safe to salt too.
    needs_salt = F.col("_hot") | ~all_not_null(*key)
    salt = F.when(
        needs_salt, F.pmod(F.hash("*") + F.spark_partition_id().cast("long"), num_salts)
    )
    salted = join_dimension(target, skewed_keys, key).withColumn(
        "_task", salt.otherwise(0)
    )
    salts = F.sequence(
        F.lit(0), F.when(F.col("_hot"), num_salts - 1).otherwise(0).cast("long")
    )
    replicated = join_dimension(source, skewed_keys, key).withColumn(
        "_task", F.explode(salts)
    )
    joined = (
        salted.drop("_hot")
        .withColumn("_held", F.lit(True))
        .join(replicated, [*key, "_task"], how)
    )
    return joined.filter("_held OR _hot IS NULL").drop("_task", "_held", "_hot")
