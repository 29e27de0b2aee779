"""Skew-resistant joins and hot key detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text import named
from meterflow.operators.frames import estimated_bytes

HOT_KEY_ROWS = 50_000
LOOKUP_SALTS = 8

_MAX_LISTED_KEYS = 2_000
_SAMPLES_PER_HOT_KEY = 100


def fits_in_broadcast(df: DataFrame) -> bool:
    """Whether the planner sizes the rows within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    salts: int = LOOKUP_SALTS,
    deal_by: str = "*",
) -> DataFrame:
    """Join facts to a dimension that has few rows per key, using a left, inner or semi join.

    The dimension is broadcast if it is small enough. Otherwise the join is salted: each key's facts
    are spread over `salts` buckets by a hash of `deal_by`, and the dimension is replicated for each
    salt. Use `salts=1` when the dimension is as large as the facts.

    Even a single salt helps: it gives the join its own shuffles, not shared with any upstream or
    downstream aggregation. Only then can adaptive query execution split a skewed partition.
    """
    if fits_in_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(on), how)
    hash_cols = hashable_columns(facts) if deal_by == "*" else [deal_by]
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(*hash_cols), F.lit(salts)))
    salted_dim = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return salted_facts.join(salted_dim, [*on, "_salt"], how).drop("_salt")


def hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the keys estimated to have at least `min_rows` rows, with their sampled `count`.

    An estimate is enough, as callers only use it to choose between two exact strategies for a key.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return counts.filter(F.col("count") >= min_rows * fraction)


def hot_key_predicate(
    df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_ROWS
) -> Column | None:
    """Return a predicate that matches at least the `hot_keys`, or None if there are none.

    If there are too many hot keys for an IN list, the predicate matches every key.
    """
    key_hash = F.xxhash64(*keys)
    hot_hashes = (
        hot_keys(df, keys, min_rows).select(key_hash).take(_MAX_LISTED_KEYS + 1)
    )
    if len(hot_hashes) > _MAX_LISTED_KEYS:
        return F.lit(True)
    return key_hash.isin([value for (value,) in hot_hashes]) if hot_hashes else None


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns except those containing a map type, which Spark cannot hash."""
    return [named(name) for name, dtype in df.dtypes if "map<" not in dtype]
