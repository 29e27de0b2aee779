"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_DOUBLING = 512
_SMALLEST_STEP = 1e-6


def magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket index, non-decreasing in `value`. A bucket spans about 0.14%."""
    value = value.cast("double")
    bucket = F.floor(F.log2(F.abs(value) / _SMALLEST_STEP + 1) * _BUCKETS_PER_DOUBLING)
    return F.when(value < 0, -bucket).otherwise(bucket)


def middle_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's `size` and middle values, `lower` and `upper` (equal for odd sizes).

    Spark's built-in exact median collects all of a group's distinct values in one task. This uses
    a histogram to find the narrow buckets that contain the middle ranks, then sorts only their
    distinct values. `value_col` must be non-null; nulls in `group_cols` are ordinary group keys.
    """
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .count()
        .select(
            F.struct(*group_cols).alias("_group"),
            # A nullable join key would push a filter below the shuffle and prevent exchange reuse.
            F.coalesce(magnitude_bucket(F.col(value_col)), F.lit(0)).alias("_bucket"),
            F.col(value_col).alias("_value"),
            "count",
        )
    )
    group_window = Window.partitionBy("_group")
    size = F.col("size")
    rank_offset = F.col("_skipped")
    lower_rank = F.floor((size + 1) / 2)
    upper_rank = F.floor(size / 2) + 1
    median_buckets = (
        value_counts.groupBy("_group", "_bucket")
        .agg(F.sum("count").alias("_held"))
        .withColumn(
            "_skipped",
            F.sum("_held").over(group_window.orderBy("_bucket")) - F.col("_held"),
        )
        .withColumn("size", F.sum("_held").over(group_window))
        .filter(
            (rank_offset < upper_rank) & (rank_offset + F.col("_held") >= lower_rank)
        )
    )
    bucket_window = Window.partitionBy("_group", "_bucket").orderBy("_value")
    return (
        value_counts.join(median_buckets, ["_group", "_bucket"])
        .withColumn("_rank", rank_offset + F.sum("count").over(bucket_window))
        .groupBy("_group", "size")
        .agg(
            F.min(F.when(F.col("_rank") >= lower_rank, F.col("_value"))).alias("lower"),
            F.min(F.when(F.col("_rank") >= upper_rank, F.col("_value"))).alias("upper"),
        )
        .select("_group.*", "size", "lower", "upper")
    )


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's `size` and exact `median`, averaging the middle values for even sizes."""
    median = (F.col("lower") + F.col("upper")).cast("double") / 2
    return middle_values(df, group_cols, value_col).select(
        *group_cols, "size", median.alias("median")
    )
