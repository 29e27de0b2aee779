"""Repartitioning by row count, so that task size stays bounded as the input grows.

Spark sizes tasks by compressed bytes. Readings compress about 50x, so such a task gets far more
rows than it can sort in memory. These helpers size tasks by row count instead. Each group, such as
one meter-day, stays in one partition: its rows are similar, so they compress much better in the
shuffle than they would if scattered.
"""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import unless_set

ROWS_PER_TASK = 500_000

# Columns added by `deal_parts`.
PARTITION_COLUMNS = ("_position", "_task_no")

_SMALL_PARTS_PER_TASK = 10
_SAMPLES_PER_TASK = 100
_TASKS_PER_SPLIT = 2


def task_count_for_rows(spark: SparkSession, row_count: float) -> int:
    """Return the task count for `ROWS_PER_TASK` rows each, rounded up to a core-count multiple."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, ceil(row_count / (num_cores * ROWS_PER_TASK)))


def fits_in_task(row_count: float) -> bool:
    """Return whether `row_count` is within the per-task row limit."""
    return row_count <= ROWS_PER_TASK


def sized_input_splits(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that sizes input splits for files totalling `row_count` rows.

    A map task that writes more than 200 shuffle partitions sorts its whole input first. A
    default-sized split takes gigabytes in that sort and spills to disk before it is shuffled.
    """
    num_splits = task_count_for_rows(spark, row_count / _TASKS_PER_SPLIT)
    return unless_set(spark, "spark.sql.files.minPartitionNum", num_splits)


def deal_parts(
    df: DataFrame, part_key: Column, row_counts: Mapping[str, int], group_hash: Column
) -> DataFrame:
    """Range-partition rows evenly across tasks, using cumulative `row_counts` per `part_key`.

    Small parts stay in one task; large ones are split by `group_hash`. DataFrames partitioned with
    the same `row_counts` need no further shuffle to be grouped or joined on keys that include
    `PARTITION_COLUMNS`.
    """
    spark = df.sparkSession
    total_rows = sum(row_counts.values())
    num_tasks = task_count_for_rows(spark, total_rows)
    offsets = list(accumulate(row_counts.values(), initial=0))[:-1]
    layout = pa.table(
        [list(row_counts), offsets, list(row_counts.values())],
        schema=pa.schema(
            {"_part": pa.string(), "_start": pa.int64(), "_size": pa.int64()}
        ),
    )
    start, size = F.col("_start"), F.col("_size")
    position = start + F.pmod(group_hash, size)
    range_key = F.when(
        size > ROWS_PER_TASK // _SMALL_PARTS_PER_TASK, position
    ).otherwise(start)
    partition_id = F.floor(range_key * num_tasks / max(total_rows, 1)).cast("int")
    return (
        df.withColumn("_part", part_key)
        .join(F.broadcast(spark.createDataFrame(layout)), "_part", "left")
        .withColumns(
            dict(zip(PARTITION_COLUMNS, map(F.zeroifnull, (position, partition_id))))
        )
        .drop(*layout.column_names)
        .repartitionById(num_tasks, PARTITION_COLUMNS[-1])
    )


def repartition_by_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Repartition by `group_cols` so that aggregates and windows within a group need no shuffle.

    The partition count is estimated from a sample and does not affect results. If any group is too
    large for one task, groups are also split by input partition, so that partial aggregation can
    reduce them before they are combined.
    """
    fraction = min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK)
    group_counts = (
        df.select(*group_cols).sample(fraction, seed=0).groupBy(*group_cols).count()
    )
    sample_stats = group_counts.agg(F.sum("count"), F.max("count")).first()
    total_rows, max_group_rows = ((count or 0) / fraction for count in sample_stats)
    salt_cols = [] if fits_in_task(max_group_rows) else [F.spark_partition_id()]
    return df.repartition(
        task_count_for_rows(df.sparkSession, total_rows), *group_cols, *salt_cols
    )
