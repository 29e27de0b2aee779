"""General-purpose DataFrame and Column helpers."""

import operator
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.functions.text import as_column, named


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*names: str) -> Column:
    """Test that all the columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return all_of(F.col(name).isNotNull() for name in names)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns as doubles, returning null unless the denominator is positive."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def fraction_of_rows(condition: Column) -> Column:
    """Return an aggregate for the fraction of a group's rows that satisfy the condition."""
    return F.count_if(condition) / F.count("*")


def evaluate_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but stop later filters from re-evaluating costly expressions.

    Catalyst pushes a filter below a projection by inlining the projected expression into every
    predicate. It cannot push a filter below the generator that produces its column, so the values
    are emitted through a single-row generator.
    """
    aliases = {name: f"_once_{name}" for name in columns}
    values = F.struct(*(value.alias(aliases[name]) for name, value in columns.items()))
    generated = rows.select("*", F.inline(F.array(values)))
    renamed = generated.withColumns(
        {name: named(alias) for name, alias in aliases.items()}
    )
    return renamed.drop(*aliases.values())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without reading any data."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def task_count(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition across all cores, for work that is expensive relative to its input size."""
    return rows.repartition(task_count(rows), *partition_cols)


def single_row_df(spark: SparkSession) -> DataFrame:
    """Create a one-row DataFrame for selecting literals, without starting a Python worker."""
    return spark.range(1, numPartitions=1)


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return single_row_df(spark).select(null_cols).limit(0)
