"""Order-dependent operators that scale to time series of any length.

A window over a whole series would send all of a high-volume meter's rows to one task. These
operators sort each day of a series separately, then link the days through one or two boundary rows
each. No task needs more than one day of a series' rows, or two rows for each of its days.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterflow.functions.clock import interval, slot_index
from meterflow.operators.frames import task_count
from meterflow.sources.folders import materialize

# Maps column names to aggregate functions. Each function must give the same result when reapplied
# to its own partial aggregates, as sum, min and max do.
type Measures = Mapping[str, Callable[[str], Column]]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str] = (),
    day: str | None = None,
) -> DataFrame:
    """Add a `previous` struct with the preceding row's `time_col` and `value_cols`.

    The struct is null for the first row of a series. Timestamps must be non-null and unique within
    a series. If the input is already partitioned by series and date, pass the date column as `day`
    to avoid reshuffling it.
    """
    values = F.struct(time_col, *value_cols)
    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    lagged = df.withColumn(
        "_day", F.col(day) if day else F.to_date(time_col)
    ).withColumns(
        {
            "_before": F.lag(values).over(day_window),
            "_closes_day": F.lead(time_col).over(day_window).isNull(),
        }
    )
    is_first_of_day = F.col("_before").isNull()
    first_rows = (
        lagged.filter(is_first_of_day | F.col("_closes_day"))
        .withColumn(
            "previous", F.lag(values).over(Window.partitionBy(*keys).orderBy(time_col))
        )
        .filter(is_first_of_day)
    )
    remaining_rows = lagged.filter(~is_first_of_day).withColumn(
        "previous", F.col("_before")
    )
    return remaining_rows.unionByName(first_rows).select(*df.columns, "previous")


def runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label_cols: Sequence[str],
    measures: Measures | None = None,
    max_gap: int | None = None,
) -> DataFrame:
    """Collapse consecutive rows of a series with equal labels into runs (gaps and islands).

    A gap of more than `max_gap` seconds also ends a run. Each output row has the keys, labels and
    measures, plus a 1-based `run_no`, `first_time`, `last_time`, `row_count` and `next_time` (the
    start of the next run). Timestamps must be non-null and unique within a series.
    """
    measures = {"row_count": F.sum, **(measures or {})}
    measure_aggs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    points = df.withColumns(
        {
            "_day": F.to_date(time_col),
            "first_time": F.col(time_col),
            "last_time": F.col(time_col),
            "row_count": F.lit(1),
        }
    )
    time_aggs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]

    day_window = Window.partitionBy(*keys, "_day").orderBy("first_time")
    daily_segments = (
        points.withColumn("_step", _run_start_flag(label_cols, max_gap, day_window))
        .withColumn("_piece", F.sum("_step").over(_cumulative_window(day_window)))
        .groupBy(*keys, "_day", "_piece", *label_cols)
        .agg(*time_aggs, *measure_aggs)
        .withColumn("next_time", F.lead("first_time").over(day_window))
    )

    # Only a day's first and last segments can be part of a multi-day run, so only they go to the
    # series-wide partition. Interior runs stay partitioned by day and are counted in the last
    # segment's increment.
    segment_no = F.col("_piece")
    inner_day = F.when((segment_no > 1) & F.col("next_time").isNotNull(), F.col("_day"))
    series_window = Window.partitionBy(*keys, "_inner_day").orderBy("first_time")
    increment = F.when(
        segment_no == 1, _run_start_flag(label_cols, max_gap, series_window)
    ).otherwise(segment_no - 1)
    next_time = F.coalesce("next_time", F.lead("first_time").over(series_window))
    merged_runs = (
        daily_segments.withColumn("_inner_day", inner_day)
        .withColumns({"_step": increment, "next_time": next_time})
        .withColumn("_run", F.sum("_step").over(_cumulative_window(series_window)))
        .groupBy(*keys, "_inner_day", "_run", *label_cols)
        .agg(
            *time_aggs,
            *measure_aggs,
            F.max_by("next_time", "first_time").alias("next_time"),
            F.min_by(segment_no, "first_time").alias("_piece"),
        )
    )

    # Number interior runs by counting back from the last run that starts on the same day.
    start_date_window = Window.partitionBy(*keys, F.to_date("first_time"))
    run_offset = F.max_by(F.col("_run") - segment_no, segment_no).over(
        start_date_window
    )
    return merged_runs.select(
        *keys,
        (run_offset + segment_no).alias("run_no"),
        *label_cols,
        "first_time",
        "last_time",
        "next_time",
        *measures,
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    measures: Measures | None = None,
) -> DataFrame:
    """Merge the time spans of a series that overlap or are at most `max_gap` seconds apart.

    Spans that start in the same `max_gap`-second bucket always merge. They are pre-aggregated
    before the shuffle, so the series window sorts at most one row per bucket.
    """
    measures = {start_col: F.min, end_col: F.max, **(measures or {})}
    measure_aggs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    series_window = Window.partitionBy(*keys).orderBy(start_col)
    merge_cutoff = F.max(end_col).over(_before(series_window)) + interval(max_gap)
    return (
        spans.groupBy(*keys, slot_index(start_col, max_gap).alias("_slot"))
        .agg(*measure_aggs)
        .withColumn("_step", F.when(F.col(start_col) <= merge_cutoff, 0).otherwise(1))
        .withColumn("_span", F.sum("_step").over(_cumulative_window(series_window)))
        .groupBy(*keys, "_span")
        .agg(*measure_aggs)
        .drop("_span")
    )


def add_row_index(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "row_index",
    block: Column | None = None,
) -> DataFrame:
    """Prepend a column with the 1-based row number within each partition.

    Rows are numbered within blocks, then offset by the row count of the preceding blocks. `block`
    must be non-decreasing along `order_by`; it defaults to the date of the first `order_by` column.
    """
    block = F.to_date(order_by[0]) if block is None else block
    # Wrapping the join key in a struct makes the join null-safe.
    keyed_df = df.withColumn(
        "_block", F.struct(*partition_by, block.alias("_position"))
    )
    partition_window = Window.partitionBy(
        *(F.col("_block")[name] for name in partition_by)
    )
    offset = F.sum("count").over(_before(partition_window.orderBy("_block._position")))
    block_offsets = (
        keyed_df.groupBy("_block").count().select("_block", offset.alias("_earlier"))
    )
    block_window = Window.partitionBy("_block").orderBy(*order_by)
    index = F.row_number().over(block_window) + F.coalesce("_earlier", F.lit(0))
    return keyed_df.join(block_offsets, "_block").select(
        index.alias(output_col), *df.columns
    )


def add_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend a column with the global 1-based row number. `order_by` must be unique per row.

    Rows are range-partitioned on the full sort key, so ties in its first column are also spread
    across tasks. Computing the range boundaries means the input is read twice.
    """
    partitioned = df.repartitionByRange(task_count(df), *order_by)
    materialized = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    return add_row_index(
        materialized, [], order_by, output_col, block=F.col("_range")
    ).drop("_range")


def calendar_day_window(
    keys: Sequence[str], day: str, start_offset: int, end_offset: int
) -> WindowSpec:
    """Return a range window over daily rows, bounded by day offsets from the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(day))
        .rangeBetween(start_offset, end_offset)
    )


def _run_start_flag(
    label_cols: Sequence[str], max_gap: int | None, window: WindowSpec
) -> Column:
    label = F.struct(*label_cols)
    continues_run = label == F.lag(label).over(window)
    if max_gap is not None:
        continues_run &= F.col("first_time") - F.lag("last_time").over(
            window
        ) <= interval(max_gap)
    return F.when(continues_run, 0).otherwise(1)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
