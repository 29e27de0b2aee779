"""Test physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F

from meterflow.catalog import all_queries
from meterflow.models.outages import estimate_long_gaps
from meterflow.operators.dedup import keep_max_per_key
from meterflow.operators.merge import merge_upsert
from meterflow.operators.series import add_rank, add_row_index, runs, with_previous
from meterflow.operators.skew import join_dimension
from tests.support import ts, get_final_plan, make_df, settings, stored

QUERIES = all_queries()
NUM_ROWS = 240_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Simulate large inputs by disabling automatic broadcast joins and partition coalescing."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, conf):
        yield


@pytest.fixture
def skewed(spark):
    """Return one row per minute, with a third of the rows sharing a single hot key."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 MINUTE * id AS time",
        "id AS value",
    )


def get_max_task_fraction(df) -> float:
    """Return the largest fraction of output rows produced by a single task."""
    with_task_ids = df.select(
        F.hash("*"), F.spark_partition_id().alias("task")
    ).toArrow()
    return with_task_ids["task"].to_pandas().value_counts(normalize=True).max()


def get_final_query_plan(spark, data_root, name) -> str:
    return get_final_plan(QUERIES[name](spark, str(data_root / "sf0.001")))


def get_initial_query_plan(spark, data_dir, name) -> str:
    """Return the initial physical plan without executing the query."""
    return (
        QUERIES[name](spark, str(data_dir))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_load_shuffles_reports_and_table_once_each(spark, data_root):
    assert get_final_query_plan(spark, data_root, "loaded_table").count("Exchange") == 2


def test_cleaning_and_casting_do_not_shuffle(spark, data_root):
    assert "Exchange" not in get_final_query_plan(spark, data_root, "typed_readings")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("loaded_table", 2),
        ("typed_readings", 0),
        ("merge_change_feed", 2),
        ("reading_revision_history", 2),
    ],
)
def test_shuffle_count_is_independent_of_scale(spark, data_root, scale, name, shuffles):
    assert (
        get_initial_query_plan(spark, data_root / scale, name).count("Exchange")
        == shuffles
    )


def test_window_time_range_is_pushed_down(spark, data_root):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_initial_query_plan(spark, data_root / "sf0.001", "assign_windows")
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(flow_time.*LessThan\(flow_time", plan
    )


@pytest.mark.parametrize("name", ["normalize_csv_quotes"])
def test_csv_text_parsed_for_side_output_is_not_reparsed(spark, data_root, name):
    assert "csv_text" not in get_initial_query_plan(spark, data_root / "sf0.001", name)


def test_upsert_spreads_every_hot_key_across_partitions(spark):
    target = spark.range(3000 * 20).selectExpr("id % 3000 AS key", "id AS value")
    source = spark.range(3001).selectExpr("id AS key", "-1L AS value")
    merged = merge_upsert(target, source, ["key"], hot_rows=10)
    result = merged.select(
        "key", "value", F.spark_partition_id().alias("task")
    ).toPandas()
    assert (len(result), set(result.value)) == (60_001, {-1})
    assert result[result.key < 3000].groupby("key").task.nunique().min() > 1


def test_ranking_tied_scores_is_distributed_across_tasks(spark):
    tied = spark.range(NUM_ROWS).selectExpr("0.0 AS score", "id")
    ranked = add_rank(tied, [F.desc("score"), "id"], "rank")
    assert get_max_task_fraction(ranked) < 0.15
    assert ranked.where("rank = id + 1").count() == NUM_ROWS


def test_fifty_year_gap_estimation_is_distributed_across_tasks(spark):
    readings = stored(spark, {"flow_time": "1974-01-01"}, {"flow_time": "2024-01-01"})
    estimates = estimate_long_gaps(
        readings, make_df(spark, "meter_id string, dials int", [])
    )
    assert get_max_task_fraction(estimates) < 0.15
    assert estimates.count() == (ts("2024-01-01") - ts("1974-01-01")).days * 96 - 1


def test_export_pushes_down_filters_and_prunes_columns(spark, data_root):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_query_plan(spark, data_root, "select_export_columns")
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(flow_time.*LessThan\(flow_time", plan
    )
    assert "endpoint_sn" not in plan


def test_top_consumers_applies_group_limit_before_shuffle(spark, data_root):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_query_plan(spark, data_root, "top_consumers"),
    )


@pytest.mark.parametrize(
    "name",
    [
        "reading_gaps",
        "fill_short_gaps",
        "encoder_flow_reconciliation",
        "device_change_history",
        "endpoint_health_snapshot",
        "hourly_load_profile",
        "stopped_meters",
        "top_consumers",
    ],
)
def test_branching_plans_scan_readings_once(spark, data_root, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_query_plan(spark, data_root, name)
    assert plan.count("stored_readings.parquet") == 1
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Broadcast", plan)


def test_hot_key_is_distributed_across_tasks(spark, skewed):
    dimension = keep_max_per_key(skewed, ["key"], ["time", "value"])
    for result in (
        join_dimension(
            skewed, dimension.toDF("key", "last_time", "last_value"), ["key"]
        ),
        merge_upsert(skewed, dimension, ["key"]),
        with_previous(skewed, ["key"], "time"),
        runs(skewed, ["key"], "time", ["value"]),
        add_row_index(skewed, ["key"], ["time"]),
    ):
        assert get_max_task_fraction(result) < 0.15


def test_aqe_splits_skewed_join_between_two_aggregations(spark, skewed):
    dimension = skewed.groupBy("key").agg(F.min("value").alias("least"))
    joined = join_dimension(skewed, dimension, ["key"], salts=1)
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" in get_final_plan(
            joined.groupBy("key").agg(F.sum(F.expr("value - least")))
        )
