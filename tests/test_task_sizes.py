"""Test that the rows sorted, read or written per task stay bounded as the input grows."""

import gzip
from collections import Counter
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterflow.analytics.devices import get_endpoint_states
from meterflow.analytics.profiles import usage_spikes
from meterflow.models.demand import forecast_last_day
from meterflow.operators import dealing
from meterflow.operators.cleaning import parse_valid_readings
from meterflow.operators.pull_windows import DAY, MONTH, filter_requested
from meterflow.operators.queries import clean_report
from meterflow.operators.series import with_previous
from meterflow.plans.backfill import run_backfill, process_backfill_requests
from meterflow.plans.compaction import compact
from meterflow.plans.ingest import ingest_report_files
from meterflow.plans.site import Site
from meterflow.schema import READING_COLUMNS
from meterflow.session import unless_set
from meterflow.sources import dated_table, report_csv
from meterflow.sources.folders import ScratchFolder
from meterflow.sources.inbox import read_deliveries
from meterflow.sources.readings_table import (
    create_table,
    read_table,
    readings_table,
    upsert_table,
)
from meterflow.sources.report_texts import records_by_header
from tests.support import (
    ts,
    list_data_files,
    delivered,
    get_final_plan,
    make_df,
    settings,
    stored,
    collect_values,
)

RUN_DATE = date(2024, 2, 1)
METERS, HOURS = 50, 72
NUM_ROWS = METERS * HOURS
ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def small_files(monkeypatch) -> None:
    monkeypatch.setattr(report_csv, "ROWS_PER_FILE", ROWS_PER_TASK)


@pytest.fixture
def reports(spark):
    """Three days of hourly readings for multiple meters, in a single partition."""
    meter_id = F.expr(f"string(id % {METERS})")
    flow_time = F.expr(
        f"string(TIMESTAMP_NTZ '2024-01-10' + INTERVAL 1 HOUR * (id DIV {METERS}))"
    )
    meter_columns = dict.fromkeys(
        ("meter_id", "location_name", "endpoint_sn"), meter_id
    )
    df = spark.range(NUM_ROWS).crossJoin(delivered(spark, {"flow": "2"}))
    return (
        df.withColumns({**meter_columns, "flow_time": flow_time}).drop("id").coalesce(1)
    )


@pytest.fixture
def site(tmp_path) -> Site:
    return Site.under(str(tmp_path))


def get_max_rows_per_write_task(files) -> int:
    rows_by_task = Counter()
    for file in map(str, files):
        rows_by_task[Path(file).name.partition(".")[0]] += pq.read_metadata(
            urlparse(file).path
        ).num_rows
    return max(rows_by_task.values())


def assert_written_evenly(
    spark, table_path: str, expected_flow_counts: dict[int, int]
) -> None:
    assert (
        get_max_rows_per_write_task(
            readings_table(spark, table_path).read().inputFiles()
        )
        <= 3 * ROWS_PER_TASK
    )
    assert (
        Counter(collect_values(read_table(spark, table_path), "flow"))
        == expected_flow_counts
    )


def get_max_rows_per_group(df, group_col) -> int:
    return max(
        Counter(collect_values(df.select(group_col.alias("share")), "share")).values()
    )


def test_upsert_merges_skewed_key(spark, site):
    next_day = {"flow_time": "2024-01-11 08:00"}
    existing_rows = [{"flow": 1}, {"flow": 1, "account_id": None}] * (ROWS_PER_TASK + 1)
    create_table(stored(spark, *existing_rows, {**next_day, "flow": 1}), site.table)
    new_rows = [
        {"flow": 2},
        {"flow": 3},
        {"flow": 4, "location_name": "Lab"},
        {**next_day, "flow": 5},
    ]
    upsert_table(stored(spark, *new_rows), site.table)
    flow_counts = Counter(collect_values(read_table(spark, site.table), "flow"))
    assert flow_counts == {1: ROWS_PER_TASK + 1, 3: ROWS_PER_TASK + 1, 4: 1, 5: 1}


def test_endpoint_state_selection_and_ordering_share_bounded_partitions(reports):
    states_df = get_endpoint_states(parse_valid_readings(reports))
    assert (
        get_max_rows_per_group(states_df, F.spark_partition_id()) <= 3 * ROWS_PER_TASK
    )
    plan = get_final_plan(
        with_previous(states_df, ["endpoint_sn"], "flow_time", day="day")
    )
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_skewed_group_stays_split_across_partitions(spark):
    df = spark.range(NUM_ROWS, numPartitions=NUM_ROWS // 50).selectExpr(
        "least(id, 5) AS key"
    )
    repartitioned_df = dealing.repartition_by_group(df, ["key"])
    assert (
        get_max_rows_per_group(repartitioned_df, F.spark_partition_id())
        <= 3 * ROWS_PER_TASK
    )
    assert collect_values(repartitioned_df.groupBy("key").count(), "count") == [
        1
    ] * 5 + [NUM_ROWS - 5]


def test_many_small_reports_are_opened_only_once(spark, tmp_path):
    num_files = 3 * spark.sparkContext.defaultParallelism
    for index in range(num_files):
        text = (
            ",".join(READING_COLUMNS)
            + f'\n"a\nb"{f",{index}" * (len(READING_COLUMNS) - 1)}'
        )
        (tmp_path / f"{index}.csv").write_text(
            text if index % 2 else text.replace("a\nb", "ab")
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        df = read_deliveries(spark, str(tmp_path))
    assert not [file for file in df.inputFiles() if file.endswith(".csv")]
    assert collect_values(df, "account_id") == ["ab"] * num_files
    assert collect_values(df, "flow") == sorted(map(str, range(num_files)))


def test_cleaned_report_is_read_from_bounded_files(
    spark, reports, tmp_path, small_files
):
    reports.write.parquet(str(tmp_path / "report_rows.parquet"))
    cleaned_df = clean_report(spark, str(tmp_path))
    assert get_max_rows_per_group(cleaned_df, F.input_file_name()) == ROWS_PER_TASK
    assert cleaned_df.count() == NUM_ROWS


def test_upsert_shuffles_existing_and_new_rows_once_each(
    spark, reports, site, monkeypatch
):
    plans = []
    original_replacing = dated_table._replacing

    def capture_plan(df, *partitions):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_replacing(df, *partitions)

    create_table(
        parse_valid_readings(reports.withColumn("flow", F.lit("1"))), site.table
    )
    monkeypatch.setattr(dated_table, "_replacing", capture_plan)
    upsert_table(parse_valid_readings(reports.filter("meter_id != '0'")), site.table)
    (plan,) = plans
    assert plan.count(" Exchange ") == 2
    assert_written_evenly(spark, site.table, {1: HOURS, 2: NUM_ROWS - HOURS})


def test_requested_backfills_use_small_tasks(spark, reports, site):
    requests_df = make_df(
        spark,
        """request_id long, account_id string, start_date date, amount int, time_unit string,
           in_parallel boolean""",
        [(1, "007", date(2024, 1, 8), 7, DAY, False)],
    )
    process_backfill_requests(reports, requests_df, site)
    assert_written_evenly(spark, site.table, {2: NUM_ROWS})


def test_monthly_reports_are_sorted_by_small_tasks(spark, reports, site):
    run_backfill(reports, site, date(2023, 12, 11), 2, MONTH)
    archive_df = report_csv.read_monthly_reports(spark, f"{site.reports}/monthly")
    assert get_max_rows_per_group(archive_df, F.input_file_name()) <= 3 * ROWS_PER_TASK
    assert collect_values(archive_df.groupBy("window_start").count(), "count") == [
        NUM_ROWS / 3,
        NUM_ROWS * 2 / 3,
    ]


def test_parallel_backfill_uses_small_tasks(spark, reports, site):
    run_backfill(reports, site, date(2023, 12, 11), 1, MONTH, in_parallel=True)
    assert_written_evenly(spark, site.table, {2: NUM_ROWS})


def test_compaction_uses_small_tasks(spark, reports, site):
    create_table(
        parse_valid_readings(reports.union(reports.withColumn("flow", F.lit("3")))),
        site.table,
    )
    compact(spark, site)
    assert_written_evenly(spark, site.table, {3: NUM_ROWS})


def test_ingesting_small_report_into_large_table_uses_small_tasks(spark, reports, site):
    create_table(parse_valid_readings(reports), site.table)
    record = delivered(spark, {"flow": "3"}).select(*READING_COLUMNS).fillna("").first()
    file_row = (1, ts("2024-02-01"), f"{','.join(READING_COLUMNS)}\n{','.join(record)}")
    files_df = make_df(
        spark, "file_id long, received_at timestamp_ntz, csv_text string", [file_row]
    )
    ingest_report_files(files_df, site)
    assert_written_evenly(spark, site.table, {2: NUM_ROWS, 3: 1})


def test_demand_forecast_partition_count_scales_with_row_count(reports):
    forecast_df = forecast_last_day(parse_valid_readings(reports))
    assert "ENSURE_REQUIREMENTS" not in get_final_plan(forecast_df)
    assert forecast_df.rdd.getNumPartitions() >= NUM_ROWS / ROWS_PER_TASK
    assert collect_values(forecast_df, "predicted_rate") == pytest.approx(
        [8] * 24 * METERS
    )


def test_usage_spikes_shuffles_once_into_small_partitions(reports):
    spikes_df = usage_spikes(parse_valid_readings(reports))
    assert get_final_plan(spikes_df).count("Exchange hashpartitioning") == 1
    assert spikes_df.rdd.getNumPartitions() >= NUM_ROWS / ROWS_PER_TASK


def test_upsert_input_partition_sizes_are_bounded(spark, reports, site, monkeypatch):
    input_dfs = []
    max_partition_sizes = []
    original_replacing = dated_table._replacing

    def capture_input(df, *args):
        input_dfs.append(df)
        return dealing.deal_parts(df, *args)

    def capture_partition_sizes(df, *partitions):
        max_partition_sizes.extend(
            get_max_rows_per_group(input_df, F.spark_partition_id())
            for input_df in input_dfs
        )
        return original_replacing(df, *partitions)

    create_table(
        parse_valid_readings(reports.withColumn("flow", F.lit("1"))), site.table
    )
    monkeypatch.setattr(dated_table, "deal_parts", capture_input)
    monkeypatch.setattr(dated_table, "_replacing", capture_partition_sizes)
    # Simulate a large table, where the core count does not limit the input split size.
    with unless_set(spark, "spark.sql.leafNodeDefaultParallelism", 1):
        upsert_table(parse_valid_readings(reports), site.table)
    assert (
        len(max_partition_sizes) == 2 and max(max_partition_sizes) <= 5 * ROWS_PER_TASK
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    assert_written_evenly(spark, site.table, {2: NUM_ROWS})


def test_request_join_partitions_readings_by_day_without_broadcast(spark, reports):
    requests_df = make_df(
        spark,
        """request_id long, account_id string, start_date date, amount int, time_unit string,
           in_parallel boolean""",
        [(1, "007", date(2024, 1, 8), 7, DAY, False)],
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        filtered_df = filter_requested(reports, requests_df)
        day_partition_counts = Counter(
            filtered_df.select(F.to_date("flow_time"), F.spark_partition_id()).collect()
        )
    assert list(day_partition_counts.values()) == [24 * METERS] * 3
    assert len({partition_id for _, partition_id in day_partition_counts}) > 1


def test_backfill_archives_monthly_reports_as_gzip_csv(reports, site):
    run_backfill(reports, site, date(2023, 12, 11), 2, MONTH, in_parallel=True)
    rows_by_window = Counter()
    for part_file in list_data_files(f"{site.reports}/monthly"):
        header, *lines = gzip.decompress(part_file.read_bytes()).decode().splitlines()
        assert header == ",".join(READING_COLUMNS)
        rows_by_window[part_file.parent.name.removeprefix("window_start=")] += len(
            lines
        )
    assert rows_by_window == {
        "2023-12-11": NUM_ROWS / 3,
        "2024-01-11": NUM_ROWS * 2 / 3,
        "2024-02-11": 0,
    }


@pytest.mark.parametrize(("copies", "records"), [(1, 8000), (400, 20)])
def test_report_texts_are_partitioned_evenly_without_sorting(spark, copies, records):
    lines = [
        ",".join(READING_COLUMNS),
        *[",".join("1" * len(READING_COLUMNS))] * records,
    ]
    files_df = make_df(
        spark, "file_id long, csv_text string", enumerate(["\n".join(lines)] * copies)
    )
    parsed_df = records_by_header(files_df.coalesce(1))
    plan = get_final_plan(parsed_df)
    assert "RoundRobinPartitioning" not in plan and "Sort" not in plan
    assert (
        get_max_rows_per_group(parsed_df, F.spark_partition_id())
        <= copies * records / 5
    )
    assert parsed_df.count() == copies * records
