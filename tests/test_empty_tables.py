"""Empty-input tests for jobs that write intermediate output, list files, iterate or fit models."""

import pyarrow.parquet as pq
import pytest

from meterflow.catalog import all_queries
from tests.awkward_data import TABLES


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, awkward_dir) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        schema = pq.read_schema(awkward_dir / f"{table}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "compact_stored_readings",
        "monthly_reports",
        "stage_and_read_by_position",
        "historian_feed",
        "leak_clusters",
        "leak_day_classifier",
        "infer_building_type",
        "load_shape_clusters",
        "battery_life_forecast",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert all_queries()[name](spark, empty_dir).collect() == []


def test_length_audit_lists_all_columns_for_empty_input(spark, empty_dir):
    audit_df = all_queries()["layout_length_audit"](spark, empty_dir)
    assert [tuple(row[2:]) for row in audit_df.collect()] == [(None, 0, 0, 0)] * 11
