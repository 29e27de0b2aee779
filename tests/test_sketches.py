"""Test that sketch estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from meterflow.analytics.queries import approx_flow_quantiles
from meterflow.audits.queries import approx_distinct_readings
from meterflow.statements import load_statement
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def tables(request, data_root, awkward_dir):
    """Return the dataset directory. The sample is large enough that sketches must approximate."""
    return awkward_dir if request.param == "awkward" else data_root / "sf0.1"


def test_distinct_counts_are_within_five_percent(spark, tables):
    _, exact = run_sql(tables, load_statement("exact_distinct_readings"))
    estimated = collect_rows(approx_distinct_readings(spark, str(tables)))
    for estimate, expected in zip(estimated, exact, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_percentile_rank_error_is_within_half_a_percent(spark, tables):
    _, exact = run_sql(tables, load_statement("sorted_flows_by_size"))
    estimated = collect_rows(approx_flow_quantiles(spark, str(tables)))
    for estimate, (size, month, flows) in zip(estimated, exact, strict=True):
        assert estimate[:3] == (size, month, len(flows))
        for value, quantile in zip(estimate[3:], (0.5, 0.95, 0.99)):
            assert bisect_left(flows, value) / len(flows) <= quantile + 0.005
            assert bisect_right(flows, value) / len(flows) >= quantile - 0.005
