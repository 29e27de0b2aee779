import pytest

from meterflow.cli import main
from meterflow.sources.readings_table import read_table


def test_runs_query_by_name(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "layout_length_audit",
            "--data",
            str(awkward_dir),
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 11


def test_lists_queries_with_descriptions(capsys):
    main(["queries"])
    assert "stopped_meters: Meters that still report" in capsys.readouterr().out
