"""Tests that every query with a reference SQL statement matches DuckDB's result for it."""

import pytest

from meterflow.catalog import all_queries
from meterflow.statements import load_statement, statement_names
from tests.support import assert_matches_sql

QUERIES = all_queries()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & statement_names()))
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, str(data_dir)), data_dir, load_statement(name)
    )


def test_load_statement_rejects_unknown_name():
    with pytest.raises(LookupError, match="no_such_statement"):
        load_statement("no_such_statement")
