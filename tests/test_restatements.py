"""Tests that each query returns the same rows as its reference SQL implementation."""

import pytest

from rinkline.plans.sql import list_sql_queries
from tests.comparing import (
    assert_same_rows,
    run_reference_sql,
    run_queries_concurrently,
)


@pytest.fixture(scope="module")
def results(spark, awkward, selected):
    return run_queries_concurrently(
        spark, selected(test_query_equals_its_restatement), awkward
    )


@pytest.mark.parametrize(
    "name", [name for name in list_sql_queries() if not name.startswith("stream_")]
)
def test_query_equals_its_restatement(results, awkward, name):
    expected = run_reference_sql(name, awkward)
    assert len(expected)
    assert_same_rows(results[name].result(), expected)
