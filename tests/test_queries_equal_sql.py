"""Check that each query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

import inspect

import pytest

from parcelyard.queries import all_queries
from tests.support import assert_equals_sql

CASES = [
    pytest.param(query, statement, id=name)
    for name, query in all_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_sql_on_sample_tables(spark, small_tables, query, statement):
    assert_equals_sql(query(spark, small_tables), small_tables, statement)
