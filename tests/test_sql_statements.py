"""Check that each query with a reference SQL statement returns the same schema and rows."""

import sys

import pytest

from isotach.queries import catalog
from tests.support import assert_same_rows, run_sql

SQL_STATEMENTS = {
    name: sql
    for name, query in catalog().items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(tables, result, name):
    actual = result.rows
    expected = run_sql(tables, SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
