"""Compare each query that has a SQL definition with that definition's result in DuckDB."""

import pytest

from dayvane.catalog import QUERIES
from dayvane.definitions import has_definition
from tests.support import assert_same_rows, run_reference_sql


@pytest.mark.parametrize("name", list(filter(has_definition, QUERIES)))
def test_query_matches_reference_sql(output, data_dir, name):
    expected = run_reference_sql(name, data_dir)
    assert [(f.name, f.type.id) for f in output.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert expected.num_rows > 0
    assert_same_rows(output.to_pylist(), expected.to_pylist())
