"""Check that every deterministic query returns the same rows as its SQL spec run in DuckDB."""

import pytest

from tests.comparing import assert_same_rows, collect_as_arrow, run_sql
from tripmill.catalog import QUERIES
from tripmill.sql_specs import has_sql_spec, load_sql_spec


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_spec(name)])
def test_query_matches_sql_spec(spark, request, name, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(
        collect_as_arrow(QUERIES[name](spark, tables_dir)),
        run_sql(tables_dir, load_sql_spec(name)),
    )
