"""Check each query that has an exact SQL equivalent against its DuckDB reference result."""

import importlib
import inspect
import os

import pytest

from tests.comparing import assert_same_table, connect

QUERY_MODULES = (
    "profiling",
    "preparation",
    "files",
    "evaluation",
    "scoring",
    "streams",
)


def iter_queries_with_sql():
    for module_name in QUERY_MODULES:
        query_module = importlib.import_module(f"scorewright.queries.{module_name}")
        sql_module = importlib.import_module(f"scorewright.queries.{module_name}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if not name.startswith("_") and hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(scope="module")
def tables(data_root, data_dir):
    """Return the data directory with extra nulls and duplicates, falling back to `data_dir`."""
    return f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd") else data_dir


@pytest.mark.parametrize(("query", "statement"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, tables, query, statement):
    expected = connect(tables).sql(statement).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_table(query(spark, tables).toArrow(), expected)
