"""Check each query that has reference SQL against DuckDB on typical, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from nextread.cli import QUERIES
from tests.support import assert_same_rows, rows_of, run_duckdb_query


def get_reference_sql(name: str) -> str | None:
    sql_module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(
        importlib.import_module(sql_module_name), f"{name.upper()}_SQL", None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def results(spark, data_root, request):
    """Submit the selected queries concurrently, since a single query leaves cores idle on tables this small."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query: rows_of(query(spark, data_root)), QUERIES[name]
            )
            for name in QUERIES_WITH_SQL
            if name in selected
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_root, name):
    assert_same_rows(
        results[name].result(), run_duckdb_query(data_root, get_reference_sql(name))
    )
