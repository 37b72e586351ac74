"""Compare each query that has an exact result with its package's DuckDB reference SQL."""

from importlib import import_module

import pytest

from tests.comparing import assert_same_table, run_sql, running
from tillhouse import catalog

QUERIES = catalog.get_all_queries()
SQL = {
    name: sql
    for package in catalog.PACKAGES
    for name in catalog.get_package_queries(package)
    if (sql := getattr(import_module(f"{package}.sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def results(request, setting):
    with running(request, QUERIES, *setting) as futures:
        yield futures


@pytest.mark.slow
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(results, setting, name):
    _, data_dir = setting
    expected = run_sql(SQL[name], data_dir)
    assert_same_table(results[name].result(), expected)
