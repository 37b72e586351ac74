"""Helpers for comparing Spark and DuckDB results by schema and rows, ignoring row order."""

import io
import math
from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import Query


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples (nulls last), or as scalars if one column is requested."""
    rows = df.select(*columns or df.columns).collect()
    sorted_rows = sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def running(
    request: pytest.FixtureRequest,
    queries: Mapping[str, Query],
    spark: SparkSession,
    folder: str,
) -> Iterator[dict[str, Future]]:
    """Run the selected tests' queries concurrently to use idle cores, yielding futures by name."""

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, folder).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    query_names = [
        test.callspec.params["name"] for test in tests if "name" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL with each ``NAME.parquet`` in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    assert_same_table(result_df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding errors cannot misalign them."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
