"""Helpers for collecting results and comparing them with their SQL specification."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallydesk import sql_specs
from tallydesk.sources.schemas import SCHEMAS
from tests.records import list_table_files


def run_duckdb_query(source_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the source tables in a directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(list_table_files(source_dir, table)).create_view(
                table
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_spec(source_dir: str, name: str) -> pa.Table:
    return run_duckdb_query(source_dir, sql_specs.statement(name))


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls last."""
    table = _to_arrow(result)
    rows = zip(
        *(table[column].to_pylist() for column in columns or table.column_names),
        strict=True
    )
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = collect_rows(df, key_column, value_column)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual_table = _to_arrow(actual)
    expected_table = _to_arrow(expected)
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    for actual_row, expected_row in zip(
        collect_rows(actual_table), collect_rows(expected_table), strict=False
    ):
        if actual_row != expected_row and not all(
            map(_is_close, actual_row, expected_row)
        ):
            assert dict(
                zip(actual_table.column_names, actual_row, strict=True)
            ) == dict(zip(actual_table.column_names, expected_row, strict=True))
    assert actual_table.num_rows == expected_table.num_rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right
