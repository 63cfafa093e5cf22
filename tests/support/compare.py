"""Compare a job's result with the output of its reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.expected import build_expected_sql
from tests.support.odd_extracts import EXTRACTS


def run_sql(sql: str, extracts_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each extract in `extracts_dir` registered as a view."""
    with duckdb.connect() as connection:
        for name in EXTRACTS:
            path = Path(extracts_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted by value for a deterministic order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    sorted_table = table.sort_by(
        [(column.name, "ascending") for column in sort_columns]
    )
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal column names, types and rows, within float tolerance and ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for row, expected_row in zip(
        collect_sorted_rows(actual_table),
        collect_sorted_rows(expected_table),
        strict=True,
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_sql(
    actual: DataFrame, statement_name: str, extracts_dir: str
) -> None:
    """Assert that a DataFrame matches the output of the named reference SQL statement."""
    assert_tables_equal(
        actual, run_sql(build_expected_sql(statement_name), extracts_dir)
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(column.name, column.type) for column in table.schema]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
