"""Helpers for comparing Spark results with DuckDB queries over the same input files."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gridmorrow.sources.schemas import INPUTS


def connect_duckdb(inputs_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process connection with a view for each input table in ``inputs_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUTS:
        path = Path(inputs_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, inputs_dir: str | Path) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point error from summation order."""
    with connect_duckdb(inputs_dir) as connection:
        assert_same_table(result_df.toArrow(), connection.sql(sql).to_arrow_table())


def assert_includes_sql(
    result_df: DataFrame, sql: str, inputs_dir: str | Path
) -> pd.DataFrame:
    """Compare only the columns selected by ``sql``, and return the full result for further checks."""
    with connect_duckdb(inputs_dir) as connection:
        actual = result_df.toArrow()
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(actual.select(expected.column_names), expected)
    return actual.to_pandas()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas(integer_object_nulls=True)
