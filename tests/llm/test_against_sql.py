import duckdb
import pytest

from gridmorrow.llm import queries, queries_sql
from tests.comparing import assert_same_table


@pytest.mark.parametrize("name", ["exact_duplicates", "near_duplicates"])
def test_query_matches_reference_sql(spark, small_inputs, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_inputs}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, small_inputs).toArrow(), expected)
