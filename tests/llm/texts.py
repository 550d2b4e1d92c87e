"""Test helpers for building and inspecting small document DataFrames. All generated text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with columns the operators create, plus one that needs quoting.
COLLIDING_COLUMNS = (
    *(
        "result",
        "input_0",
        "tokens",
        "block",
        "lot",
        "position",
        "file",
        "row",
        "digest",
        "node",
        "site",
    ),
    *("score", "kept", "spans", "ids", "other_0", "_metadata", "a.b"),
)
PYTHON_NODES = ("Python", "Pandas", "Arrow")


def documents(spark: SparkSession, rows: Iterable[tuple | str | None]) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples or bare text values.

    Omitted trailing fields are null. A bare text value uses its zero-based index as doc_id.
    """
    records = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in records], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMNS))


def get_preserved_columns(row: dict) -> set[str]:
    """Return the names of the colliding columns that still hold their input value."""
    return {name for name in COLLIDING_COLUMNS if row.get(name) == "mine"}


def collect_rows(df: DataFrame, sort_key: str | None = None) -> list[dict]:
    rows = df.toArrow().to_pylist()
    return (
        sorted(rows, key=lambda row: (row[sort_key] is not None, row[sort_key]))
        if sort_key
        else rows
    )


def read_sample_table(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def generate_random_words(word_count: int, seed: int = 0) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices("bcdfghklmnprstaeiou", k=rng.randint(4, 8)))
        for _ in range(word_count)
    ]


def generate_text(word_count: int, seed: int = 0) -> str:
    """Generate random text of `word_count` words, where every fourth word is a stop word."""
    return " ".join(
        "the" if i % 4 == 0 else word
        for i, word in enumerate(generate_random_words(word_count, seed))
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
