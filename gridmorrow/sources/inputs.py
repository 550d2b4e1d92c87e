"""Read input tables from Parquet, JSON Lines or CSV using their declared schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gridmorrow.guards import SchemaError, require_columns
from gridmorrow.sources import files, schemas

# Reader options that make all three formats produce the same rows. In CSV, an empty field or \N is
# null, and "" is an empty string.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
    },
}


class InputTables:
    """Reader for a directory with one ``<table>.parquet``, ``.json`` or ``.csv`` file or subdirectory per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def has(self, table: str) -> bool:
        return self._format_of(table) is not None

    def locate(self, table: str) -> tuple[str, str]:
        """Return the table's path and file format."""
        file_format = self._format_of(table)
        if file_format is None:
            raise FileNotFoundError(f"There is no table {table} in {self.folder}.")
        return f"{self.folder}/{table}.{file_format}", file_format

    def read(self, table: str) -> DataFrame:
        """Read the table's declared columns, raising an error if any is missing or has the wrong type."""
        expected_schema = StructType.fromDDL(schemas.INPUTS[table])
        df = self.read_unchecked(table)
        require_columns(df, expected_schema.names, table)
        type_mismatches = [
            f.name for f in expected_schema if df.schema[f.name].dataType != f.dataType
        ]
        if type_mismatches:
            raise SchemaError(f"{table}: wrongly typed columns {type_mismatches}.")
        return (
            df
            if df.columns == expected_schema.names
            else df.select(expected_schema.names)
        )

    def read_unchecked(self, table: str) -> DataFrame:
        """Read the table without validating its schema, for callers that do their own validation.

        Parquet is self-describing, and forcing a schema on it would turn a missing column into
        nulls. Text formats are always parsed with the declared schema, never an inferred one.
        """
        path, file_format = self.locate(table)
        if file_format == "parquet":
            return self.spark.read.parquet(path)
        expected_schema = StructType.fromDDL(schemas.INPUTS[table])
        df = self.spark.read.load(
            path, file_format, expected_schema, **FORMAT_OPTIONS[file_format]
        )
        return df.select([_enforce_not_null(field, table) for field in expected_schema])

    def _format_of(self, table: str) -> str | None:
        stem = f"{self.folder}/{table}"
        return next(
            (f for f in FORMAT_OPTIONS if files.exists(self.spark, f"{stem}.{f}")), None
        )


def _enforce_not_null(field: StructField, table: str) -> Column:
    if field.nullable:
        return F.col(field.name)
    null_error = F.raise_error(f"{table}: a row lacks the column {field.name}.")
    return F.coalesce(field.name, null_error).alias(field.name)
