"""Input validation: schema checks and data quality assertions."""

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ERROR_SAMPLE_ROWS = 20


class SchemaError(ValueError):
    """Raised when columns are missing, duplicated, unexpected or of the wrong type."""


class DataQualityError(ValueError):
    """Raised when rows violate a data quality rule that the caller asked to enforce."""


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of an input. Rejected rows have a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def require_columns(
    df: DataFrame, column_names: Iterable[str], context: str, exact: bool = False
) -> None:
    """Raise on duplicate or missing columns and, if ``exact``, unexpected ones. Column order is ignored."""
    column_counts = Counter(df.columns)
    required = list(column_names)
    violations = {
        "duplicate": [name for name, count in column_counts.items() if count > 1],
        "missing": [name for name in required if name not in column_counts],
        "unexpected": [
            name for name in column_counts if exact and name not in required
        ],
    }
    errors = [
        f"{violation} columns {columns}"
        for violation, columns in violations.items()
        if columns
    ]
    if errors:
        raise SchemaError(f"{context}: {'; '.join(errors)}.")


def require_positive(value: object, name: str) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a positive integer, not {value!r}.")


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise if ``violations_df`` is not empty, including sample rows in the error message."""
    samples = [
        row[0]
        for row in violations_df.select(F.to_json(F.struct("*"))).take(
            MAX_ERROR_SAMPLE_ROWS
        )
    ]
    if samples:
        total = (
            violations_df.count()
            if len(samples) == MAX_ERROR_SAMPLE_ROWS
            else len(samples)
        )
        raise DataQualityError(
            "\n".join([f"{message} ({total} in all):", *sorted(samples)])
        )
