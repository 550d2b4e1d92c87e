"""Strict parsing of timestamps, numbers and JSON from source strings.

Spark's casts are too permissive (``73.5d``, ``inf``, a bare date), so strings are validated against
a pattern first. Malformed values become null instead of raising an error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Date, hour and minute, optional seconds with up to six decimals, optional offset up to 18 hours.
TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}[T ](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?\z"
)
# A decimal number with optional sign, decimal point, exponent and surrounding spaces.
NUMBER_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"

_MINUTE_PREFIX_LENGTH = len("YYYY-MM-DDTHH:MM")
_END_OF_DOCUMENT = "end of document"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.when(
        F.abs(value) < float("inf"), F.col(value) if isinstance(value, str) else value
    )


def parse_number(text: Column) -> Column:
    return finite_or_null(F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")))


def parse_instant(text: Column, *, source_zone: str = "UTC") -> Column:
    """Parse a timestamp string. Values without an offset use ``source_zone``, not the local time zone."""
    suffix = F.substr(text, F.lit(_MINUTE_PREFIX_LENGTH + 1))
    has_offset = suffix.endswith("Z") | suffix.contains("+") | suffix.contains("-")
    normalized = F.concat(
        F.substring(text, 1, _MINUTE_PREFIX_LENGTH),
        F.when(suffix.startswith(":"), "").otherwise(":00"),
        suffix,
        F.when(has_offset, "").otherwise(source_zone),
    )
    return F.when(text.rlike(TIME_PATTERN), normalized.try_cast("timestamp"))


def parse_json(text: Column, schema: str) -> Column:
    """Parse a single complete JSON document as ``schema``, returning null if it is malformed.

    Field names are case-sensitive. A field of the wrong type becomes null without affecting the others.
    The parser stops after the first value, so a sentinel is appended to detect trailing text.

    Spark decodes variant strings with the JVM's default charset, which is ASCII on many clusters.
    Field names and values that may contain non-ASCII characters must be read with ``from_json`` instead.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f', "{_END_OF_DOCUMENT}"]'))
    )
    is_complete = F.try_variant_get(wrapped, "$[1]", "string") == _END_OF_DOCUMENT
    return F.when(is_complete, F.try_variant_get(wrapped, "$[0]", schema))


def json_number(value: Column) -> Column:
    """Cast a JSON variant to double if it is an unquoted number; otherwise return null."""
    is_numeric = F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return F.when(is_numeric, value.try_cast("double"))


def json_integer(value: Column) -> Column:
    """Cast a JSON variant to int if it is an unquoted integer that fits in 32 bits; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that references it. It does not inline
    through a generator, so downstream uses of these columns do not recompute them.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(columns_struct)))
