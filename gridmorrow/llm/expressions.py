"""String and array column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(""))


def sanitize_utf8(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD so Python can decode the text."""
    return F.make_valid_utf8(null_to_empty(column))


def extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative numbers.

    Each pass doubles the stride (Hillis-Steele scan). Appending to an array instead would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return let(
        numbers,
        lambda xs: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(xs) + 1).cast("int")), xs, scan_step
        ),
    )
