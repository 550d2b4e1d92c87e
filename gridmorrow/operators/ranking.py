"""Skew-tolerant helpers for deduplicating, upserting and numbering rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.functions.clock import hour_start


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, plus any group ``aggregates``.

    Uses an aggregation instead of a window so that each task reduces a key to one row before the shuffle.
    """
    payload = F.struct(*(name for name in df.columns if name not in keys))
    max_rows = df.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*order_by)).alias("winner"), *aggregates
    )
    return max_rows.selectExpr(
        *("winner.*" if name == "winner" else name for name in max_rows.columns)
    )


def has_conflicting_values(value: Column) -> Column:
    """Build an aggregate that checks whether a group has multiple distinct values, counting null as a value."""
    partly_null = F.count(value).between(1, F.count("*") - 1)
    return partly_null | ~F.min(value).eqNullSafe(F.max(value))


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``updates`` upserted by key. ``updates`` must have one row per key."""
    unchanged = target.join(updates.select(*keys), list(keys), "left_anti")
    return updates.selectExpr(*target.columns).unionByName(unchanged)


def add_row_number_by_time(
    df: DataFrame, time_column: str, output_column: str
) -> DataFrame:
    """Add a 1-based row number per series in time order, without sorting a whole series in one task.

    Rows are numbered within each hour, then offset by the row count of all earlier hours. Only
    the hourly counts pass through a window partitioned by series alone.
    """
    hour_keys = ["series_key", "numbered_hour"]
    hourly = df.withColumn("numbered_hour", hour_start(time_column))
    running_count = F.sum("count").over(
        Window.partitionBy("series_key").orderBy("numbered_hour")
    )
    offsets = (
        hourly.groupBy(hour_keys)
        .count()
        .select(*hour_keys, (running_count - F.col("count")).alias("earlier_rows"))
    )
    row_number_in_hour = F.row_number().over(
        Window.partitionBy(hour_keys).orderBy(time_column)
    )
    return hourly.join(offsets, hour_keys).select(
        *df.columns, (F.col("earlier_rows") + row_number_in_hour).alias(output_column)
    )
