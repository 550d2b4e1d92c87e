"""Helpers for processing data at local-day granularity.

Most operators aggregate readings to one row per series and local day, with arrays indexed by hours
elapsed since midnight. Partial aggregation reduces even a high-frequency series to 365 rows a year
before the shuffle. Joins and window functions then run on the daily rows, which are exploded to
hourly rows only in the final step.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.operators.sieve import SIEVE_BYTES, BloomFilter
from gridmorrow.periods import ALL_TIME, Period
from gridmorrow.session import repartition_across_cores
from gridmorrow.settings import TIME_ZONE

DAY_KEYS = ["series_key", "local_date"]

# Broadcast size threshold for a day selection, and the estimated row size excluding the series key.
BROADCAST_BYTES = 64 * 2**20
BYTES_PER_DAY = 64


def explode_date_range(
    series: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Explode each row to one row per ``local_date`` in the inclusive range, dropping rows whose range is reversed."""
    dates = F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date)))
    return repartition_across_cores(series).withColumn("local_date", dates)


def explode_dates(series: DataFrame, days: Sequence[date]) -> DataFrame:
    """Explode each row to one row per distinct ``local_date`` in ``days``."""
    date_array = F.array(*map(F.lit, sorted(set(days)))).cast("array<date>")
    return series.withColumn("local_date", F.explode(date_array))


def day_overlaps_period(period: Period, zone: str = TIME_ZONE) -> Column:
    """Return whether any hour of ``local_date`` starts within ``period``."""
    last_hour = clock.add_hours(clock.next_local_midnight("local_date", zone), -1)
    return period.meets(clock.local_midnight("local_date", zone), last_hour)


def explode_hours(
    days: DataFrame, time_column: str, zone: str = TIME_ZONE
) -> DataFrame:
    """Explode daily rows to hourly rows, adding the hour start as ``time_column`` and its ``hour_starts`` index as ``elapsed``."""
    start_micros, end_micros = (
        F.unix_micros(boundary_fn("local_date", zone))
        for boundary_fn in (clock.local_midnight, clock.next_local_midnight)
    )
    with_hour_starts = days.withColumn(
        "hour_starts",
        F.sequence(
            start_micros, end_micros - clock.HOUR_MICROS, F.lit(clock.HOUR_MICROS)
        ),
    )
    hourly_df = with_hour_starts.select(
        "*", F.posexplode("hour_starts").alias("elapsed", time_column)
    )
    return hourly_df.withColumn(time_column, F.timestamp_micros(time_column))


def with_local_date_and_hour_index(rows: DataFrame, time_column: str) -> DataFrame:
    """Add ``local_date`` and ``elapsed``, the number of whole hours since local midnight."""
    with_date = rows.withColumn("local_date", clock.local_date(time_column))
    return with_date.withColumn(
        "elapsed", clock.hours_between(clock.local_midnight("local_date"), time_column)
    )


def aggregate_daily_arrays(
    rows: DataFrame, *daily_aggs: Column, zone: str = TIME_ZONE, **hourly_aggs: str
) -> DataFrame:
    """Group by series and local day of ``observed_at``, computing ``daily_aggs`` and an array per hourly SQL aggregate.

    Element ``n`` aggregates the hour that starts ``n`` hours after local midnight. To avoid a per-row
    midnight lookup, rows are bucketed by epoch hour modulo the maximum day length, which is unique
    within a day. Each aggregated array is then rotated to start at midnight.
    """
    num_buckets = clock.LONGEST_DAY_HOURS

    def get_hour_bucket(timestamp: Column | str) -> Column:
        return (
            F.pmod(F.unix_seconds(timestamp), num_buckets * clock.HOUR_SECONDS)
            / clock.HOUR_SECONDS
        ).cast("int")

    def aggregate_by_bucket(agg_sql: str) -> Column:
        return F.expr(
            f"array({', '.join(f'{agg_sql} FILTER (WHERE place = {bucket})' for bucket in range(num_buckets))})"
        )

    local_date = clock.local_date("observed_at", zone)
    grouped = rows.withColumns(
        {"local_date": local_date, "place": get_hour_bucket("observed_at")}
    ).groupBy(DAY_KEYS)
    daily_df = grouped.agg(
        *(
            aggregate_by_bucket(agg_sql).alias(name)
            for name, agg_sql in hourly_aggs.items()
        ),
        *daily_aggs,
    )
    start_index = get_hour_bucket(clock.local_midnight("local_date", zone)) + 1
    return daily_df.withColumns(
        {
            name: F.slice(F.concat(name, name), start_index, num_buckets)
            for name in hourly_aggs
        }
    )


def count_non_null_hours(values: Column | str) -> Column:
    """Count the non-null elements of a day's hourly array, returning 0 for a null array."""
    return F.coalesce(F.array_size(F.array_compact(values)), F.lit(0))


def get_distinct_days(rows: DataFrame, time_column: str = "observed_at") -> DataFrame:
    """Return the distinct (series, local date) pairs in ``rows``."""
    return rows.select(
        "series_key", clock.local_date(time_column).alias("local_date")
    ).distinct()


def filter_to_days(
    rows: DataFrame, days: DataFrame, time_column: str = "observed_at"
) -> DataFrame:
    """Keep the rows whose series and local date appear in ``days``."""
    with_date = rows.withColumn("local_date", clock.local_date(time_column))
    return with_date.join(days, DAY_KEYS, "left_semi").drop("local_date")


class DaySelection:
    """A set of (series, local date) keys, with its size and date range computed once to filter large tables cheaply."""

    def __init__(self, days: DataFrame):
        self.days = days.select(DAY_KEYS)
        size_expr = F.sum(F.octet_length("series_key") + BYTES_PER_DAY)
        min_date, max_date, estimated_bytes = self.days.agg(
            F.min("local_date"), F.max("local_date"), size_expr
        ).first()
        self.is_empty = estimated_bytes is None
        self.period = ALL_TIME if self.is_empty else Period.of_days(min_date, max_date)
        self._fits_broadcast = (estimated_bytes or 0) <= BROADCAST_BYTES

    def narrow(
        self, readings: DataFrame, time_column: str = "observed_at"
    ) -> DataFrame:
        """Prefilter readings to the selected days. The result may also contain readings from other days.

        A small selection is broadcast and filters exactly during the scan. For a large one, at most a Bloom
        filter is broadcast, which allows false positives. Shuffling raw readings for an exact filter would
        cost more than aggregating first and then joining on the days, which every caller does anyway.
        """
        if self._fits_broadcast:
            return filter_to_days(readings, F.broadcast(self.days), time_column)
        if SIEVE_BYTES > BROADCAST_BYTES:
            return readings
        with_date = readings.withColumn("local_date", clock.local_date(time_column))
        return BloomFilter(self.days, *DAY_KEYS).possible(with_date).drop("local_date")
