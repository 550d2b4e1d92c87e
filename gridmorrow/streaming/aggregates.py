"""Stateful streaming aggregations that assume each input row arrives exactly once."""

from pyspark.sql import DataFrame

from gridmorrow.operators import completeness, hourly, runs
from gridmorrow.sources.store import Store
from gridmorrow.streaming.runner import run


def track_hourly_load(
    store: Store, readings_df: DataFrame, trigger_interval: str | None = None
) -> DataFrame:
    """Maintain the mean load for each event-time hour that has a reading."""
    return _upsert_streaming_aggregate(
        store,
        "streamed_hourly_load",
        hourly.hourly_means(readings_df),
        trigger_interval,
    )


def track_day_completeness(
    store: Store, readings_df: DataFrame, trigger_interval: str | None = None
) -> DataFrame:
    """Track whether every hour has a finite reading, per series and local date."""
    return _upsert_streaming_aggregate(
        store,
        "day_completeness",
        completeness.day_availability(readings_df),
        trigger_interval,
    )


def track_latest_runs(
    store: Store, runs_df: DataFrame, trigger_interval: str | None = None
) -> DataFrame:
    """Maintain the latest run per series and date. Late-arriving older runs do not overwrite it."""
    return _upsert_streaming_aggregate(
        store, "shown_runs", runs.get_latest_per_date(runs_df), trigger_interval
    )


def _upsert_streaming_aggregate(
    store: Store, table_name: str, aggregate_df: DataFrame, trigger_interval: str | None
) -> DataFrame:
    """Upsert the groups updated by each micro-batch. Running totals are kept in Spark's state store."""
    table = store.named(table_name)
    run(
        store,
        table_name,
        aggregate_df,
        lambda batch_df, _: table.upsert(batch_df),
        trigger_interval,
    )
    return table.read()
