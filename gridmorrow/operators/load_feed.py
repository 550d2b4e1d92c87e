"""Parse and validate raw load feed responses. Each line has a timestamp, a load and the requested time window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.functions.decoding import (
    finite_or_null,
    parse_instant,
    parse_number,
    with_columns_evaluated_once,
)
from gridmorrow.guards import ValidationResult, require_columns
from gridmorrow.operators import hourly
from gridmorrow.operators.ranking import max_row_per_key

FEED_COLUMNS = (
    "line_id",
    "fetch_id",
    "series_key",
    "fetched_at",
    "window_start",
    "window_end",
    "time_text",
    "load_text",
)
RESPONSE_KEYS = ["series_key", "fetch_id"]
INSTANT_KEYS = [*RESPONSE_KEYS, "observed_at"]


def decode(feed: DataFrame) -> DataFrame:
    """Parse ``observed_at`` and ``actual_load_mw`` from each line. Unparseable values become null."""
    require_columns(feed, FEED_COLUMNS, "Load feed")
    return with_columns_evaluated_once(
        feed,
        observed_at=parse_instant(F.col("time_text")),
        actual_load_mw=parse_number(F.col("load_text")),
    )


def in_requested_window() -> Column:
    return F.expr("observed_at >= window_start AND observed_at < window_end")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct parsed lines with their local date and a status indicating whether they can be merged."""
    status = (
        F.when(F.col("observed_at").isNull(), "bad_time")
        .when(in_requested_window(), "ok")
        .otherwise("outside_window")
    )
    return lines.select(
        "line_id",
        *INSTANT_KEYS,
        clock.local_date("observed_at").alias("local_date"),
        clock.utc_offset_minutes("observed_at").alias("utc_offset_minutes"),
        "actual_load_mw",
        status.alias("status"),
    ).distinct()


def get_unparseable_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct lines whose timestamp is missing or unparseable, with the rejection reason."""
    return _get_rejected_lines(lines.filter("observed_at IS NULL"))


def get_latest_readings(lines: DataFrame) -> DataFrame:
    """Build raw store rows from the latest in-window line for each series and timestamp."""
    in_window_df = lines.filter(in_requested_window()).selectExpr(
        "series_key",
        "observed_at",
        "actual_load_mw",
        "fetched_at AS source_fetched_at",
        "line_id",
    )
    latest_df = max_row_per_key(
        in_window_df, ["series_key", "observed_at"], ["source_fetched_at", "line_id"]
    )
    return latest_df.withColumn("source", F.lit("load_feed"))


def aggregate_response_instants(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by response and timestamp, counting lines and distinct ``load_text`` values.

    Values are compared as raw strings, so ``5.0`` and ``5.00`` differ, and null counts as a distinct
    value. Lines without a parseable timestamp are grouped into one row with a null ``observed_at``.
    """
    window_bounds = [
        F.min("window_start").alias("window_start"),
        F.max("window_end").alias("window_end"),
    ]
    value_counts = lines.groupBy(*INSTANT_KEYS, "load_text", "actual_load_mw").agg(
        F.count_distinct("line_id").alias("lines"), *window_bounds
    )
    return value_counts.groupBy(INSTANT_KEYS).agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("distinct_texts"),
        *extra_aggs,
        F.min("actual_load_mw").alias("min_mw"),
        F.max("actual_load_mw").alias("max_mw"),
        *window_bounds,
    )


def find_conflicts(lines: DataFrame) -> DataFrame:
    """Find timestamps with conflicting ``load_text`` values within a response."""
    timestamp_stats = aggregate_response_instants(
        lines.filter("observed_at IS NOT NULL"),
        F.count_distinct("actual_load_mw").alias("distinct_numbers"),
    )
    return timestamp_stats.filter("distinct_texts > 1").drop(
        "window_start", "window_end"
    )


def clean_readings(lines: DataFrame, timestamp_stats: DataFrame) -> ValidationResult:
    """Deduplicate to one reading per response and timestamp. If duplicates conflict, all of them are rejected."""
    with_timestamp = timestamp_stats.filter("observed_at IS NOT NULL")
    valid_df = with_timestamp.filter("distinct_texts = 1").selectExpr(
        *INSTANT_KEYS, "line_count AS copies", "max_mw AS actual_load_mw"
    )
    conflicting_keys = with_timestamp.filter("distinct_texts > 1").selectExpr(
        *INSTANT_KEYS, "true AS conflict"
    )
    return ValidationResult(
        valid_df,
        _get_rejected_lines(
            lines.join(conflicting_keys, INSTANT_KEYS, "left").filter(
                "observed_at IS NULL OR conflict"
            )
        ),
    )


def resample_responses_hourly(timestamp_stats: DataFrame) -> ValidationResult:
    """Resample each response to hourly load over exactly its requested window. Any error rejects the whole response."""
    window_start = F.min("window_start")
    window_end = F.max("window_end")
    reason = (
        F.when(
            ~clock.is_whole_hour(window_start) | ~clock.is_whole_hour(window_end),
            "window_off_hour",
        )
        .when(window_start >= window_end, "empty_window")
        .when(F.bool_or(F.col("observed_at").isNull()), "unreadable_time")
        .when(F.max("distinct_texts") > 1, "conflicting_duplicate")
    )
    responses = timestamp_stats.groupBy(RESPONSE_KEYS).agg(
        window_start.alias("first_hour"),
        clock.add_hours(window_end, -1).alias("last_hour"),
        reason.alias("reason"),
    )
    readings = timestamp_stats.selectExpr(*INSTANT_KEYS, "max_mw AS actual_load_mw")
    hourly_grid = hourly.explode_span_hours(
        responses.filter("reason IS NULL"), RESPONSE_KEYS, "observed_at"
    )
    resampled_df = hourly_grid.join(
        hourly.hourly_means(readings, RESPONSE_KEYS), INSTANT_KEYS, "left"
    )
    return ValidationResult(
        resampled_df.selectExpr(
            *INSTANT_KEYS,
            "actual_load_mw",
            "coalesce(valid_readings, 0) AS valid_readings",
        ),
        responses.filter("reason IS NOT NULL").select(*RESPONSE_KEYS, "reason"),
    )


def summarize_revisions(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Summarize, per series and local day, how upserting the incoming readings would change the existing ones."""
    existing_loads = existing_df.select(
        "series_key",
        "observed_at",
        finite_or_null("actual_load_mw").alias("old"),
        F.lit(True).alias("known"),
    )
    new_load = F.col("actual_load_mw")
    old_load = F.col("old")
    change_type = (
        F.when(F.col("known").isNull(), "inserted")
        .when(new_load.eqNullSafe(old_load), "unchanged")
        .when(old_load.isNull(), "filled")
        .when(new_load.isNull(), "erased")
        .otherwise("revised")
    )
    change_types = ("inserted", "filled", "erased", "revised", "unchanged")
    return (
        incoming_df.join(existing_loads, ["series_key", "observed_at"], "left")
        .withColumn("effect", change_type)
        .groupBy("series_key", clock.local_date("observed_at").alias("local_date"))
        .agg(
            *(F.count_if(F.col("effect") == name).alias(name) for name in change_types),
            F.max(F.when(new_load != old_load, F.abs(new_load - old_load))).alias(
                "max_revision_mw"
            ),
        )
    )


def _get_rejected_lines(lines: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("time_text").isNull(), "missing_time")
        .when(F.col("observed_at").isNull(), "unreadable_time")
        .otherwise("conflicting_duplicate")
    )
    return lines.select(*FEED_COLUMNS, reason.alias("reason")).distinct()
