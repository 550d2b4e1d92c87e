"""Deduplicate forecast runs, find unreconciled runs and audit their completeness."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.guards import require_columns
from gridmorrow.operators.ranking import max_row_per_key
from gridmorrow.operators.sieve import BloomFilter
from gridmorrow.session import repartition_across_cores
from gridmorrow.settings import FORECAST_COLUMNS

DATE_KEYS = ["series_key", "forecast_date"]
RERUN_KEYS = ["series_key", "model_version", "forecast_date"]
ISSUE_ORDER = ["issued_at", "run_id"]
RUN_COLUMNS = ["run_id", *RERUN_KEYS, "issued_at"]
VALUE_COLUMNS = ["run_id", "valid_at", *FORECAST_COLUMNS]


def filter_by_model_version(runs: DataFrame, model_version: str | None) -> DataFrame:
    """Filter runs to ``model_version``, or return all runs if it is None."""
    return (
        runs
        if model_version is None
        else runs.filter(F.col("model_version") == model_version)
    )


def get_latest_per_date(runs: DataFrame) -> DataFrame:
    """Return the latest run per series and date across all models, with the run count and first issue time."""
    run_stats = F.count("*").alias("run_count"), F.min("issued_at").alias(
        "first_issued_at"
    )
    return max_row_per_key(runs.select(RUN_COLUMNS), DATE_KEYS, ISSUE_ORDER, *run_stats)


def get_latest_per_model_and_date(runs: DataFrame) -> DataFrame:
    return max_row_per_key(runs.select(RUN_COLUMNS), RERUN_KEYS, ISSUE_ORDER)


def join_forecast_values(
    runs: DataFrame, values: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join runs to their hourly forecast values, excluding any stored actuals."""
    require_columns(values, VALUE_COLUMNS, "Forecast values")
    return runs.join(values.select(VALUE_COLUMNS), "run_id", how)


def open_runs(runs: DataFrame, reconciled: DataFrame, today: date) -> DataFrame:
    """Return the latest run per series and past date, unless it is reconciled. Superseded runs are ignored."""
    return get_latest_per_date(runs.filter(F.col("forecast_date") < today)).join(
        reconciled, "run_id", "left_anti"
    )


def get_oldest_per_series(runs: DataFrame) -> DataFrame:
    """Return the run with the earliest forecast date per series. Dates must be unique within a series."""
    runs_with_age = runs.withColumn("age", -F.unix_date("forecast_date"))
    return max_row_per_key(runs_with_age, ["series_key"], ["age"]).drop("age")


def build_reconciliation_queue(
    runs: DataFrame, reconciled: DataFrame, today: date
) -> DataFrame:
    """Rank open runs in reconciliation order. Each window partition holds at most one row per day."""
    position = F.row_number().over(
        Window.partitionBy("series_key").orderBy("forecast_date")
    )
    return open_runs(runs, reconciled, today).select(
        "run_id",
        *RERUN_KEYS,
        position.cast("long").alias("queue_position"),
        F.date_diff(F.lit(today), "forecast_date").alias("days_waiting"),
        (F.col("run_count") - 1).alias("superseded_runs"),
    )


def filter_rerun_groups(runs: DataFrame) -> DataFrame:
    """Keep runs that share their series, model and date with another run."""
    return runs.join(
        runs.groupBy(RERUN_KEYS).count().filter("count > 1"), RERUN_KEYS, "left_semi"
    )


def merge_reruns(runs: DataFrame, values: DataFrame) -> DataFrame:
    """Merge the runs of each series, model and date under the latest run ID, keeping the latest values per hour.

    Only values from superseded runs need a new run ID. The rest are shuffled once, without the run metadata.
    """
    require_columns(values, VALUE_COLUMNS, "Forecast values")
    latest_runs = get_latest_per_model_and_date(runs.dropna(subset=RERUN_KEYS)).drop(
        "issued_at"
    )
    latest_ids = latest_runs.withColumnRenamed("run_id", "newest_id")
    superseded = (
        runs.select(RUN_COLUMNS)
        .join(latest_ids, RERUN_KEYS)
        .filter("run_id != newest_id")
    )
    rekeyed_values = join_forecast_values(
        superseded, BloomFilter(superseded, "run_id").possible(values)
    ).selectExpr(
        "newest_id AS run_id",
        "valid_at",
        *FORECAST_COLUMNS,
        "false AS own",
        "issued_at",
        "run_id AS earlier_id",
    )
    candidates = values.selectExpr(*VALUE_COLUMNS, "true AS own").unionByName(
        rekeyed_values, allowMissingColumns=True
    )
    latest_values = max_row_per_key(
        repartition_across_cores(candidates, "run_id"),
        ["run_id", "valid_at"],
        ["own", "issued_at", "earlier_id"],
    )
    return latest_values.join(latest_runs, "run_id").select(
        "run_id",
        "valid_at",
        *RERUN_KEYS,
        F.coalesce("earlier_id", "run_id").alias("source_run_id"),
        *FORECAST_COLUMNS,
    )


def audit(runs: DataFrame, values: DataFrame) -> DataFrame:
    """Check whether each run's horizon and values cover exactly its local forecast day."""
    has_null_quantile = F.expr(
        "q10_forecast_mw IS NULL OR q50_forecast_mw IS NULL OR q90_forecast_mw IS NULL"
    )
    whole_hour_date = F.when(
        clock.is_whole_hour("valid_at"), clock.local_date("valid_at")
    ).alias("hour_of")
    row_counts = values.groupBy("run_id", whole_hour_date).agg(
        F.count("*").alias("rows"), F.count_if(has_null_quantile).alias("null_rows")
    )

    is_valid_start = F.col("horizon_start") == clock.local_midnight("forecast_date")
    is_valid_end = F.col("horizon_end") == clock.next_local_midnight("forecast_date")
    run_metadata = runs.select(
        "run_id",
        *DATE_KEYS,
        clock.hours_in_day("forecast_date").alias("expected_hours"),
        (is_valid_start & is_valid_end).alias("horizon_ok"),
    )
    covered_hours = F.sum(
        F.when(F.col("hour_of") == F.col("forecast_date"), F.col("rows")).otherwise(0)
    )
    return (
        run_metadata.join(row_counts, "run_id", "left")
        .fillna(0, ["rows", "null_rows"])
        .groupBy(run_metadata.columns)
        .agg(
            (F.col("expected_hours") - covered_hours)
            .cast("int")
            .alias("missing_hours"),
            (F.sum("rows") - covered_hours).alias("stray_rows"),
            F.sum("null_rows").alias("null_quantile_rows"),
        )
        .withColumn(
            "whole_day", F.expr("horizon_ok AND missing_hours = 0 AND stray_rows = 0")
        )
    )


def assign_runs(days: DataFrame, stored_runs: DataFrame) -> DataFrame:
    """Assign a run ID and horizon to each series, ``model_version`` and ``forecast_date``.

    The latest stored run is reused if there is one. New runs get a deterministic, name-based UUID
    of the series, model and date, so a retried task or job generates the same ID.
    """
    latest_runs = get_latest_per_model_and_date(stored_runs)
    digest = F.md5(F.to_json(F.struct(*RERUN_KEYS)))
    new_id = F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-a$4-$5"
    )
    return days.join(
        latest_runs.selectExpr(*RERUN_KEYS, "run_id AS reused_run_id"),
        RERUN_KEYS,
        "left",
    ).withColumns(
        {
            "run_id": F.coalesce("reused_run_id", new_id),
            "horizon_start": clock.local_midnight("forecast_date"),
            "horizon_end": clock.next_local_midnight("forecast_date"),
        }
    )
