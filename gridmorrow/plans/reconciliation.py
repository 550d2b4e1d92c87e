"""Queries that audit stored forecast runs, merge reruns and score completed days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.jobs import reconcile
from gridmorrow.operators import runs
from gridmorrow.operators.actuals import ACTUAL_COLUMNS, PINBALL_COLUMNS
from gridmorrow.periods import resolve_date
from gridmorrow.settings import FORECAST_COLUMNS
from gridmorrow.sources.store import Store


def forecast_run_audit(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Whether each stored run's horizon and values cover exactly one whole local day."""
    store = Store(spark, inputs_dir, store_dir)
    return runs.audit(store.forecast_runs.read(), store.forecast_values.read())


def unreconciled_runs(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Return the runs for completed days that have no metrics yet, with their queue positions."""
    store = Store(spark, inputs_dir, store_dir)
    return runs.build_reconciliation_queue(
        store.forecast_runs.read(), store.reconciled_runs(), resolve_date(today)
    )


def merge_forecast_reruns(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the reruns for each model and date into the latest run, keeping the latest value per hour."""
    return reconcile.merge_reruns(Store(spark, inputs_dir, store_dir))


def attach_actuals(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update all stored forecast values with hourly actuals, including those of superseded runs."""
    with_actuals_df = reconcile.attach_all_actuals(Store(spark, inputs_dir, store_dir))
    return with_actuals_df.select(
        "run_id", "valid_at", "series_key", *FORECAST_COLUMNS, *ACTUAL_COLUMNS
    )


def reconcile_oldest_run(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    today: date | None = None,
    model_version: str | None = None,
) -> DataFrame:
    """Backfill actuals for each series' oldest unreconciled day, score it and mark it reconciled."""
    store = Store(spark, inputs_dir, store_dir)
    scores_df = _fill_missing_series(
        store,
        reconcile.reconcile_oldest(store, resolve_date(today), model_version),
        status="nothing_to_reconcile",
    )
    return scores_df.drop(*PINBALL_COLUMNS)


def reconcile_given_date(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    forecast_date: date | None = None,
    model_version: str | None = None,
) -> DataFrame:
    """Backfill actuals and score each series' latest run for a date (default: yesterday), even if already scored."""
    store = Store(spark, inputs_dir, store_dir)
    scores_df = reconcile.reconcile_date(
        store, resolve_date(forecast_date, days_ago=1), model_version
    )
    return _fill_missing_series(store, scores_df, status="no_run").drop("forecast_date")


def reconcile_until_blocked(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    today: date | None = None,
    model_version: str | None = None,
) -> DataFrame:
    """Reconcile each series' pending days, oldest first, until it is up to date or a day fails."""
    store = Store(spark, inputs_dir, store_dir)
    pending_df = reconcile.open_runs(store, resolve_date(today), model_version)
    is_reconciled = F.col("status") == "reconciled"
    progress_df = (
        reconcile.reconcile_in_order(store, pending_df)
        .groupBy("series_key")
        .agg(
            F.count_if(is_reconciled).alias("reconciled_days"),
            F.max(F.when(~is_reconciled, F.col("status"))).alias("final_status"),
            F.max(F.when(~is_reconciled, F.col("forecast_date"))).alias("blocked_date"),
            F.sum("evaluated_rows").alias("evaluated_rows"),
            F.avg("point_mae_mw").alias("mean_daily_mae_mw"),
        )
    )
    counts_df = (
        pending_df.groupBy("series_key")
        .agg(F.count("*").alias("open_before"))
        .join(progress_df, "series_key")
    )
    summary_df = _fill_missing_series(
        store,
        counts_df,
        open_before=0,
        reconciled_days=0,
        evaluated_rows=0,
        final_status="nothing_to_reconcile",
    )
    return summary_df.selectExpr(
        "series_key",
        "open_before",
        "open_before - reconciled_days AS open_after",
        *progress_df.columns[1:]
    )


def reconcile_backlog(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Score all completed, unreconciled days in one batch and store their metrics. Failed days are reported."""
    return reconcile.reconcile_backlog(
        Store(spark, inputs_dir, store_dir), resolve_date(today)
    ).drop("computed_at")


def _fill_missing_series(
    store: Store, result_df: DataFrame, **defaults: object
) -> DataFrame:
    """Return one row for every series that has runs, filling missing results with ``defaults``."""
    series_df = store.forecast_runs.read().select("series_key").distinct()
    return series_df.join(result_df, "series_key", "left").fillna(defaults)
