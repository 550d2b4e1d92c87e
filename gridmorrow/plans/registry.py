"""Model registry queries."""

from pyspark.sql import DataFrame, SparkSession

from gridmorrow.jobs import registered
from gridmorrow.operators import registry, runs
from gridmorrow.plans.accuracy import scored
from gridmorrow.sources.store import Store


def latest_model_version(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each series' latest registered model and whether it can be served."""
    return registry.get_latest_versions(
        Store(spark, inputs_dir, store_dir).model_versions.read()
    )


def saved_rounds_check(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each registered model's saved boosting rounds and whether they are valid for a refit."""
    return registry.parse_boosting_rounds(
        Store(spark, inputs_dir, store_dir).model_versions.read()
    )


def registry_metrics_flat(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten each registered model's training metrics into named scalars for experiment tracking."""
    return registry.flatten_metrics(
        Store(spark, inputs_dir, store_dir).model_versions.read()
    )


def registered_vs_live_accuracy(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare each model's live accuracy since training with the accuracy recorded at registration."""
    store = Store(spark, inputs_dir, store_dir)
    versions_df = store.model_versions.read()
    latest_runs_df = runs.get_latest_per_model_and_date(store.forecast_runs.read())
    with_trained_at_df = latest_runs_df.join(
        versions_df.select("model_version", "trained_at"), "model_version"
    )
    return registry.accuracy_drift(versions_df, scored(store, with_trained_at_df))


def evaluate_registered_bundles(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load every registered bundle, tell why any cannot be served, and score the others since their training."""
    return registered.evaluate(Store(spark, inputs_dir, store_dir), strict)
