"""Storage for the tables and reports that the jobs maintain, under a single root directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from gridmorrow.guards import ValidationResult, require_no_violations
from gridmorrow.session import scratch_folder, repartition_across_cores
from gridmorrow.sources import schemas
from gridmorrow.sources.files import VersionedDirectory, file_count
from gridmorrow.sources.holidays import dutch_holidays
from gridmorrow.sources.inputs import InputTables
from gridmorrow.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

READING_KEYS = ("series_key", "observed_at")
# Streaming sink tables, each defined as (schema, key columns, time column).
STREAM_TABLES = {
    "streamed_hourly_load": (schemas.STREAMED_HOURLY_LOAD, READING_KEYS, "observed_at"),
    "day_completeness": (
        schemas.DAY_COMPLETENESS,
        ("series_key", "local_date"),
        "local_date",
    ),
    "shown_runs": (
        schemas.LATEST_RUNS,
        ("series_key", "forecast_date"),
        "forecast_date",
    ),
    "ready_load_features": (
        schemas.READY_LOAD_FEATURES,
        ("series_key", "valid_at"),
        "valid_at",
    ),
    "forecast_readiness": (
        schemas.FORECAST_READINESS,
        ("series_key", "forecast_date"),
        "forecast_date",
    ),
}
COMPACTABLE_TABLES = (
    "raw_load",
    "raw_weather",
    "rejected_load_lines",
    "rejected_weather_responses",
    "hourly_load",
    "hourly_weather",
    "features",
    "model_versions",
    "forecast_runs",
    "forecast_values",
    "daily_metrics",
    "published_models",
    *STREAM_TABLES,
)


class Store:
    """A writable storage layer over a directory of read-only input tables.

    If ``seeded`` is true, each table uses the input table of the same name, if any, as its initial
    contents. Inputs are never modified or copied. If ``folder`` is omitted, the store uses a new
    scratch directory on the cluster's shared storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs_dir: str,
        folder: str | None = None,
        seeded: bool = True,
    ):
        self.spark = spark
        self.inputs = InputTables(spark, inputs_dir)
        self.folder = (
            str(folder).rstrip("/") if folder else scratch_folder(spark, "store")
        )
        self._seeded = seeded

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        time_column: str | None = None,
        *partitions: str,
    ) -> KeyedTable:
        @cache
        def load_seed() -> DataFrame | None:
            should_seed = (
                self._seeded and name in schemas.INPUTS and self.inputs.has(name)
            )
            return self.inputs.read(name) if should_seed else None

        return KeyedTable(
            self.spark,
            f"{self.folder}/tables/{name}",
            schema,
            keys,
            time_column,
            load_seed,
            partitions,
        )

    def named(self, name: str) -> KeyedTable:
        """Look up one of the ``COMPACTABLE_TABLES`` by name."""
        return (
            self.table(name, *STREAM_TABLES[name])
            if name in STREAM_TABLES
            else getattr(self, name)
        )

    @cached_property
    def series(self) -> DataFrame:
        return self.inputs.read("load_series")

    @cached_property
    def holidays(self) -> DataFrame:
        """The input holiday calendar, falling back to Dutch holidays if none is provided."""
        has_calendar = self.inputs.has("holiday_calendar")
        return (
            self.inputs.read("holiday_calendar")
            if has_calendar
            else dutch_holidays(self.spark)
        )

    @cached_property
    def load_feed(self) -> DataFrame:
        return self._landed("load_feed")

    @cached_property
    def weather_responses(self) -> DataFrame:
        return self._landed("weather_responses")

    @cached_property
    def raw_load(self) -> KeyedTable:
        return self.table("raw_load", schemas.RAW_LOAD, READING_KEYS, "observed_at")

    @cached_property
    def raw_weather(self) -> KeyedTable:
        return self.table(
            "raw_weather", schemas.RAW_WEATHER, READING_KEYS, "observed_at"
        )

    @cached_property
    def rejected_load_lines(self) -> KeyedTable:
        return self.table(
            "rejected_load_lines",
            schemas.REJECTED_LOAD_LINES,
            ["line_id"],
            "fetched_at",
        )

    @cached_property
    def rejected_weather_responses(self) -> KeyedTable:
        schema = schemas.REJECTED_WEATHER_RESPONSES
        return self.table(
            "rejected_weather_responses", schema, ["response_id"], "fetched_at"
        )

    @cached_property
    def hourly_load(self) -> KeyedTable:
        return self.table(
            "hourly_load", schemas.HOURLY_LOAD, READING_KEYS, "observed_at"
        )

    @cached_property
    def hourly_weather(self) -> KeyedTable:
        return self.table(
            "hourly_weather", schemas.HOURLY_WEATHER, READING_KEYS, "observed_at"
        )

    @cached_property
    def features(self) -> KeyedTable:
        keys = ["feature_version", "series_key", "valid_at"]
        return self.table(
            "features", schemas.FEATURES, keys, "valid_at", "feature_version"
        )

    @cached_property
    def model_versions(self) -> KeyedTable:
        return self.table(
            "model_versions", schemas.INPUTS["model_versions"], ["model_version"]
        )

    @cached_property
    def model_bundles(self) -> KeyedTable:
        return self.table(
            "model_bundles", schemas.INPUTS["model_bundles"], ["artifact_uri"]
        )

    @cached_property
    def model_trees(self) -> KeyedTable:
        return self.table(
            "model_trees",
            schemas.INPUTS["model_trees"],
            ["artifact_uri", "model", "tree_no"],
        )

    @cached_property
    def published_models(self) -> KeyedTable:
        keys = ["artifact_uri", "series_key", "model"]
        return self.table("published_models", schemas.PUBLISHED_MODELS, keys, "last_at")

    @cached_property
    def forecast_runs(self) -> KeyedTable:
        return self.table(
            "forecast_runs",
            schemas.INPUTS["forecast_runs"],
            ["run_id"],
            "forecast_date",
        )

    @cached_property
    def forecast_values(self) -> KeyedTable:
        return self.table(
            "forecast_values",
            schemas.FORECAST_VALUES,
            ["run_id", "valid_at"],
            "valid_at",
        )

    @cached_property
    def daily_metrics(self) -> KeyedTable:
        return self.table(
            "daily_metrics",
            schemas.DAILY_METRICS,
            ["run_id", "valid_date"],
            "valid_date",
        )

    def runs_scored_elsewhere(self) -> DataFrame:
        """Return the IDs of runs that were reconciled before this store was created."""
        reconciled_table = self.table(
            "reconciled_runs",
            schemas.INPUTS["reconciled_runs"],
            ["run_id", "valid_date"],
        )
        return reconciled_table.read().select("run_id")

    def reconciled_runs(self) -> DataFrame:
        """Return the IDs of all reconciled runs. The result may contain duplicates."""
        return self.runs_scored_elsewhere().union(
            self.daily_metrics.read().select("run_id")
        )

    def model_folder(
        self, model_type: str, override_dir: str | None = None
    ) -> VersionedDirectory:
        """Return the store's directory for ``model_type``, or ``override_dir`` if provided."""
        return VersionedDirectory(
            self.spark, str(override_dir or f"{self.folder}/models/{model_type}")
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version of the report and return the saved rows."""
        path = self._editions(name).write(df)
        log.info("Report %s is in %s", name, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def last_report(self, name: str) -> DataFrame | None:
        path = self._editions(name).newest()
        return self.spark.read.parquet(path) if path else None

    def admit(
        self, name: str, validation: ValidationResult, strict: bool = False
    ) -> DataFrame:
        """Write rejected rows to a report and return accepted rows. If ``strict``, raise on any rejected row."""
        rejected_df = self.report(name, validation.rejected)
        if strict:
            subject = name.replace("_", " ").capitalize()
            require_no_violations(
                rejected_df, f"{subject}, all listed in {self._editions(name).newest()}"
            )
        return validation.accepted

    def once(self, name: str, run_stage: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's existing report, or run the stage and save its output if there is none."""
        existing_df = self.last_report(name)
        return self.report(name, run_stage()) if existing_df is None else existing_df

    def _landed(self, table: str) -> DataFrame:
        """Read a landing table, repartitioning if it has few files because parsing costs more than a shuffle."""
        df, (path, _) = self.inputs.read(table), self.inputs.locate(table)
        return (
            repartition_across_cores(df)
            if file_count(self.spark, path) < self.spark.sparkContext.defaultParallelism
            else df
        )

    def _editions(self, name: str) -> VersionedDirectory:
        return VersionedDirectory(self.spark, f"{self.folder}/reports/{name}")
