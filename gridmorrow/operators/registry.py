"""Model registry queries: the latest version per series and each version's JSON metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmorrow.functions import accuracy
from gridmorrow.functions.decoding import (
    json_integer,
    json_number,
    parse_json,
    with_columns_evaluated_once,
)
from gridmorrow.operators.ranking import max_row_per_key
from gridmorrow.settings import LABEL, MODELS, QUANTILES

VERSION_KEYS = ["model_version", "series_key"]
JSON_OBJECT_SCHEMA = "map<string, variant>"
# Splits whose point MAPE is used as a version's registered accuracy, in order of preference.
ACCURACY_SPLITS = ("test", "production_calibration")


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per series, with no fallback to an older one if its artifact URI is missing."""
    metadata = versions.select(
        "series_key",
        "model_version",
        "trained_at",
        "artifact_uri",
        "training_start",
        "training_end",
    )
    latest = max_row_per_key(
        metadata,
        ["series_key"],
        ["trained_at", "model_version"],
        F.count("*").alias("version_count"),
    )
    return latest.withColumn("servable", F.expr("coalesce(artifact_uri, '') != ''"))


def parse_boosting_rounds(versions: DataFrame) -> DataFrame:
    """Parse each version's four boosting round counts and flag whether they are usable for a refit."""
    quantile_fields = ", ".join(f"`{level}`: variant" for level in QUANTILES.values())
    parsed = with_columns_evaluated_once(
        versions,
        saved=parse_json(
            F.col("training_rounds"),
            f"struct<point: variant, quantile: struct<{quantile_fields}>>",
        ),
    )
    paths = {"point": "saved.point"} | {
        name: f"saved.quantile.`{level}`" for name, level in QUANTILES.items()
    }
    counts = parsed.select(
        *VERSION_KEYS,
        *(
            json_integer(F.col(path)).alias(f"{model}_rounds")
            for model, path in paths.items()
        ),
    )
    return counts.withColumn(
        "usable",
        F.expr(" AND ".join(f"coalesce({model}_rounds, 0) > 0" for model in MODELS)),
    )


def flatten_metrics(versions: DataFrame) -> DataFrame:
    """Flatten each split's top-level numeric metrics into one row per metric, named ``<split>_<entry>``."""
    raw_json = F.col("training_metrics")
    valid_json = F.when(parse_json(raw_json, JSON_OBJECT_SCHEMA).isNotNull(), raw_json)
    # Parsing as variants distinguishes objects from strings containing JSON; parsing as strings preserves key names.
    objects = F.map_filter(
        F.from_json(valid_json, JSON_OBJECT_SCHEMA),
        lambda _, value: value.try_cast(JSON_OBJECT_SCHEMA).isNotNull(),
    )
    splits = with_columns_evaluated_once(
        versions,
        split_names=F.map_keys(objects),
        split_texts=F.from_json(raw_json, "map<string, string>"),
    )
    entries = F.from_json(F.col("split_texts")[F.col("split_name")], JSON_OBJECT_SCHEMA)
    return (
        splits.withColumn("split_name", F.explode("split_names"))
        .select("*", F.explode(entries).alias("entry_name", "entry"))
        .select(
            "model_version",
            "split_name",
            "entry_name",
            "series_key",
            F.concat_ws("_", "split_name", "entry_name").alias("metric_name"),
            json_number(F.col("entry")).alias("metric_value"),
        )
        .filter("metric_value IS NOT NULL")
    )


def accuracy_drift(versions: DataFrame, scored: DataFrame) -> DataFrame:
    """Compare each version's MAPE on the hours after training with its registered MAPE.

    ``scored`` must include the version's ``trained_at``, which is cheaper to join to runs than to hourly rows.
    """
    split_fields = ", ".join(
        f"{split}: struct<point: struct<mape_percent: variant>>"
        for split in ACCURACY_SPLITS
    )
    parsed = with_columns_evaluated_once(
        versions, saved=parse_json(F.col("training_metrics"), f"struct<{split_fields}>")
    )
    registered_mape = F.coalesce(
        *(
            json_number(F.col(f"saved.{split}.point.mape_percent"))
            for split in ACCURACY_SPLITS
        )
    )
    live_metrics = (
        scored.filter(f"valid_at >= trained_at AND {LABEL} != 0")
        .groupBy("model_version")
        .agg(
            F.count("*").alias("live_rows"),
            accuracy.mape_of_nonzero("point_forecast_mw").alias("live_mape_percent"),
        )
    )
    return (
        parsed.select(*VERSION_KEYS, registered_mape.alias("registered_mape_percent"))
        .join(live_metrics, "model_version", "left")
        .fillna(0, ["live_rows"])
        .withColumn(
            "drift_points", F.expr("live_mape_percent - registered_mape_percent")
        )
    )
