"""DuckDB reference SQL for the model registry queries."""

from gridmorrow.plans.shared_sql import SCORED_LATEST_RUNS_PER_MODEL, mape_of_nonzero

_PARSED_VERSIONS = """versions AS (
    SELECT *, CASE WHEN json_valid(training_rounds) THEN training_rounds END AS rounds,
        CASE WHEN json_valid(training_metrics) THEN training_metrics END AS metrics
    FROM model_versions)"""


def _extract_rounds(path: str) -> str:
    is_integer = f"json_type(rounds, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(rounds ->> '{path}' AS INT) END"


def _json_to_double(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN ({value})::DOUBLE END"


LATEST_MODEL_VERSION = """
SELECT series_key, model_version, trained_at, artifact_uri, training_start, training_end,
    count(*) OVER (PARTITION BY series_key) AS version_count, coalesce(length(artifact_uri) > 0, false) AS servable
FROM model_versions
QUALIFY row_number() OVER (PARTITION BY series_key ORDER BY trained_at DESC, model_version DESC) = 1"""

SAVED_ROUNDS_CHECK = f"""WITH {_PARSED_VERSIONS}
SELECT model_version, series_key, {_extract_rounds("$.point")} AS point_rounds,
    {_extract_rounds('$.quantile."0.1"')} AS q10_rounds, {_extract_rounds('$.quantile."0.5"')} AS q50_rounds,
    {_extract_rounds('$.quantile."0.9"')} AS q90_rounds,
    coalesce(point_rounds > 0 AND q10_rounds > 0 AND q50_rounds > 0 AND q90_rounds > 0, false) AS usable
FROM versions"""

REGISTRY_METRICS_FLAT = f"""WITH {_PARSED_VERSIONS}, splits AS (
    SELECT model_version, series_key, unnest(json_keys(metrics)) AS split_name, unnest(metrics -> '$.*') AS entries
    FROM versions WHERE json_type(metrics) = 'OBJECT'
), entries AS (
    SELECT *, unnest(json_keys(entries)) AS entry_name, unnest(entries -> '$.*') AS entry
    FROM splits WHERE json_type(entries) = 'OBJECT')
SELECT model_version, split_name, entry_name, series_key, split_name || '_' || entry_name AS metric_name,
    {_json_to_double("entry")} AS metric_value
FROM entries WHERE metric_value IS NOT NULL"""

REGISTERED_VS_LIVE_ACCURACY = f"""WITH {_PARSED_VERSIONS}, {SCORED_LATEST_RUNS_PER_MODEL}, live AS (
    SELECT model_version, count(*) AS found, {mape_of_nonzero("point_forecast_mw")} AS live_mape_percent
    FROM scored JOIN model_versions USING (model_version)
    WHERE valid_at >= trained_at AND actual_load_mw <> 0 GROUP BY ALL)
SELECT model_version, series_key,
    coalesce({_json_to_double("metrics -> '$.test.point.mape_percent'")},
        {_json_to_double("metrics -> '$.production_calibration.point.mape_percent'")}) AS registered_mape_percent,
    coalesce(found, 0) AS live_rows, live_mape_percent, live_mape_percent - registered_mape_percent AS drift_points
FROM versions LEFT JOIN live USING (model_version)"""
