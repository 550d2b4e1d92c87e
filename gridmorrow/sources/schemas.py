"""Declared schemas of the input tables and of the tables that the jobs write."""

_LOAD_FEATURES = """
    load_lag_1d_same_clock_hour double, load_lag_7d_same_clock_hour double,
    load_mean_24_clock_hours_ending_1d_ago double"""
_FEATURES_AND_LABEL = f"""{_LOAD_FEATURES},
    hour int, day_of_week int, month int, weekend int, is_holiday int, holiday_name string,
    apparent_temperature double, dew_point_2m double, actual_load_mw double"""

INPUTS = {
    "load_series": """
        series_key string NOT NULL, latitude double NOT NULL, longitude double NOT NULL,
        train_start date NOT NULL""",
    "holiday_calendar": "holiday_date date NOT NULL, holiday_name string NOT NULL",
    "load_feed": """
        line_id bigint NOT NULL, fetch_id bigint NOT NULL, series_key string NOT NULL,
        fetched_at timestamp NOT NULL, window_start timestamp NOT NULL,
        window_end timestamp NOT NULL, time_text string, load_text string""",
    "weather_responses": """
        response_id bigint NOT NULL, series_key string NOT NULL, fetched_at timestamp NOT NULL,
        window_start timestamp NOT NULL, window_end timestamp NOT NULL,
        http_status int, body string""",
    "operator_forecasts": "series_key string NOT NULL, valid_at timestamp, forecast_mw double",
    "raw_load": """
        series_key string NOT NULL, observed_at timestamp NOT NULL, actual_load_mw double,
        source string NOT NULL, source_fetched_at timestamp NOT NULL""",
    "raw_weather": """
        series_key string NOT NULL, observed_at timestamp NOT NULL,
        apparent_temperature double, dew_point_2m double,
        source string NOT NULL, source_fetched_at timestamp NOT NULL""",
    "model_versions": """
        model_version string NOT NULL, series_key string NOT NULL, trained_at timestamp NOT NULL,
        artifact_uri string, training_start date, training_end date,
        training_rounds string, training_metrics string""",
    "model_bundles": "artifact_uri string NOT NULL, feature_names array<string> NOT NULL, adjustment_mw double",
    "model_trees": """
        artifact_uri string NOT NULL, model string NOT NULL, tree_no int NOT NULL,
        nodes array<struct<
            feature: string, threshold: double, categories: array<string>, yes_node: int, no_node: int, value: double
        >> NOT NULL""",
    "forecast_runs": """
        run_id string NOT NULL, series_key string NOT NULL, model_version string NOT NULL,
        forecast_date date NOT NULL, issued_at timestamp NOT NULL,
        horizon_start timestamp NOT NULL, horizon_end timestamp NOT NULL""",
    "forecast_values": """
        run_id string NOT NULL, valid_at timestamp NOT NULL, point_forecast_mw double NOT NULL,
        q10_forecast_mw double, q50_forecast_mw double, q90_forecast_mw double""",
    "reconciled_runs": """
        run_id string NOT NULL, valid_date date NOT NULL, computed_at timestamp NOT NULL""",
    "feature_frames": f"""
        dataset_id bigint NOT NULL, frame_name string NOT NULL, row_no int NOT NULL,
        feature_version string NOT NULL, valid_at timestamp, {_FEATURES_AND_LABEL}""",
}

# Raw rows carry the ID of their source line or response for lineage; it is null for seed rows.
RAW_LOAD = f"{INPUTS['raw_load']}, line_id bigint"
RAW_WEATHER = f"{INPUTS['raw_weather']}, response_id bigint"
REJECTED_LOAD_LINES = f"{INPUTS['load_feed']}, reason string"
REJECTED_WEATHER_RESPONSES = f"{INPUTS['weather_responses']}, reason string"
HOURLY_LOAD = """
    series_key string, observed_at timestamp, actual_load_mw double, valid_readings bigint,
    processing_version string"""
HOURLY_WEATHER = """
    series_key string, observed_at timestamp, apparent_temperature double, dew_point_2m double,
    processing_version string"""
FEATURES = f"feature_version string, series_key string, valid_at timestamp, {_FEATURES_AND_LABEL}"
FORECAST_VALUES = (
    f"{INPUTS['forecast_values']}, actual_load_mw double, actual_observed_at timestamp"
)
DAILY_METRICS = """
    run_id string, series_key string, valid_date date, evaluated_rows bigint,
    point_mae_mw double, point_mape_percent double,
    q10_pinball_loss double, q50_pinball_loss double, q90_pinball_loss double,
    interval_coverage double, computed_at timestamp"""
READY_LOAD_FEATURES = f"series_key string, valid_at timestamp, {_LOAD_FEATURES}"
FORECAST_READINESS = "series_key string, forecast_date date, run_id string, model_version string, reason string"
PUBLISHED_MODELS = """
    artifact_uri string, series_key string, model string, feature_names array<string>, adjustment_mw double,
    last_at timestamp, rounds int, constant double, category_scores string,
    features array<int>, thresholds array<double>, leaves array<double>"""
STREAMED_HOURLY_LOAD = """
    series_key string, observed_at timestamp, readings bigint, valid_readings bigint, actual_load_mw double"""
DAY_COMPLETENESS = """
    series_key string, local_date date, expected_hours int, present_hours int, complete boolean,
    available_at timestamp"""
LATEST_RUNS = """
    series_key string, forecast_date date, run_id string, model_version string, issued_at timestamp,
    run_count bigint, first_issued_at timestamp"""
