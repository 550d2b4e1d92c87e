"""Constants shared by all pipeline stages: time zone, versions, column names and quantile levels."""

from datetime import date

TIME_ZONE = "Europe/Amsterdam"

# Stored with derived rows and saved models, so that old and new definitions are never mixed.
PROCESSING_VERSION = "hourly_mean_v1"
FEATURE_VERSION = "calendar_load_v1"

# Local days of load history required to compute one day's features.
LOOKBACK_DAYS = 7
# Exclusive end date (local) of the training and test archive.
ARCHIVE_END = date(2026, 9, 16)
# Maximum number of days per source request.
REQUEST_DAYS = 14

# Weather forecast lead time in days. Two days is the shortest lead time that is always published
# before the midnight at which a 25-hour day is forecast.
WEATHER_LEAD_DAYS = 2
ALLOWED_WEATHER_LEADS = (2, 3, 4, 5, 6, 7)

# Feature table columns.
FEATURE_KEYS = ("series_key", "valid_at")
LAG_1D = "load_lag_1d_same_clock_hour"
LAG_7D = "load_lag_7d_same_clock_hour"
MEAN_24 = "load_mean_24_clock_hours_ending_1d_ago"
LOAD_FEATURES = (LAG_1D, LAG_7D, MEAN_24)
CATEGORICAL_FEATURES = (
    "hour",
    "day_of_week",
    "month",
    "weekend",
    "is_holiday",
    "holiday_name",
)
WEATHER_FEATURES = ("apparent_temperature", "dew_point_2m")
FEATURES = (*LOAD_FEATURES, *CATEGORICAL_FEATURES, *WEATHER_FEATURES)
LABEL = "actual_load_mw"

# Inclusive (min, max) range of each calendar feature, and the holiday name used for non-holidays.
CATEGORY_RANGES = {
    "hour": (0, 23),
    "day_of_week": (0, 6),
    "month": (1, 12),
    "weekend": (0, 1),
    "is_holiday": (0, 1),
}
NO_HOLIDAY = "none"

# The models in a bundle, and the target coverage of the q10 to q90 prediction interval.
QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9}
MODELS = ("point", *QUANTILES)
FORECAST_COLUMNS = tuple(f"{model}_forecast_mw" for model in MODELS)
TARGET_COVERAGE = 0.8
