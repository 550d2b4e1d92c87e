"""Inspect landed load and weather responses before they are merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridmorrow.guards import require_no_violations
from gridmorrow.operators import load_feed, weather_feed
from gridmorrow.session import checkpointed
from gridmorrow.settings import ALLOWED_WEATHER_LEADS, WEATHER_FEATURES
from gridmorrow.sources.store import Store


def decode_load_feed(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Decode the timestamp and value of each landed load line and flag whether it can be merged."""
    return load_feed.classify_lines(
        load_feed.decode(Store(spark, inputs_dir, store_dir).load_feed)
    )


def clean_load_readings(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Deduplicate readings by response and timestamp, quarantining malformed and conflicting lines."""
    store = Store(spark, inputs_dir, store_dir)
    lines = checkpointed(load_feed.decode(store.load_feed))
    readings = checkpointed(load_feed.aggregate_response_instants(lines))
    return store.admit(
        "unusable_load_lines", load_feed.clean_readings(lines, readings), strict
    )


def conflicting_readings(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return timestamps with conflicting values within a single load response, for manual review."""
    return load_feed.find_conflicts(
        load_feed.decode(Store(spark, inputs_dir, store_dir).load_feed)
    )


def hourly_load_from_feed(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Resample each response to hourly load over its requested window, rejecting invalid responses entirely."""
    store = Store(spark, inputs_dir, store_dir)
    readings = checkpointed(
        load_feed.aggregate_response_instants(load_feed.decode(store.load_feed)).drop(
            "line_count"
        )
    )
    return store.admit(
        "refused_load_responses", load_feed.resample_responses_hourly(readings), strict
    )


def load_revision_report(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize what merging the landed load would insert, update or set to null, per series and local day."""
    store = Store(spark, inputs_dir, store_dir)
    return load_feed.summarize_revisions(
        load_feed.get_latest_readings(load_feed.decode(store.load_feed)),
        store.raw_load.read(),
    )


def weather_response_audit(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate each landed weather response and report the reason for any failure."""
    validation_results = weather_feed.audit(
        weather_feed.judge(Store(spark, inputs_dir, store_dir).weather_responses)
    )
    if strict:
        require_no_violations(
            validation_results.filter("verdict != 'ok'"), "Unusable weather responses"
        )
    return validation_results


def clean_weather_responses(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Explode each valid weather response into hourly rows, flagging timestamps with conflicting values."""
    store = Store(spark, inputs_dir, store_dir)
    cleaning_result = weather_feed.clean_hours(
        weather_feed.judge(store.weather_responses.distinct())
    )
    hourly_weather = store.admit("unusable_weather", cleaning_result)
    if strict:
        require_no_violations(
            hourly_weather.filter("conflict"), "Conflicting weather values"
        )
    return hourly_weather


def weather_by_lead(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    leads: Sequence[int] = ALLOWED_WEATHER_LEADS,
) -> DataFrame:
    """Return the latest weather forecast at each lead time, to help choose which lead time to use."""
    validated_responses = weather_feed.judge(
        Store(spark, inputs_dir, store_dir).weather_responses, leads
    )
    return weather_feed.newest_forecasts(validated_responses).select(
        "series_key", "lead_days", "observed_at", *WEATHER_FEATURES
    )


def weather_lead_drift(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the mean absolute drift of the model's weather inputs, in degrees, at each longer lead time."""
    validated_responses = weather_feed.judge(
        Store(spark, inputs_dir, store_dir).weather_responses, ALLOWED_WEATHER_LEADS
    )
    return weather_feed.lead_drift(weather_feed.newest_forecasts(validated_responses))
