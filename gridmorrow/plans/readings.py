"""Export stored readings, resample them to hourly averages and detect gaps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.functions.decoding import finite_or_null
from gridmorrow.jobs.comparison import operator_forecasts
from gridmorrow.operators import completeness, hourly, operator_forecast
from gridmorrow.operators.days import DAY_KEYS, explode_date_range
from gridmorrow.operators.ranking import add_row_number_by_time
from gridmorrow.operators.splits import HISTORICAL_SPLITS
from gridmorrow.periods import Bound, Period, resolve_date
from gridmorrow.session import checkpointed
from gridmorrow.settings import LABEL, LOOKBACK_DAYS, TIME_ZONE
from gridmorrow.sources.store import READING_KEYS, Store

VALIDATION = HISTORICAL_SPLITS["val"]


def export_load_window(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    start: Bound | None = VALIDATION.start,
    end: Bound | None = VALIDATION.end,
    time_zone: str = TIME_ZONE,
) -> DataFrame:
    """Return the stored readings in a time window at source resolution, with row numbers and local timestamps."""
    readings = Store(spark, inputs_dir, store_dir).raw_load.read(
        Period(start, end, time_zone)
    )
    return add_row_number_by_time(readings, "observed_at", "reading_no").select(
        *READING_KEYS,
        "reading_no",
        clock.format_local_time("observed_at", time_zone).alias("local_time"),
        finite_or_null(LABEL).alias(LABEL),
    )


def hourly_load(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    start: Bound | None = None,
    end: Bound | None = None,
) -> DataFrame:
    """Average readings of any frequency by UTC hour, keeping empty hours as nulls."""
    period = Period(start, end)
    return hourly.hourly_load(
        Store(spark, inputs_dir, store_dir).raw_load.read(period), period
    )


def hourly_operator_forecast(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    column: str = "forecast_mw",
    strict: bool = False,
) -> DataFrame:
    """Aggregate the grid operator's forecast by hour, quarantining rows with missing timestamps or conflicts."""
    store = Store(spark, inputs_dir, store_dir)
    forecasts = operator_forecasts(store, column)
    deduplicated_df = checkpointed(operator_forecast.deduplicate_instants(forecasts))
    return store.admit(
        "unusable_operator_forecasts",
        operator_forecast.hourly_forecast(forecasts, deduplicated_df),
        strict,
    )


def incomplete_days(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Find past local days with incomplete hourly load and flag where each series' backfill must start."""
    store = Store(spark, inputs_dir, store_dir)
    today = resolve_date(today)
    days = explode_date_range(
        store.series,
        F.date_sub("train_start", LOOKBACK_DAYS),
        F.date_sub(F.lit(today), 1),
    )
    return completeness.incomplete_days(
        days.select(DAY_KEYS), store.raw_load.read(Period(end=today))
    )


def load_outages(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find ranges of consecutive hours with no valid reading."""
    return hourly.find_outages(Store(spark, inputs_dir, store_dir).raw_load.read())


def actuals_settling_time(
    spark: SparkSession, inputs_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize each series' delay until a day's actuals are complete, to show when reconciliation can succeed."""
    return completeness.settling_times(
        Store(spark, inputs_dir, store_dir).raw_load.read()
    )


def weather_gaps_by_day(
    spark: SparkSession,
    inputs_dir: str,
    store_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Find forecast days through today for which the stored weather has missing or invalid hours."""
    store = Store(spark, inputs_dir, store_dir)
    return completeness.weather_gaps(
        explode_date_range(
            store.series, F.col("train_start"), F.lit(resolve_date(today))
        ),
        store.raw_weather.read(),
    )
