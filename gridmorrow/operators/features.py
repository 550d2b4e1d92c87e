"""Model features for whole local days. Training and serving share this code.

People use power by the clock, so load history is looked up by local clock hour and calendar day,
not by elapsed time. Every load feature of a day comes from earlier days' rows, which is why a day's
own load cannot leak into its features.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmorrow import settings
from gridmorrow.functions import clock
from gridmorrow.functions.decoding import finite_or_null
from gridmorrow.guards import ValidationResult, require_columns
from gridmorrow.operators import hourly
from gridmorrow.operators.days import (
    DAY_KEYS,
    day_overlaps_period,
    explode_date_range,
    explode_hours,
    aggregate_daily_arrays,
)
from gridmorrow.periods import Period, in_any_period
from gridmorrow.session import checkpointed, repartition_across_cores
from gridmorrow.settings import (
    FEATURE_KEYS,
    LABEL,
    LOOKBACK_DAYS,
    TIME_ZONE,
    WEATHER_FEATURES,
)

SLOTS_PER_DAY = 24
SATURDAY = 5


def with_clock_slots(daily_load: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Add ``slots``, the day's ``loads`` normalized to exactly 24 wall-clock hours.

    The repeated DST hour in autumn is the mean of its non-null loads. The skipped hour in spring is
    interpolated from the two adjacent hours and requires both. No other gaps are filled.
    """
    transition_hour = F.col("changed_hour")
    day_length = clock.hours_in_day("local_date", zone)

    def splice_transition_slot(slot_value: Column, resume_index: Column) -> Column:
        remaining_loads = F.slice(
            "loads", resume_index + 1, SLOTS_PER_DAY - 1 - transition_hour
        )
        return F.concat(
            F.slice("loads", 1, transition_hour), F.array(slot_value), remaining_loads
        )

    prev_load, current_load, next_load = (
        F.get("loads", transition_hour + offset) for offset in (-1, 0, 1)
    )
    slots = (
        F.when(transition_hour.isNull(), F.slice("loads", 1, SLOTS_PER_DAY))
        .when(
            day_length < SLOTS_PER_DAY,
            splice_transition_slot((prev_load + current_load) / 2, transition_hour),
        )
        .otherwise(
            splice_transition_slot(
                F.coalesce((current_load + next_load) / 2, current_load, next_load),
                transition_hour + 2,
            )
        )
    )
    with_transition = daily_load.withColumn(
        "changed_hour", clock.dst_transition_hour("local_date", zone)
    )
    return with_transition.withColumn("slots", slots)


def build_clock_slot_grid(readings: DataFrame) -> DataFrame:
    """Return one row per series, local day and clock hour, from the series' first reading through its last."""
    days = hourly.explode_span_days(hourly.get_hour_spans(readings)).join(
        hourly.aggregate_load_by_day(readings), DAY_KEYS, "left"
    )
    grid = with_clock_slots(days).withColumn("hour", F.explode(_clock_hours()))

    def is_boundary_day(boundary_column: str) -> Column:
        return F.col("local_date") == clock.local_date(boundary_column)

    hour = F.col("hour")
    is_before_span = is_boundary_day("first_hour") & (
        hour < clock.clock_hour("first_hour")
    )
    is_after_span = is_boundary_day("last_hour") & (
        hour > clock.clock_hour("last_hour")
    )
    transition_kind = F.when(
        clock.hours_in_day("local_date") < SLOTS_PER_DAY, "skipped"
    ).otherwise("repeated")
    return grid.filter(~is_before_span & ~is_after_span).select(
        *DAY_KEYS,
        "hour",
        F.when(hour == F.col("changed_hour"), transition_kind)
        .otherwise("normal")
        .alias("slot_kind"),
        F.get("slots", hour).alias("load_mw"),
    )


def nullify_non_finite_weather(weather: DataFrame) -> DataFrame:
    """Replace NaN and infinite weather values with null."""
    require_columns(
        weather, ("series_key", "observed_at", *WEATHER_FEATURES), "Weather"
    )
    return weather.withColumns(
        {name: finite_or_null(name) for name in WEATHER_FEATURES}
    )


def aggregate_weather_by_day(weather: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Return one row per series and local day, with an array of on-the-hour values for each weather feature."""
    hourly_weather = nullify_non_finite_weather(weather).filter(
        clock.is_whole_hour("observed_at")
    )
    return aggregate_daily_arrays(
        hourly_weather, zone=zone, **{name: f"max({name})" for name in WEATHER_FEATURES}
    )


def with_calendar_features(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add calendar features derived from ``local_date``. Monday is day 0.

    The holiday calendar is safe to broadcast: it has at most one row per date, regardless of the number of series.
    """
    holiday_lookup = F.broadcast(
        holidays.select(F.col("holiday_date").alias("local_date"), "holiday_name")
    )
    return days.join(holiday_lookup, "local_date", "left").withColumns(
        {
            "day_of_week": F.weekday("local_date"),
            "month": F.month("local_date"),
            "weekend": (F.weekday("local_date") >= SATURDAY).cast("int"),
            "is_holiday": F.col("holiday_name").isNotNull().cast("int"),
            "holiday_name": F.coalesce("holiday_name", F.lit(settings.NO_HOLIDAY)),
        }
    )


def explode_horizon_hours(days: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Explode each day into its 23, 24 or 25 hours, adding ``valid_at`` and the wall-clock ``hour``.

    Spark inlines the ``hour`` expression into every feature filter, so time zone conversion is limited to DST transition days.
    """
    is_regular_day = F.size("hour_starts") == SLOTS_PER_DAY
    hour = F.when(is_regular_day, F.col("elapsed")).otherwise(
        clock.clock_hour("valid_at", zone)
    )
    return (
        explode_hours(days, "valid_at", zone)
        .withColumn("hour", hour)
        .drop("hour_starts")
    )


def build_load_features(
    days: DataFrame,
    daily_load: DataFrame,
    zone: str = TIME_ZONE,
    for_writing: bool = False,
    checkpoint: bool = False,
) -> DataFrame:
    """Build the three load features and the label for every hour of the given days.

    The window runs over daily rows, 365 per series per year, regardless of reading frequency. ``for_writing``
    repartitions so that partitions are not coalesced by daily row size, since the write sorts 24 times as many rows.
    Set ``checkpoint`` when several steps reuse the result; it stores daily rows, as exploding them is cheaper than reading hourly rows.
    """
    history = with_clock_slots(daily_load, zone).select(*DAY_KEYS, "loads", "slots")
    series_window = Window.partitionBy("series_key").orderBy("day_number")
    null_slots = F.array_repeat(F.lit(None).cast("double"), SLOTS_PER_DAY)

    def get_lagged_slots(lag_days: int) -> Column:
        return F.coalesce(
            F.first("slots").over(series_window.rangeBetween(-lag_days, -lag_days)),
            null_slots,
        )

    all_days = days.withColumn("wanted", F.lit(True)).join(history, DAY_KEYS, "full")
    with_history = (
        (repartition_across_cores(all_days, "series_key") if for_writing else all_days)
        .withColumn("day_number", F.unix_date("local_date"))
        .withColumns(
            {
                "last_two_days": F.concat(get_lagged_slots(2), get_lagged_slots(1)),
                "last_week": get_lagged_slots(LOOKBACK_DAYS),
            }
        )
        .filter("wanted")
        .withColumn("sums_of_2", _add_shifted("last_two_days", 1))
        .withColumn("sums_of_4", _add_shifted("sums_of_2", 2))
        .withColumn("sums_of_8", _add_shifted("sums_of_4", 4))
        .select(*days.columns, "loads", "last_two_days", "last_week", "sums_of_8")
    )
    if checkpoint:
        with_history = checkpointed(with_history)
    # Null propagation is intended: the rolling mean must be null if any of its slots is null.
    rolling_sum_24h = F.expr(
        "get(sums_of_8, hour + 1) + get(sums_of_8, hour + 9) + get(sums_of_8, hour + 17)"
    )
    return explode_horizon_hours(with_history, zone).withColumns(
        {
            settings.LAG_1D: F.get("last_two_days", F.col("hour") + SLOTS_PER_DAY),
            settings.LAG_7D: F.get("last_week", "hour"),
            settings.MEAN_24: rolling_sum_24h / SLOTS_PER_DAY,
            LABEL: F.get("loads", "elapsed"),
        }
    )


def build_day_features(
    days: DataFrame,
    daily_load: DataFrame,
    holidays: DataFrame,
    weather: DataFrame | None = None,
    zone: str = TIME_ZONE,
    for_writing: bool = False,
    checkpoint: bool = False,
) -> DataFrame:
    """Build all features and the label for every hour of the given days. Missing values are null.

    The two weather columns are omitted if ``weather`` is not provided.
    """
    days = days.select(DAY_KEYS)
    weather_columns = []
    if weather is not None:
        days = days.join(aggregate_weather_by_day(weather, zone), DAY_KEYS, "left")
        weather_columns = [
            F.get(name, "elapsed").alias(name) for name in WEATHER_FEATURES
        ]
    hourly_df = build_load_features(
        with_calendar_features(days, holidays),
        daily_load,
        zone,
        for_writing,
        checkpoint,
    )
    return hourly_df.select(
        *FEATURE_KEYS,
        *settings.LOAD_FEATURES,
        *settings.CATEGORICAL_FEATURES,
        *weather_columns,
        LABEL,
    )


def find_eligible_days(spans: DataFrame, zone: str = TIME_ZONE) -> ValidationResult:
    """Return the days in each series' span with a full week of history, and reject series with no such day.

    A first day that starts after midnight does not count as history. The last day is included even if partial.
    """
    first_full_day = F.date_add(
        clock.local_date(clock.add_hours("first_hour", -1), zone), 1
    )
    start_date = F.date_add(first_full_day, LOOKBACK_DAYS)
    end_date = clock.local_date("last_hour", zone)
    rejected_series = spans.filter(start_date > end_date).withColumn(
        "reason", F.lit("no_day_after_first_week")
    )
    return ValidationResult(
        explode_date_range(spans, start_date, end_date).select(DAY_KEYS),
        rejected_series,
    )


def labeled_features(
    readings: DataFrame,
    holidays: DataFrame,
    weather: DataFrame | None = None,
    periods: Sequence[Period] = (),
    zone: str = TIME_ZONE,
    skipped_days: DataFrame | None = None,
    for_writing: bool = False,
    checkpoint: bool = False,
) -> ValidationResult:
    """Build features and labels for each series' eligible days, and reject series with no eligible day.

    If ``periods`` is given, only hours within them are built. ``skipped_days`` are always excluded. Readings
    are scanned once into daily rows, which also provide each series' time span.
    """
    daily_load = checkpointed(hourly.aggregate_load_by_day(readings, zone=zone))
    days, rejected_series = find_eligible_days(
        hourly.get_hour_spans_from_daily(daily_load), zone
    )
    if skipped_days is not None:
        days = days.join(skipped_days, DAY_KEYS, "left_anti")
    if periods:
        days = days.filter(
            reduce(or_, (day_overlaps_period(period, zone) for period in periods))
        )
    features_df = build_day_features(
        days, daily_load, holidays, weather, zone, for_writing, checkpoint
    )
    return ValidationResult(
        (
            features_df.filter(in_any_period(periods, "valid_at"))
            if periods
            else features_df
        ),
        rejected_series,
    )


def has_no_null(df: DataFrame, ignoring: tuple[str, ...] = ()) -> Column:
    """Return whether all feature and label columns present in ``df``, except ``ignoring``, are non-null."""
    required_columns = [
        name
        for name in (*settings.FEATURES, LABEL)
        if name in df.columns and name not in ignoring
    ]
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required_columns))


def split_complete_rows(df: DataFrame) -> ValidationResult:
    """Split ``df`` into complete rows and the keys of rejected rows, with their null columns listed in ``reason``."""
    is_complete = has_no_null(df)
    reason = F.concat_ws(
        ", ", *(F.when(F.col(name).isNull(), f"no {name}") for name in df.columns)
    )
    return ValidationResult(
        df.filter(is_complete),
        df.filter(~is_complete).select(*FEATURE_KEYS, reason.alias("reason")),
    )


def _add_shifted(array_column: str, offset: int) -> Column:
    """Add each element to the one ``offset`` positions later, so overlapping rolling sums can reuse partial sums."""
    return F.expr(
        f"transform({array_column}, (value, place) -> value + get({array_column}, place + {offset}))"
    )


def _clock_hours() -> Column:
    return F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))
