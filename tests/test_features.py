"""Tests for load, calendar and weather features, especially around DST transitions."""

from datetime import date, timedelta

import pytest

from gridmorrow.guards import DataQualityError
from gridmorrow.jobs import materialize
from gridmorrow.operators import features
from gridmorrow.periods import Period, to_instant
from gridmorrow.plans import features as queries
from gridmorrow.settings import (
    FEATURE_KEYS,
    FEATURES,
    LAG_1D,
    LAG_7D,
    LOAD_FEATURES,
    MEAN_24,
)
from gridmorrow.sources.store import Store
from tests.comparing import assert_same_table
from tests.samples import (
    AUTUMN,
    FORECAST_DAYS,
    NAN,
    SPRING,
    area,
    collect_column,
    instants,
    line,
    local,
    collect_as_dict,
    readings,
    collect_rows,
    weather,
)

WEEK = timedelta(days=7)
NEW_YEAR_HOLIDAYS = [{"holiday_date": date(2026, 1, 1), "holiday_name": "Year's Turn"}]


@pytest.fixture
def labeled(frame):
    """Return a function that builds labeled features from readings, keyed by timestamp."""

    def build_features(rows):
        result = features.labeled_features(
            frame("raw_load", rows), frame("holiday_calendar", NEW_YEAR_HOLIDAYS)
        )
        return {row["valid_at"]: row for row in collect_rows(result.accepted)}

    return build_features


def make_clock_hour_load(overrides: dict):
    """Build a load function that returns the local hour unless the timestamp has an override."""
    load_by_timestamp = {to_instant(time): load for time, load in overrides.items()}
    return lambda ts: load_by_timestamp.get(ts, float(local(ts).hour))


def test_lags_and_rolling_mean_for_linearly_increasing_load(labeled):
    hours = instants(date(2026, 1, 1), date(2026, 1, 10))
    rows = labeled(
        readings(date(2026, 1, 1), date(2026, 1, 10), lambda ts: float(hours.index(ts)))
    )
    assert list(rows) == hours[168:]
    assert [rows[hours[200]][name] for name in (*LOAD_FEATURES, "actual_load_mw")] == [
        176,
        32,
        164.5,
        200,
    ]


def test_repeated_dst_hour_is_averaged_in_history_but_keeps_separate_labels(labeled):
    repeated_hour_loads = {
        "2026-10-25T02:00+02:00": 100.0,
        "2026-10-25T02:00+01:00": 500.0,
    }
    rows = labeled(
        readings(
            AUTUMN - WEEK, AUTUMN + WEEK, make_clock_hour_load(repeated_hour_loads)
        )
    )
    first, second = (rows[to_instant(time)] for time in repeated_hour_loads)
    assert (first["actual_load_mw"], second["actual_load_mw"]) == (100, 500)
    assert all(first[name] == second[name] for name in (*LOAD_FEATURES, "hour"))
    assert (
        rows[to_instant("2026-10-26 02:00")][LAG_1D]
        == rows[to_instant("2026-11-01 02:00")][LAG_7D]
        == 300
    )
    assert rows[to_instant("2026-10-26 23:00")][MEAN_24] == pytest.approx(
        (276 - 2 + 300) / 24
    )
    assert rows[to_instant("2026-10-26 12:00")][LAG_1D] == 12


@pytest.mark.parametrize("after, slot", [(300.0, 200.0), (NAN, None)])
def test_interpolating_skipped_dst_hour_requires_both_adjacent_hours(
    labeled, after, slot
):
    rows = labeled(
        readings(
            SPRING - WEEK,
            SPRING + WEEK,
            make_clock_hour_load(
                {"2026-03-29 01:00": 100.0, "2026-03-29 03:00": after}
            ),
        )
    )
    assert (
        rows[to_instant("2026-03-30 02:00")][LAG_1D]
        == rows[to_instant("2026-04-05 02:00")][LAG_7D]
        == slot
    )
    assert [rows[ts]["hour"] for ts in instants(SPRING)] == [0, 1, *range(3, 24)]


def test_non_dst_gap_is_not_filled_and_nulls_exactly_24_rolling_means(labeled):
    rows = labeled(
        readings(
            date(2026, 1, 1),
            date(2026, 1, 11),
            make_clock_hour_load({"2026-01-08 05:00": None}),
        )
    )
    assert [ts for ts, row in rows.items() if row[LAG_1D] is None] == [
        to_instant("2026-01-09 05:00")
    ]
    null_mean_timestamps = [ts for ts, row in rows.items() if row[MEAN_24] is None]
    assert null_mean_timestamps == instants(date(2026, 1, 9), date(2026, 1, 10))[5:29]


def test_partial_first_day_is_excluded_from_history_and_partial_last_day_is_padded(
    labeled,
):
    rows = labeled(readings(date(2025, 12, 24), date(2026, 1, 1))[1:-20])
    assert list(rows) == instants(date(2026, 1, 1))
    assert [row["actual_load_mw"] for row in rows.values()] == [100] * 4 + [None] * 20
    calendar_features = {
        tuple(
            row[name]
            for name in (
                "day_of_week",
                "month",
                "weekend",
                "is_holiday",
                "holiday_name",
            )
        )
        for row in rows.values()
    }
    assert calendar_features == {(3, 1, 0, 1, "Year's Turn")}


def test_series_with_insufficient_history_are_reported(spark, inputs, store_dir):
    input_dir = inputs(raw_load=readings(date(2026, 1, 1), date(2026, 1, 7)))
    assert queries.labeled_features(spark, input_dir, store_dir).isEmpty()
    assert collect_column(
        Store(spark, input_dir, store_dir).last_report("series_too_short"), "series_key"
    ) == ["A"]


def test_same_day_load_does_not_leak_into_features(labeled):
    def build_features_with_load(future_load):
        rows = labeled(
            readings(
                AUTUMN - WEEK,
                AUTUMN + WEEK,
                lambda ts: future_load if local(ts).date() >= AUTUMN else ts.hour,
            )
        )
        return [rows[ts] | {"actual_load_mw": None} for ts in instants(AUTUMN)]

    assert build_features_with_load(1e6) == build_features_with_load(None)


def test_serving_features_equal_training_features(spark, tiny_inputs):
    columns = [*FEATURE_KEYS, *FEATURES]
    serving = (
        queries.forecast_day_features(spark, tiny_inputs, days=FORECAST_DAYS)
        .select(columns)
        .toArrow()
    )
    training = queries.labeled_features(spark, tiny_inputs).select(columns).toArrow()
    matched_serving = serving.join(training, list(FEATURE_KEYS), join_type="left semi")
    assert matched_serving.num_rows > 100
    assert_same_table(
        matched_serving,
        training.join(serving, list(FEATURE_KEYS), join_type="left semi"),
    )


def test_forecast_horizon_must_be_a_full_local_day(spark, tiny_inputs):
    with pytest.raises(ValueError, match="whole local day"):
        queries.forecast_day_features(spark, tiny_inputs, days=["2026-10-25T00:00Z"])


def test_materialization_is_idempotent_and_preserves_other_feature_versions(
    spark, inputs, store_dir
):
    first_day = date(2026, 9, 6)
    last_day = date(2026, 9, 20)
    input_dir = inputs(
        load_series=[area("A", date(2026, 9, 13))],
        raw_load=readings(first_day, last_day),
        raw_weather=weather(first_day, last_day),
    )
    summary_df = queries.materialize_features(spark, input_dir, store_dir)
    row_counts = collect_as_dict(
        summary_df,
        "series_key",
        "hourly_load_rows",
        "hourly_weather_rows",
        "complete_rows",
    )
    assert row_counts == {"A": (240, 72, 72)}

    store = Store(spark, input_dir, store_dir)
    store.features.upsert(store.features.read().replace("calendar_load_v1", "older"))
    tables = (store.features, store.hourly_load, store.hourly_weather)
    rows_before = [collect_rows(table.read()) for table in tables]
    rerun_summary_df = queries.materialize_features(
        spark, input_dir, store_dir, since="2026-09-14 12:00"
    )
    assert collect_column(rerun_summary_df, "complete_rows") == [36]
    assert [collect_rows(table.read()) for table in tables] == rows_before
    assert len(rows_before[0]) == 2 * 72


@pytest.mark.parametrize("since", ["2026-09-01 00:30", "2026-09-16"])
def test_materialization_rejects_invalid_bounds(spark, tiny_inputs, since):
    with pytest.raises(ValueError):
        queries.materialize_features(spark, tiny_inputs, since=since)


def test_incremental_refresh_matches_full_rebuild(spark, inputs, store_dir):
    feed = [
        line("2026-01-08T04:00", "340"),
        line("2026-01-09T04:00", "100.0"),
        line("2026-01-18T00:00", "1"),
    ]
    input_dir = inputs(
        raw_load=readings(date(2026, 1, 1), date(2026, 1, 16)), load_feed=feed
    )
    changes_df = queries.refresh_features_after_revisions(spark, input_dir, store_dir)
    assert collect_as_dict(
        changes_df.groupBy("change_kind").count(), "change_kind", "count"
    ) == {
        "update": 1 + 24 + 1,
        "insert": 48,
    }
    store = Store(spark, input_dir, store_dir)
    assert_same_table(
        materialize.read_stored_features(store).toArrow(),
        materialize.derive_features(store).accepted.toArrow(),
    )


def test_splits_are_configurable_and_enforced_in_strict_mode(spark, inputs):
    first_day = date(2026, 1, 1)
    last_day = date(2026, 1, 10)
    input_dir = inputs(
        raw_load=readings(first_day, last_day),
        raw_weather=weather(first_day, last_day)[:-1],
    )
    custom_splits = {
        "early": Period("2026-01-08", "2026-01-09"),
        "late": Period("2026-01-10", "2026-02-01"),
        "none": Period("2026-03-01"),
    }
    summary_df = queries.split_assignment(
        spark, input_dir, profiles={"own": custom_splits}
    )
    assert collect_as_dict(
        summary_df, "split_name", "row_count", "incomplete_rows", "passed"
    ) == {
        "early": (24, 0, True),
        "late": (24, 1, False),
        "none": (0, 0, False),
    }
    with pytest.raises(DataQualityError, match="null_values"):
        queries.split_assignment(
            spark, input_dir, profiles={"own": custom_splits}, strict=True
        )
    with pytest.raises(ValueError, match="does not start after"):
        queries.split_assignment(
            spark, input_dir, profiles={"own": dict(reversed(custom_splits.items()))}
        )
