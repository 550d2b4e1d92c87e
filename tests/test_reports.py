"""Test reports against small sample datasets with manually calculated expected results."""

from datetime import date, timedelta

import pytest

from gridmorrow.periods import resolve_date, to_instant
from gridmorrow.plans import dashboard, feeds, ingestion, intervals, reconciliation
from gridmorrow.plans.readings import actuals_settling_time, weather_gaps_by_day
from gridmorrow.sources.store import Store
from tests.samples import (
    AUTUMN,
    FETCHED_AT,
    HOUR,
    NAN,
    area,
    instants,
    line,
    collect_as_dict,
    make_weather_payload,
    reading,
    readings,
    make_response,
    collect_rows,
    run,
    values,
    weather,
)

AT = instants(AUTUMN)
MONDAY = AUTUMN + timedelta(days=1)


@pytest.fixture
def two_days(inputs) -> str:
    """Create inputs for a reconciled day, whose rerun is the latest issued run, and the unreconciled next day."""
    return inputs(
        load_series=[area("A"), area("B")],
        raw_load=readings(AUTUMN, MONDAY),
        forecast_runs=[
            run("old", AUTUMN),
            run("rerun", AUTUMN, model="m2", minutes_later=3_000),
            run("open", MONDAY),
        ],
        forecast_values=[
            *values("old", AUTUMN, 1.0),
            *values("rerun", AUTUMN, 90.0),
            *values("open", MONDAY, 50.0),
        ],
        reconciled_runs=[
            {"run_id": "rerun", "valid_date": AUTUMN, "computed_at": FETCHED_AT}
        ],
    )


def test_header_shows_latest_issued_run(spark, two_days):
    columns = (
        "model_version",
        "forecast_date",
        "shown_days",
        "total_rows",
        "actual_rows",
    )
    result = collect_as_dict(
        dashboard.dashboard_header(spark, two_days), "series_key", *columns
    )
    assert result == {"A": ("m2", AUTUMN, 2, 49, 25), "B": (None, None, 0, 0, 0)}


def test_chart_bounds_pad_forecasts_and_reconciled_actuals(spark, two_days):
    def get_bounds(today: date) -> dict:
        columns = (
            "point_rows",
            "axis_min_mw",
            "axis_max_mw",
            "metric_days",
            "max_mape_percent",
        )
        return collect_as_dict(
            dashboard.dashboard_chart_bounds(spark, two_days, today=today),
            "range_name",
            *columns,
        )

    result = get_bounds(MONDAY)
    assert result["today"] == pytest.approx((24, 49, 51, 0, 1))
    assert result["yesterday"] == pytest.approx((25, 88.2, 102, 1, 10))
    assert result["all"] == pytest.approx((49, 49, 102, 1, 10))
    assert get_bounds(date(2026, 12, 1))["7"] == pytest.approx((0, 0, 1.02, 0, 1))


def test_attach_actuals_is_idempotent(spark, two_days, store_dir):
    first, second = (
        collect_rows(reconciliation.attach_actuals(spark, two_days, store_dir))
        for _ in range(2)
    )
    assert first == second and {row["actual_load_mw"] for row in second} == {100.0}
    assert (
        Store(spark, two_days, store_dir).forecast_values.read().count() == 25 + 25 + 24
    )


def test_audit_detects_short_horizons_and_missing_and_unexpected_hours(spark, inputs):
    faulty_rows = [
        *values("faulty", AUTUMN)[2:],
        values("faulty", MONDAY)[0] | {"q50_forecast_mw": None},
    ]
    input_dir = inputs(
        forecast_runs=[
            run("whole", AUTUMN),
            run("faulty", AUTUMN),
            run("empty", AUTUMN) | {"horizon_end": AT[24]},
        ],
        forecast_values=[*values("whole", AUTUMN), *faulty_rows],
    )
    columns = (
        "horizon_ok",
        "missing_hours",
        "stray_rows",
        "null_quantile_rows",
        "whole_day",
    )
    assert collect_as_dict(
        reconciliation.forecast_run_audit(spark, input_dir), "run_id", *columns
    ) == {
        "whole": (True, 0, 0, 0, True),
        "faulty": (True, 2, 1, 1, False),
        "empty": (False, 25, 0, 0, False),
    }


def test_frozen_adjustment_includes_out_of_horizon_calibration_rows(spark, inputs):
    # The prediction interval is 70 to 110. The calibration scores are 0, 1, 2 and 5; the fourth is the adjustment.
    calibration_rows = [
        *values("early", date(2026, 7, 1))[:3],
        values("early", date(2026, 5, 1))[0],
    ]
    test_rows = values("late", AUTUMN)[:4]
    loads = (100.0, 111.0, 68.0, 115.0, 90.0, 115.0, 66.0, 116.0)
    input_dir = inputs(
        forecast_runs=[run("early", date(2026, 7, 1)), run("late", AUTUMN)],
        forecast_values=calibration_rows + test_rows,
        raw_load=[
            reading(row["valid_at"], load)
            for row, load in zip(calibration_rows + test_rows, loads)
        ],
    )
    columns = "adjustment_mw", "test_rows", "raw_coverage", "coverage", "mean_width_mw"
    result = collect_as_dict(
        intervals.frozen_interval_test(spark, input_dir), "series_key", *columns
    )
    assert result == {"A": (5, 4, 0.25, 0.75, 50)}


def test_revision_report_assigns_each_deduplicated_row_one_category(spark, inputs):
    input_dir = inputs(
        raw_load=[
            reading(timestamp, load)
            for timestamp, load in zip(AT, (NAN, 1.0, 1.0, 1.0, None))
        ],
        load_feed=[
            *map(line, AT, ("2", "x", "4.5", "1.0", None, "3")),
            line(AT[2], "9", minutes_later=-1),
        ],
    )
    columns = "inserted", "filled", "erased", "revised", "unchanged", "max_revision_mw"
    assert collect_as_dict(
        feeds.load_revision_report(spark, input_dir), "local_date", *columns
    ) == {AUTUMN: (1, 1, 1, 1, 2, 3.5)}


def test_load_requests_are_split_at_local_midnight(spark, inputs):
    input_dir = inputs(
        load_series=[area("A", date(2026, 3, 30)), area("too young", date(2026, 9, 16))]
    )
    plan = collect_as_dict(
        ingestion.load_request_plan(spark, input_dir),
        "chunk_no",
        "window_start",
        "window_hours",
    )
    assert (plan[1], plan[2]) == (
        (to_instant("2026-03-23"), 335),
        (to_instant("2026-04-06"), 336),
    )
    assert len(plan) == 13 and plan[13] == (to_instant("2026-09-07"), 9 * 24)


def test_off_hour_weather_rows_do_not_fill_gaps(spark, inputs):
    rows = weather(AUTUMN, MONDAY)
    rows[2]["observed_at"] += HOUR / 2
    rows[3]["dew_point_2m"] = NAN
    gaps_df = weather_gaps_by_day(
        spark, inputs(load_series=[area("A", AUTUMN)], raw_weather=rows), today=MONDAY
    )
    columns = "expected_hours", "absent_hours", "invalid_hours", "off_hour_rows"
    assert collect_as_dict(gaps_df, "local_date", *columns) == {AUTUMN: (25, 1, 1, 1)}


def test_today_defaults_to_current_date(spark, inputs):
    yesterday = resolve_date(None, days_ago=1)
    gaps_df = weather_gaps_by_day(
        spark, inputs(load_series=[area("A", yesterday)], raw_weather=[])
    )
    assert abs(yesterday - date.today()) <= timedelta(days=2) and gaps_df.count() in (
        2,
        3,
    )


def test_lead_drift_is_mean_absolute_difference_from_active_lead(spark, inputs):
    responses = [
        make_response(make_weather_payload(AT[:3], [10, 10, None])),
        make_response(make_weather_payload(AT[:3], [11, 6, 50], lead=5)),
    ]
    drift_df = feeds.weather_lead_drift(spark, inputs(weather_responses=responses))
    columns = "hours_compared", "apparent_temperature_drift", "dew_point_2m_drift"
    assert collect_as_dict(drift_df, "lead_days", *columns) == {5: (2, 2.5, 0.0)}


def test_settling_time_uses_latest_fetch_of_each_complete_day(spark, inputs):
    def make_delayed_readings(day: date, delay_hours: int) -> list[dict]:
        return [
            row | {"source_fetched_at": row["observed_at"] + (delay_hours + 1) * HOUR}
            for row in readings(day)
        ]

    input_dir = inputs(
        raw_load=[
            *make_delayed_readings(AUTUMN, 2),
            *make_delayed_readings(MONDAY, 12),
            *make_delayed_readings(date(2026, 10, 27), 99)[1:],
        ]
    )
    columns = "reported_days", "complete_days", "median_delay_hours", "max_delay_hours"
    assert collect_as_dict(
        actuals_settling_time(spark, input_dir), "series_key", *columns
    ) == {"A": (3, 2, 7.0, 12.0)}
