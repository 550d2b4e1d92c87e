"""Tests for selecting stored forecast runs, backfilling their actuals and computing their metrics."""

from datetime import date

import pytest

from gridmorrow.guards import SchemaError
from gridmorrow.operators import runs
from gridmorrow.plans import dashboard, reconciliation
from gridmorrow.sources.store import Store
from tests.samples import (
    FETCHED_AT,
    TODAY,
    collect_column,
    instants,
    line,
    collect_as_dict,
    readings,
    collect_rows,
    run,
    values,
)

DAYS = [date(2026, 9, day) for day in range(20, 25)]


@pytest.fixture
def backlog(inputs) -> str:
    """Write inputs for a five-day backlog and return the input directory.

    Day 0 is already reconciled and day 2 has complete actuals. Days 1, 3 and 4 are each
    missing one hour, which can be backfilled from the feed for days 1 and 4 only.
    """
    missing_hours = [instants(DAYS[index])[5] for index in (1, 3, 4)]
    forecast_runs = [run(f"r{index}", day) for index, day in enumerate(DAYS)]
    forecast_runs += [
        run("superseded", DAYS[0], minutes_later=-5),
        run("older-model", DAYS[2], model="m0", minutes_later=-5),
    ]
    return inputs(
        forecast_runs=forecast_runs,
        forecast_values=[
            row
            for forecast_run in forecast_runs
            for row in values(forecast_run["run_id"], forecast_run["forecast_date"])
        ],
        reconciled_runs=[
            {"run_id": "r0", "valid_date": DAYS[0], "computed_at": FETCHED_AT}
        ],
        raw_load=readings(
            DAYS[0], DAYS[-1], lambda ts: None if ts in missing_hours else 100.0
        ),
        load_feed=[
            line(missing_hours[0], "100"),
            line(missing_hours[2], "100"),
            line(instants(DAYS[2])[0], "999"),
        ],
    )


def state(store: Store) -> list:
    return [
        collect_rows(table.read().drop("computed_at"))
        for table in (store.raw_load, store.forecast_values, store.daily_metrics)
    ]


def test_reconcile_until_blocked_matches_repeated_reconcile_oldest_run(
    spark, backlog, tmp_path
):
    incremental_dir = f"{tmp_path}/stepwise"
    batch_dir = f"{tmp_path}/at_once"
    run_statuses = [
        collect_as_dict(
            reconciliation.reconcile_oldest_run(spark, backlog, incremental_dir, TODAY),
            "run_id",
            "status",
        )
        for _ in range(3)
    ]
    assert run_statuses == [
        {"r1": "reconciled"},
        {"r2": "reconciled"},
        {"r3": "incomplete"},
    ]

    progress_columns = (
        "open_before",
        "reconciled_days",
        "final_status",
        "blocked_date",
        "mean_daily_mae_mw",
    )
    for expected in (
        (4, 2, "incomplete", DAYS[3], 10.0),
        (2, 0, "incomplete", DAYS[3], None),
    ):
        progress = collect_as_dict(
            reconciliation.reconcile_until_blocked(spark, backlog, batch_dir, TODAY),
            "series_key",
            *progress_columns,
        )
        assert progress == {"A": expected}
    assert state(Store(spark, backlog, batch_dir)) == state(
        Store(spark, backlog, incremental_dir)
    )


def test_model_version_filter_is_applied_before_run_selection(spark, backlog):
    run_ids = collect_column(
        reconciliation.reconcile_oldest_run(
            spark, backlog, today=TODAY, model_version="m0"
        ),
        "run_id",
    )
    assert run_ids == ["older-model"]


def test_reconcile_given_date_recomputes_metrics_without_duplicating_rows(
    spark, backlog, store_dir
):
    for _ in range(2):
        reconciliation.reconcile_given_date(spark, backlog, store_dir, DAYS[0])
    store = Store(spark, backlog, store_dir)
    (metrics,) = collect_rows(store.daily_metrics.read().drop("computed_at"))
    assert tuple(metrics.values())[:3] == ("r0", "A", DAYS[0])
    assert tuple(metrics.values())[3:] == pytest.approx(
        (24, 10, 10, 0.1 * 30, 0.5 * 10, 0.1 * 10, 1)
    )
    assert (
        store.forecast_values.read()
        .filter("actual_observed_at = valid_at AND actual_load_mw = 100")
        .count()
        == 24
    )
    assert store.forecast_values.read().count() == 7 * 24


def test_backlog_skips_failed_days_and_dashboard_shows_reconciled_days(
    spark, backlog, store_dir
):
    assert collect_column(
        reconciliation.reconcile_backlog(spark, backlog, store_dir, TODAY), "run_id"
    ) == ["r2"]
    unreconciled_df = Store(spark, backlog, store_dir).last_report("runs_left_open")
    assert collect_as_dict(unreconciled_df, "run_id", "reason") == dict.fromkeys(
        ("r1", "r3", "r4"), "incomplete"
    )
    queued_runs = collect_as_dict(
        reconciliation.unreconciled_runs(spark, backlog, store_dir, TODAY),
        "queue_position",
        "run_id",
    )
    assert queued_runs == {1: "r1", 2: "r3", 3: "r4"}
    assert collect_column(
        dashboard.dashboard_daily_metrics(spark, backlog, store_dir), "valid_date"
    ) == [DAYS[0], DAYS[2]]


def test_failed_reconciliation_writes_no_metrics(spark, inputs, store_dir):
    day = DAYS[0]
    names = ("no_values", "zero_actual", "reconciled")
    input_dir = inputs(
        forecast_runs=[
            *(run(name, day, name) for name in names),
            run("elsewhere", DAYS[1], "no_run"),
        ],
        forecast_values=[
            *values("no_values", DAYS[1]),
            *values("zero_actual", day),
            *values("reconciled", day)[1:],
        ],
        raw_load=[
            row
            for name in names
            for row in readings(
                day, DAYS[1], lambda ts: float(ts != instants(day)[0]), name
            )
        ],
        load_feed=[],
    )
    status_df = reconciliation.reconcile_given_date(spark, input_dir, store_dir, day)
    assert collect_as_dict(status_df, "series_key", "status") == {
        name: name for name in (*names, "no_run")
    }
    row_counts = collect_as_dict(
        Store(spark, input_dir, store_dir).daily_metrics.read(),
        "run_id",
        "evaluated_rows",
    )
    assert row_counts == {"reconciled": 23}


def test_rerun_fills_only_missing_hours_from_previous_run(spark, inputs, store_dir):
    day = DAYS[0]
    input_dir = inputs(
        forecast_runs=[
            run("first", day),
            run("second", day, minutes_later=1),
            run("other", day, model="m2", minutes_later=2),
        ],
        forecast_values=[*values("first", day, 1.0), *values("second", day, 2.0)[:4]],
    )
    merged_df = reconciliation.merge_forecast_reruns(spark, input_dir, store_dir)
    assert collect_column(merged_df, "source_run_id") == ["second"] * 4 + ["first"] * 20
    stored_df = (
        Store(spark, input_dir, store_dir)
        .forecast_values.read()
        .filter("run_id = 'second'")
    )
    assert collect_column(stored_df, "point_forecast_mw") == [2.0] * 4 + [1.0] * 20


def test_merge_reruns_requires_all_four_forecast_columns(frame):
    with pytest.raises(SchemaError, match="q50_forecast_mw"):
        runs.merge_reruns(
            frame("forecast_runs", []),
            frame("forecast_values", []).drop("q50_forecast_mw"),
        )
