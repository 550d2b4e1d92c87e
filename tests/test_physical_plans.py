"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.jobs import ingest
from gridmorrow.operators import days
from gridmorrow.operators.features import explode_horizon_hours
from gridmorrow.periods import Period
from gridmorrow.plans import (
    accuracy,
    dashboard,
    features,
    frames,
    intervals,
    readings,
    reconciliation,
)
from gridmorrow.plans.features_sql import REFRESH_FEATURES_AFTER_REVISIONS
from gridmorrow.plans.reconciliation_sql import RECONCILE_BACKLOG
from gridmorrow.sources.keyed_table import KeyedTable
from gridmorrow.sources.store import Store
from tests import samples
from tests.comparing import assert_matches_sql


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "query",
    [
        features.labeled_features,
        features.split_assignment,
        readings.hourly_load,
        readings.incomplete_days,
        readings.load_outages,
        accuracy.stored_vs_operator,
        dashboard.dashboard_summary_cards,
        intervals.rolling_conformal_adjustment,
        intervals.pooled_conformal_adjustment,
        frames.frame_time_key_check,
    ],
)
def test_plan_has_no_single_partition_python_udf_or_cross_join(
    large, tiny_inputs, plan_of, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython",
        plan_of(query(large, tiny_inputs)),
    )


def test_features_shuffle_only_daily_rows_and_broadcast_only_holidays(
    large, tiny_inputs, plan_of
):
    plan = plan_of(features.labeled_features(large, tiny_inputs))
    assert not [
        columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
        if re.search("observed_at|valid_at", columns)
    ]
    (broadcast_columns,) = re.findall(r"\) BroadcastExchange\nInput (.*)", plan)
    assert "holiday_name" in broadcast_columns
    assert "source" not in "".join(re.findall("ReadSchema: .*", plan))


def test_export_pushes_down_time_filter_and_partitions_row_number_by_hour(
    large, tiny_inputs, plan_of
):
    plan = plan_of(readings.export_load_window(large, tiny_inputs))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(observed_at.*LessThan\(observed_at", plan
    )
    assert re.search(
        r"row_number\(\) windowspecdefinition\(series_key#\d+, numbered_hour", plan
    )


def test_recent_runs_limit_is_applied_before_shuffle(large, tiny_inputs, plan_of):
    assert "365, Partial" in plan_of(
        dashboard.dashboard_recent_runs(large, tiny_inputs)
    )


def test_period_read_prunes_month_partitions_of_written_versions(
    spark, frame, tmp_path
):
    table = Store(spark, tmp_path).raw_load
    table.upsert(
        frame(
            "raw_load", samples.readings(date(2026, 1, 31), date(2026, 2, 2))
        ).withColumn("line_id", F.lit(1))
    )
    (scanned_file,) = table.read(Period.of_days(date(2026, 2, 2))).inputFiles()
    assert "utc_month=2026-02-01" in scanned_file


def test_readings_are_scanned_once(large, tiny_inputs, plan_of):
    assert (
        plan_of(readings.hourly_load(large, tiny_inputs)).count("raw_load.parquet") == 1
    )
    # The feature plan starts from materialized daily rows, so its single scan has already run.
    assert (
        plan_of(features.labeled_features(large, tiny_inputs)).count("raw_load.parquet")
        == 0
    )


@pytest.mark.parametrize(
    "query", [intervals.conformal_calibration, intervals.frozen_interval_test]
)
def test_calibration_pushes_down_time_filter_to_readings_scan(
    large, tiny_inputs, plan_of, monkeypatch, query
):
    monkeypatch.setattr(Store, "report", lambda store, name, df: df)
    plan = plan_of(query(large, tiny_inputs))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(observed_at.*LessThan\(observed_at", plan
    )


@pytest.mark.parametrize("merge", [ingest.ingest_load, ingest.ingest_weather])
def test_both_ingest_upserts_reuse_parsed_rows(spark, tiny_inputs, monkeypatch, merge):
    upserted_dfs = []
    monkeypatch.setattr(KeyedTable, "upsert", lambda table, df: upserted_dfs.append(df))
    merge(Store(spark, tiny_inputs))
    assert [df.inputFiles() for df in upserted_dfs] == [[], []]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (
            partial(reconciliation.reconcile_backlog, today=samples.TODAY),
            RECONCILE_BACKLOG,
        ),
        (features.refresh_features_after_revisions, REFRESH_FEATURES_AFTER_REVISIONS),
    ],
    ids=["reconcile", "refresh"],
)
def test_jobs_match_sql_when_day_selection_exceeds_broadcast_limit(
    large, tiny_inputs, monkeypatch, query, statement
):
    monkeypatch.setattr(days, "BROADCAST_BYTES", 1)
    assert_matches_sql(query(large, tiny_inputs), statement, tiny_inputs)


def test_day_selection_is_broadcast_only_within_size_limit(spark, frame, monkeypatch):
    readings_df = frame(
        "raw_load", samples.readings(date(2026, 1, 1), date(2026, 1, 3))
    )
    selected_days_df = spark.createDataFrame(
        [("A", date(2026, 1, 2))], "series_key string, local_date date"
    )
    assert days.DaySelection(selected_days_df).narrow(readings_df).count() == 24
    monkeypatch.setattr(days, "BROADCAST_BYTES", 1)
    assert days.DaySelection(selected_days_df).narrow(readings_df) is readings_df


@pytest.mark.parametrize(
    "start, end, days, scans", [(10, 20, 10, 2), (10, 40, 30, 3), (10, None, 49, 3)]
)
def test_read_within_revised_months_skips_scan_of_other_months(
    spark, inputs, frame, plan_of, start, end, days, scans
):
    first_day = date(2026, 1, 1)
    table = Store(
        spark, inputs(raw_load=samples.readings(first_day, date(2026, 2, 28)))
    ).raw_load
    table.upsert(
        frame("raw_load", [samples.reading("2026-01-15 12:00", -1.0)]).selectExpr(
            "*", "1 AS line_id"
        )
    )
    readings_df = table.read(
        Period(
            *(offset and first_day + timedelta(days=offset) for offset in (start, end))
        )
    )
    assert (
        len(re.findall(r"Location: .*raw_load\.parquet", plan_of(readings_df))) == scans
    )
    assert sorted(samples.collect_column(readings_df, "actual_load_mw")) == [-1.0] + [
        100.0
    ] * (24 * days - 1)


def test_clock_hour_lookup_is_used_only_on_dst_transition_days(spark, monkeypatch):
    def collect_local_hours(day: date) -> list[int]:
        return samples.collect_column(
            explode_horizon_hours(spark.createDataFrame([(day,)], "local_date date")),
            "hour",
            "valid_at",
        )

    assert (
        collect_local_hours(samples.SPRING),
        collect_local_hours(samples.AUTUMN),
    ) == ([0, 1, *range(3, 24)], [0, 1, 2, *range(2, 24)])
    monkeypatch.setattr(clock, "clock_hour", lambda *_: F.lit(-1))
    assert collect_local_hours(samples.TODAY) == list(range(24))
