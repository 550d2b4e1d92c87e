"""Tests for upserting feed responses into the raw tables."""

from datetime import date

import pytest

from gridmorrow.guards import DataQualityError
from gridmorrow.periods import to_instant
from gridmorrow.plans import ingestion
from gridmorrow.sources.store import Store
from tests.samples import (
    AUTUMN,
    NAN,
    area,
    collect_column,
    instants,
    line,
    local,
    collect_as_dict,
    make_weather_payload,
    reading,
    readings,
    make_response,
    collect_rows,
    weather,
)

HOURLY_TIMESTAMPS = instants(AUTUMN)


def test_latest_line_overwrites_reading_even_with_null(spark, inputs, store_dir):
    feed = [
        line(HOURLY_TIMESTAMPS[2], "20", minutes_later=5),
        line(HOURLY_TIMESTAMPS[2], "10"),
        line(HOURLY_TIMESTAMPS[3], "30"),
        line("2026-10-25T02:00+01:00", "n/e"),
        line(HOURLY_TIMESTAMPS[4], "40", window_end=HOURLY_TIMESTAMPS[4]),
        line("pending", "50"),
    ]
    input_dir = inputs(
        load_feed=feed,
        raw_load=[
            reading(HOURLY_TIMESTAMPS[1], NAN),
            reading(HOURLY_TIMESTAMPS[3], 3.0),
            reading(HOURLY_TIMESTAMPS[4], 4.0),
        ],
    )
    merged_rows = collect_rows(
        ingestion.ingest_load_window(spark, input_dir, store_dir)
    )
    assert [row["actual_load_mw"] for row in merged_rows] == [None, 20.0, None, 4.0]
    assert (
        collect_rows(ingestion.ingest_load_window(spark, input_dir, store_dir))
        == merged_rows
    )
    assert collect_column(
        Store(spark, input_dir, store_dir).rejected_load_lines.read(), "time_text"
    ) == ["pending"]


def test_rejected_weather_response_does_not_overwrite_existing_values(
    spark, inputs, store_dir
):
    responses = [
        make_response(
            make_weather_payload(
                [HOURLY_TIMESTAMPS[0], HOURLY_TIMESTAMPS[1], HOURLY_TIMESTAMPS[1]],
                [None, 1, 2],
            )
        ),
        make_response(
            make_weather_payload(HOURLY_TIMESTAMPS[:3], unit="°F"), minutes_later=9
        ),
    ]
    input_dir = inputs(weather_responses=responses, raw_weather=weather(AUTUMN)[:3])
    temperatures = collect_column(
        ingestion.ingest_weather_window(spark, input_dir, store_dir),
        "apparent_temperature",
    )
    assert temperatures == [None, 2.0, 10.0]
    assert collect_column(
        Store(spark, input_dir, store_dir).rejected_weather_responses.read(), "reason"
    ) == ["bad_unit"]


def test_backfill_respects_archive_bounds_regardless_of_chunk_size(
    spark, inputs, store_dir
):
    times = [
        to_instant(time)
        for time in ("2026-09-02 23:00", "2026-09-03", "2026-09-10", "2026-09-16")
    ]
    input_dir = inputs(
        load_series=[area("A", date(2026, 9, 10)), area("late", date(2026, 9, 16))],
        load_feed=[
            line(time, "1", series)
            for time in times
            for series in ("A", "late", "unknown")
        ],
        weather_responses=[make_response(make_weather_payload(times))],
        raw_load=[reading(times[2], 5.0)],
    )
    summary_columns = ("upserted_rows", "inserted_rows", "stored_rows", "value_sum")
    first_run_df = ingestion.backfill_raw_store(spark, input_dir, store_dir)
    assert collect_as_dict(first_run_df, "store", *summary_columns) == {
        "load": (2, 1, 2, 2.0),
        "weather": (1, 1, 1, 10.0),
    }
    second_run_df = ingestion.backfill_raw_store(
        spark, input_dir, store_dir, chunk_days=1
    )
    assert collect_as_dict(second_run_df, "store", *summary_columns) == {
        "load": (2, 0, 2, 2.0),
        "weather": (1, 0, 1, 10.0),
    }


@pytest.mark.parametrize("options", [{"history_days": 6}, {"chunk_days": 0}])
def test_backfill_rejects_invalid_options(spark, tiny_inputs, options):
    with pytest.raises(ValueError):
        ingestion.backfill_raw_store(spark, tiny_inputs, **options)


def test_history_is_backfilled_only_from_first_missing_day(spark, inputs, store_dir):
    first_day, missing_day, last_day, today = (
        date(2026, 1, day) for day in (3, 8, 9, 10)
    )
    series_keys = ("complete", "caught_up", "blocked")

    def make_stored_readings(series_key):
        return [
            row
            for row in readings(first_day, last_day, series=series_key)
            if series_key == "complete"
            or local(row["observed_at"]).date() != missing_day
        ]

    feed = [
        line(ts, "7", series_key)
        for series_key in series_keys[:2]
        for ts in instants(first_day, today)
    ]
    input_dir = inputs(
        load_series=list(map(area, series_keys)),
        raw_load=[
            row
            for series_key in series_keys
            for row in make_stored_readings(series_key)
        ],
        load_feed=feed,
    )
    status_df = ingestion.ensure_forecast_history(spark, input_dir, store_dir, today)
    assert collect_as_dict(
        status_df,
        "series_key",
        "status",
        "first_missing_day",
        "fetched_rows",
        "missing_days",
    ) == {
        "complete": ("complete", None, 0, None),
        "caught_up": ("caught_up", missing_day, 48, None),
        "blocked": ("blocked", missing_day, 0, "2026-01-08"),
    }
    backfilled_df = (
        Store(spark, input_dir, store_dir).raw_load.read().filter("actual_load_mw = 7")
    )
    assert collect_column(backfilled_df, "observed_at") == instants(
        missing_day, last_day
    )
    with pytest.raises(
        DataQualityError,
        match="(?s)reports/series_with_incomplete_history.*blocked.*2026-01-08",
    ):
        ingestion.ensure_forecast_history(
            spark, input_dir, store_dir, today, strict=True
        )


def test_backfilling_a_day_can_overwrite_an_existing_hour_with_null(spark, inputs):
    input_dir = inputs(
        load_series=[area()],
        raw_load=readings(AUTUMN)[1:],
        load_feed=[line(HOURLY_TIMESTAMPS[0], "1"), line(HOURLY_TIMESTAMPS[3], None)],
    )
    status_df = ingestion.ensure_actual_day(spark, input_dir, day=AUTUMN)
    summary = collect_as_dict(
        status_df,
        "status",
        "hours_before",
        "hours_after",
        "fetched_rows",
        "mean_load_mw",
    )
    assert summary == {"blocked": (24, 24, 2, None)}
