"""Tests for cleaning raw feed responses. All malformed lines and response bodies are synthetic."""

import json
from datetime import date

import pytest

from gridmorrow.guards import DataQualityError, SchemaError
from gridmorrow.periods import to_instant
from gridmorrow.plans import feeds
from gridmorrow.sources.inputs import FORMAT_OPTIONS, InputTables
from gridmorrow.sources.store import Store
from tests.comparing import assert_same_table
from tests.samples import (
    collect_column,
    instants,
    line,
    collect_as_dict,
    make_weather_payload,
    make_response,
    collect_rows,
)

HOURLY_TIMESTAMPS = instants(date(2026, 6, 1))


def test_deduplicates_identical_lines_and_rejects_all_conflicting_lines(
    spark, inputs, store_dir
):
    duplicate_line = line("2026-06-01T10:00Z", "5.0")
    conflicting_lines = [
        line(HOURLY_TIMESTAMPS[1], "5.0"),
        line(HOURLY_TIMESTAMPS[1], "5.00"),
        line(HOURLY_TIMESTAMPS[2], None),
        line(HOURLY_TIMESTAMPS[2], "1"),
    ]
    other_lines = [
        line("2026-06-01T12:00+02:00", "5.0"),
        line(HOURLY_TIMESTAMPS[1], "n/e", fetch_id=2),
        line("soon", "1"),
        line(None, "1"),
    ]
    input_dir = inputs(
        load_feed=[duplicate_line, duplicate_line, *conflicting_lines, *other_lines]
    )

    cleaned_df = feeds.clean_load_readings(spark, input_dir, store_dir)
    assert collect_as_dict(cleaned_df, "fetch_id", "copies", "actual_load_mw") == {
        1: (2, 5.0),
        2: (1, None),
    }
    reasons = collect_column(
        Store(spark, input_dir, store_dir).last_report("unusable_load_lines"),
        "reason",
        "reason",
    )
    assert reasons == ["conflicting_duplicate"] * 4 + [
        "missing_time",
        "unreadable_time",
    ]
    conflicts = collect_as_dict(
        feeds.conflicting_readings(spark, input_dir),
        "observed_at",
        "distinct_texts",
        "distinct_numbers",
    )
    assert conflicts == {HOURLY_TIMESTAMPS[1]: (2, 1), HOURLY_TIMESTAMPS[2]: (2, 1)}
    with pytest.raises(DataQualityError, match="conflicting_duplicate"):
        feeds.clean_load_readings(spark, input_dir, strict=True)


def test_single_validation_failure_rejects_entire_response(spark, inputs, store_dir):
    def make_lines(
        fetch_id, *records, start=HOURLY_TIMESTAMPS[0], end=HOURLY_TIMESTAMPS[3]
    ):
        return [
            line(time, load, fetch_id=fetch_id, window_start=start, window_end=end)
            for time, load in records
        ]

    valid_record = (HOURLY_TIMESTAMPS[1], "7")
    feed = [
        *make_lines(1, valid_record, valid_record, (HOURLY_TIMESTAMPS[5], "9")),
        *make_lines(2, valid_record, start=to_instant("2026-06-01 00:30")),
        *make_lines(3, valid_record, end=HOURLY_TIMESTAMPS[0]),
        *make_lines(4, valid_record, ("pending", "1")),
        *make_lines(
            5, valid_record, (HOURLY_TIMESTAMPS[9], "1"), (HOURLY_TIMESTAMPS[9], "2")
        ),
    ]
    input_dir = inputs(load_feed=feed)
    assert collect_column(
        feeds.hourly_load_from_feed(spark, input_dir, store_dir), "actual_load_mw"
    ) == [None, 7.0, None]
    rejected_df = Store(spark, input_dir, store_dir).last_report(
        "refused_load_responses"
    )
    assert collect_column(rejected_df, "reason") == [
        "window_off_hour",
        "empty_window",
        "unreadable_time",
        "conflicting_duplicate",
    ]


def test_weather_audit_classifies_responses(spark, inputs):
    valid_payload = make_weather_payload(HOURLY_TIMESTAMPS[:2])
    cases = [
        ("ok", make_response(valid_payload)),
        ("ok", make_response(json.dumps(valid_payload, ensure_ascii=False, indent=1))),
        ("ok", make_response('{"hourly": 1, ' + json.dumps(valid_payload)[1:])),
        ("ok", make_response(make_weather_payload([]))),
        ("http_error", make_response(valid_payload, http_status=None)),
        ("http_error", make_response("<html>", http_status=502)),
        ("bad_json", make_response(None)),
        ("bad_json", make_response(json.dumps(valid_payload)[:-1])),
        ("bad_json", make_response("[]")),
        ("no_hourly", make_response(valid_payload | {"hourly": [1]})),
        (
            "missing_column",
            make_response(make_weather_payload(HOURLY_TIMESTAMPS[:2], lead=1)),
        ),
        ("ragged", make_response(make_weather_payload(HOURLY_TIMESTAMPS[:2], [1.0]))),
        (
            "bad_unit",
            make_response(make_weather_payload(HOURLY_TIMESTAMPS[:2], unit="°F")),
        ),
        ("bad_unit", make_response(valid_payload | {"hourly_units": "°C"})),
    ]
    input_dir = inputs(weather_responses=[response for _, response in cases])
    assert collect_as_dict(
        feeds.weather_response_audit(spark, input_dir), "response_id", "verdict"
    ) == {response["response_id"]: verdict for verdict, response in cases}
    with pytest.raises(DataQualityError, match="bad_unit"):
        feeds.weather_response_audit(spark, input_dir, strict=True)


def test_duplicate_weather_entries_are_compared_after_parsing(spark, inputs, store_dir):
    times = [
        HOURLY_TIMESTAMPS[0],
        HOURLY_TIMESTAMPS[0],
        HOURLY_TIMESTAMPS[1],
        HOURLY_TIMESTAMPS[1],
        HOURLY_TIMESTAMPS[2],
        "later",
        "2025-01-01T00:00",
    ]
    response = make_response(
        make_weather_payload(times, [1.5, "1.50", 2, None, "bad", 4, 5])
    )
    input_dir = inputs(weather_responses=[response, response, make_response(None)])
    cleaned_df = feeds.clean_weather_responses(spark, input_dir, store_dir)
    assert [tuple(row.values())[3:] for row in collect_rows(cleaned_df)] == [
        (2, False, 1.5, 5.0),
        (2, True, None, None),
        (1, False, None, 5.0),
    ]
    reasons = collect_column(
        Store(spark, input_dir, store_dir).last_report("unusable_weather"), "reason"
    )
    assert reasons == ["unreadable_time", "bad_json"]
    with pytest.raises(DataQualityError, match="Conflicting"):
        feeds.clean_weather_responses(spark, input_dir, strict=True)


def test_missing_lead_time_does_not_fall_back_to_another(spark, inputs):
    responses = [
        make_response(
            make_weather_payload(HOURLY_TIMESTAMPS[:1], [float(lead)], lead),
            minutes_later=lead,
        )
        for lead in (1, 3, 7)
    ]
    by_lead_df = feeds.weather_by_lead(spark, inputs(weather_responses=responses))
    assert collect_as_dict(by_lead_df, "lead_days", "apparent_temperature") == {
        3: 3.0,
        7: 7.0,
    }


@pytest.mark.parametrize("lead", [1, 8, 2.0, "2", True])
def test_rejects_unsupported_lead_times(spark, tiny_inputs, lead):
    with pytest.raises(ValueError, match="leads"):
        feeds.weather_by_lead(spark, tiny_inputs, leads=[lead])


@pytest.mark.parametrize("file_format", ["csv", "json"])
@pytest.mark.parametrize("table", ["load_feed", "weather_responses"])
def test_text_formats_return_same_rows_as_parquet(
    spark, small_inputs, tmp_path, table, file_format
):
    parquet_df = InputTables(spark, small_inputs).read(table)
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = parquet_df.write.options(
        **FORMAT_OPTIONS[file_format], **whitespace_options
    )
    writer.save(f"{tmp_path}/{table}.{file_format}", file_format)
    assert_same_table(
        InputTables(spark, tmp_path).read(table).toArrow(), parquet_df.toArrow()
    )


@pytest.mark.parametrize(
    "file_format, refusal",
    [("parquet", SchemaError), ("csv", Exception), ("json", Exception)],
)
def test_rejects_input_with_missing_column(
    spark, frame, tmp_path, file_format, refusal
):
    missing_column_df = frame("load_feed", [line(HOURLY_TIMESTAMPS[0], "1")]).drop(
        "fetched_at"
    )
    missing_column_df.write.save(
        f"{tmp_path}/load_feed.{file_format}", file_format, header=True
    )
    with pytest.raises(refusal, match="fetched_at|header"):
        InputTables(spark, tmp_path).read("load_feed").collect()
