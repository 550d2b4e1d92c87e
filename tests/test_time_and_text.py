"""Test local calendar days, period bounds, and parsing of timestamp, number and JSON strings."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from gridmorrow.functions import clock
from gridmorrow.functions.decoding import parse_instant, parse_json, parse_number
from gridmorrow.periods import Period, to_instant, to_local_day
from gridmorrow.sources.holidays import dutch_holidays
from tests.samples import AUTUMN, SPRING, collect_as_dict


def decoded(spark, parser, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return collect_as_dict(
        df.withColumn("value", parser(F.col("text"))), "text", "value"
    )


def test_local_day_has_23_24_or_25_hours(spark):
    expected = {date(2026, 1, 10): (24, None), SPRING: (23, 2), AUTUMN: (25, 2)}
    days_df = spark.createDataFrame([(day,) for day in expected], "day date")
    result_df = days_df.withColumns(
        {
            "hours": clock.hours_in_day("day"),
            "changed": clock.dst_transition_hour("day"),
        }
    )
    assert collect_as_dict(result_df, "day", "hours", "changed") == expected


def test_naive_bounds_use_local_timezone_and_aware_bounds_use_their_offset():
    assert (
        to_instant("2026-07-01")
        == to_instant(date(2026, 7, 1))
        == datetime(2026, 6, 30, 22, tzinfo=UTC)
    )
    assert to_instant("2026-07-01T00:00-03:00") == datetime(2026, 7, 1, 3, tzinfo=UTC)


@pytest.mark.parametrize(
    "refused",
    [
        lambda: to_instant("2026-10-25 02:30"),
        lambda: to_instant("2026-03-29 02:30"),
        lambda: to_local_day("2026-01-01 06:00"),
        lambda: Period("2026-01-02", "2026-01-02"),
        lambda: Period(end="2026-01-01 00:15").require_whole_hours(),
    ],
)
def test_ambiguous_or_invalid_bounds_are_rejected(refused):
    with pytest.raises(ValueError):
        refused()


def test_parse_instant_parses_valid_strings_and_returns_null_otherwise(spark):
    noon = datetime(2026, 2, 28, 12, tzinfo=UTC)
    noon_strings = [
        "2026-02-28T12:00",
        "2026-02-28 12:00Z",
        "2026-02-28T13:00+01:00",
        "2026-02-28T10:30:00-01:30",
        "2026-03-01T06:00+18:00",
    ]
    # Synthetic inputs, intentionally malformed for this test.
    invalid_strings = [
        None,
        "",
        "2026-02-28",
        "2026-02-30T12:00",
        "2026-02-28T24:00",
        "2026-02-28T12:00:60",
        "2026-02-28T12:00:00.1234567",
        "2026-02-28T12:00+18:01",
        "2026-02-28T12:00+0100",
        " 2026-02-28T12:00",
        "2026-02-28T12:00\n",
        "2026-02-28t12:00",
    ]
    expected = dict.fromkeys(noon_strings, noon) | dict.fromkeys(invalid_strings)
    expected["2026-02-28 12:00:00.25"] = noon.replace(microsecond=250_000)
    assert decoded(spark, parse_instant, expected) == expected


def test_parse_instant_applies_source_timezone_to_naive_timestamps(spark):
    expected = dict.fromkeys(
        ["2026-07-01 21:00", "2026-07-01T12:00Z"], datetime(2026, 7, 1, 12, tzinfo=UTC)
    )
    assert (
        decoded(
            spark, lambda text: parse_instant(text, source_zone="Asia/Tokyo"), expected
        )
        == expected
    )


def test_repeated_dst_hour_is_formatted_with_distinct_offsets(spark):
    expected = {
        "2026-10-25T00:30:15.9": "2026-10-25T02:30:15+02:00",
        "2026-10-25T01:30": "2026-10-25T02:30:00+01:00",
    }
    assert (
        decoded(
            spark, lambda text: clock.format_local_time(parse_instant(text)), expected
        )
        == expected
    )


def test_parse_number_parses_valid_strings_and_returns_null_otherwise(spark):
    expected_numbers = {
        " 7.5 ": 7.5,
        "+6.": 6.0,
        "-.5": -0.5,
        "6.5E+02": 650.0,
        "0": 0.0,
    }
    # Synthetic inputs, intentionally malformed for this test.
    invalid_strings = [
        None,
        "",
        "-",
        ".",
        "1,204.5",
        "73.5d",
        "NaN",
        "inf",
        "1e999",
        "0x1p3",
        "٣",
        "5\n",
        "\t5",
        "9" * 50_000 + "x",
    ]
    assert decoded(
        spark, parse_number, [*expected_numbers, *invalid_strings]
    ) == expected_numbers | dict.fromkeys(invalid_strings)


def test_parse_json_requires_single_complete_document(spark):
    expected = {
        ' {"a": [1, "x", null]}\n': {"a": ["1", "x", None]},
        '{"A": [1]}': {"a": None},
        '{"a": "[1]"}': {"a": None},
        **dict.fromkeys(
            [
                '{"a": [1',
                '{"a": [1]} trailing',
                "{}, {}",
                "{}]",
                "[1]",
                "null",
                "",
                None,
            ]
        ),
    }
    assert (
        decoded(
            spark, lambda text: parse_json(text, "struct<a: array<string>>"), expected
        )
        == expected
    )


def test_dutch_holidays(spark):
    holidays_by_date = collect_as_dict(
        dutch_holidays(spark), "holiday_date", "holiday_name"
    )
    assert holidays_by_date[date(2026, 1, 1)] == "Nieuwjaarsdag"
    assert holidays_by_date[date(2026, 4, 6)] == "Tweede paasdag"
    assert (
        holidays_by_date[date(2025, 4, 26)]
        == holidays_by_date[date(2026, 4, 27)]
        == "Koningsdag"
    )
    assert not {SPRING, AUTUMN, date(2026, 5, 5)} & set(holidays_by_date)
