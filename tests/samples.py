"""Test helpers for building input rows and collecting results. All generated data is synthetic."""

import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridmorrow.periods import Period, to_instant
from gridmorrow.settings import LOAD_FEATURES, TIME_ZONE
from gridmorrow.sources.schemas import INPUTS

NAN, INF = float("nan"), float("inf")
HOUR = timedelta(hours=1)
SPRING = date(2026, 3, 29)
AUTUMN = date(2026, 10, 25)
TODAY = date(2026, 11, 1)
FORECAST_DAYS = (
    "2026-01-11",
    "2026-03-29",
    "2026-03-30",
    "2026-04-05",
    "2026-10-25",
    "2026-10-26",
    "2026-11-01",
)
FETCHED_AT = to_instant("2026-11-01 06:00")

_id_counter = count(1)


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUTS[table_name]))
    )


def write_input_file(input_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_dir / f"part-{next(_id_counter):06d}.parquet",
    )


def collect_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    return df.orderBy(*(sort_columns or df.columns)).toArrow().to_pylist()


def collect_column(df: DataFrame, name: str, *sort_columns: str) -> list:
    return [row[name] for row in collect_rows(df, *sort_columns)]


def collect_as_dict(df: DataFrame, key_column: str, *value_columns: str) -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key_column] for row in rows}) == len(rows)
    return {
        row[key_column]: (
            row[value_columns[0]]
            if len(value_columns) == 1
            else tuple(row[name] for name in value_columns)
        )
        for row in rows
    }


def local(timestamp: datetime) -> datetime:
    return timestamp.astimezone(ZoneInfo(TIME_ZONE))


def instants(
    first_day: date, last_day: date | None = None, minutes: int = 60
) -> list[datetime]:
    """Evenly spaced instants over whole local days."""
    period = Period.of_days(first_day, last_day)
    step = timedelta(minutes=minutes)
    return [period.start + i * step for i in range((period.end - period.start) // step)]


def reading(
    timestamp: datetime | str, load_mw: float | None, series: str = "A"
) -> dict:
    return {
        "series_key": series,
        "observed_at": to_instant(timestamp),
        "actual_load_mw": load_mw,
        "source": "test",
        "source_fetched_at": FETCHED_AT,
    }


def readings(
    first_day: date,
    last_day: date | None = None,
    value_fn: Callable[[datetime], float | None] = lambda _: 100.0,
    series: str = "A",
    minutes: int = 60,
) -> list[dict]:
    return [
        reading(timestamp, value_fn(timestamp), series)
        for timestamp in instants(first_day, last_day, minutes)
    ]


def weather(
    first_day: date, last_day: date | None = None, series: str = "A"
) -> list[dict]:
    return [
        row | {"apparent_temperature": 10.0, "dew_point_2m": 5.0}
        for row in readings(first_day, last_day, series=series)
    ]


def area(series: str = "A", train_start: date = date(2026, 1, 1)) -> dict:
    return {
        "series_key": series,
        "latitude": 52.0,
        "longitude": 5.0,
        "train_start": train_start,
    }


def line(
    time: datetime | str | None,
    load: str | None,
    series: str = "A",
    minutes_later: int = 0,
    **changes,
) -> dict:
    return {
        "line_id": next(_id_counter),
        "fetch_id": 1,
        "series_key": series,
        "fetched_at": FETCHED_AT + timedelta(minutes=minutes_later),
        "window_start": to_instant("2026-01-01"),
        "window_end": to_instant("2027-01-01"),
        "time_text": time.isoformat() if isinstance(time, datetime) else time,
        "load_text": load,
    } | changes


def make_weather_payload(
    timestamps: Sequence,
    temperatures: Sequence | None = None,
    lead: int = 2,
    unit: str = "°C",
) -> dict:
    """Build a weather payload. Its latest-run arrays hold the sentinel 999, which must never appear in results."""
    arrays = {
        f"apparent_temperature_previous_day{lead}": list(
            temperatures or [10.0] * len(timestamps)
        ),
        f"dew_point_2m_previous_day{lead}": [5.0] * len(timestamps),
        "apparent_temperature": [999] * len(timestamps),
        "dew_point_2m": [999] * len(timestamps),
    }
    time_strings = [
        time.isoformat() if isinstance(time, datetime) else time for time in timestamps
    ]
    return {
        "hourly_units": dict.fromkeys(arrays, unit),
        "hourly": {"time": time_strings, **arrays},
    }


def make_response(
    body: dict | str | None, series: str = "A", minutes_later: int = 0, **changes
) -> dict:
    body_text = json.dumps(body) if isinstance(body, dict) else body
    return (
        line(None, None, series, minutes_later)
        | {
            "response_id": next(_id_counter),
            "http_status": 200,
            "body": body_text,
        }
        | changes
    )


def run(
    run_id: str,
    forecast_date: date,
    series: str = "A",
    model: str = "m1",
    minutes_later: int = 0,
) -> dict:
    horizon = Period.of_days(forecast_date)
    return {
        "run_id": run_id,
        "series_key": series,
        "model_version": model,
        "forecast_date": forecast_date,
        "issued_at": horizon.start + timedelta(minutes=minutes_later),
        "horizon_start": horizon.start,
        "horizon_end": horizon.end,
    }


def values(
    run_id: str, forecast_date: date, point_forecast: float = 90.0
) -> list[dict]:
    forecasts = {
        "point_forecast_mw": point_forecast,
        "q10_forecast_mw": point_forecast - 20,
        "q50_forecast_mw": point_forecast,
        "q90_forecast_mw": point_forecast + 20,
    }
    return [
        {"run_id": run_id, "valid_at": timestamp, **forecasts}
        for timestamp in instants(forecast_date)
    ]


def version(name: str, series: str = "A", **changes) -> dict:
    return {
        "model_version": name,
        "series_key": series,
        "trained_at": FETCHED_AT,
        "artifact_uri": f"bundles/{name}",
    } | changes


def make_feature_rows(
    dataset_id: int, name: str, timestamps: Sequence[datetime | None], **changes
) -> list[dict]:
    defaults = {
        **dict.fromkeys((*LOAD_FEATURES, "apparent_temperature", "dew_point_2m"), 1.0),
        **dict.fromkeys(("hour", "day_of_week", "month", "weekend", "is_holiday"), 1),
        "holiday_name": "none",
        "feature_version": "calendar_load_v1",
        "actual_load_mw": None if name == "predict" else 1.0,
    }
    return [
        {
            "dataset_id": dataset_id,
            "frame_name": name,
            "row_no": row_no,
            "valid_at": timestamp,
        }
        | defaults
        | changes
        for row_no, timestamp in enumerate(timestamps)
    ]
