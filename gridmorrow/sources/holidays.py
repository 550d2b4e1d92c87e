"""Dutch public holidays, used as a fallback when the inputs have no holiday calendar."""

from collections.abc import Iterable
from datetime import date, timedelta

from dateutil.easter import easter
from pyspark.sql import DataFrame, SparkSession

from gridmorrow.sources import schemas

YEARS = range(2019, 2041)
SUNDAY = 6

# Fixed holidays are keyed by (month, day), movable ones by their offset in days from Easter Sunday.
FIXED_DATE_HOLIDAYS = {
    (1, 1): "Nieuwjaarsdag",
    (12, 25): "Eerste Kerstdag",
    (12, 26): "Tweede Kerstdag",
}
EASTER_OFFSET_HOLIDAYS = {
    -2: "Goede Vrijdag",
    0: "Eerste paasdag",
    1: "Tweede paasdag",
    39: "Hemelvaartsdag",
    49: "Eerste Pinksterdag",
    50: "Tweede Pinksterdag",
}


def dutch_holidays(spark: SparkSession, years: Iterable[int] = YEARS) -> DataFrame:
    holidays = [
        holiday for year in years for holiday in _holidays_for_year(year).items()
    ]
    return spark.createDataFrame(holidays, schemas.INPUTS["holiday_calendar"])


def _holidays_for_year(year: int) -> dict[date, str]:
    holidays = {
        date(year, *month_day): name for month_day, name in FIXED_DATE_HOLIDAYS.items()
    }
    kings_day = date(year, 4, 27)
    holidays[date(year, 4, 26) if kings_day.weekday() == SUNDAY else kings_day] = (
        "Koningsdag"
    )
    if year % 5 == 0:
        holidays[date(year, 5, 5)] = "Bevrijdingsdag"
    return holidays | {
        easter(year) + timedelta(days=offset): name
        for offset, name in EASTER_OFFSET_HOLIDAYS.items()
    }
