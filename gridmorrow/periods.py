"""Half-open time intervals used as job parameters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from operator import or_
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmorrow.settings import LOOKBACK_DAYS, TIME_ZONE

Bound = date | datetime | str
HOUR = timedelta(hours=1)


def require_zone(zone: str) -> None:
    """Raise ``ValueError`` if the zone's days are not 23 to 25 whole UTC hours or its offset changes at midnight."""
    year_start = datetime(datetime.now(UTC).year, 1, 1, tzinfo=ZoneInfo(zone))
    for midnight in (
        year_start + timedelta(days=day_index) for day_index in range(366)
    ):
        midnight_offsets = {
            (midnight + sign * timedelta(minutes=30)).replace(fold=sign > 0).utcoffset()
            for sign in (-1, 1)
        }
        offset_change = abs(
            (midnight + timedelta(days=1)).utcoffset() - midnight.utcoffset()
        )
        if (
            len(midnight_offsets) > 1
            or midnight.utcoffset() % HOUR
            or offset_change > HOUR
        ):
            raise ValueError(f"The days of {zone} cannot be laid out in whole hours.")


def resolve_date(day: date | None, days_ago: int = 0) -> date:
    """Return ``day``, defaulting to the current local date minus ``days_ago``."""
    return day or datetime.now(ZoneInfo(TIME_ZONE)).date() - timedelta(days=days_ago)


def to_instant(bound: Bound, zone: str = TIME_ZONE) -> datetime:
    """Convert a bound to a UTC datetime. Naive values are interpreted in ``zone``, and dates as local midnight."""
    if isinstance(bound, str):
        bound = datetime.fromisoformat(bound)
    if not isinstance(bound, datetime):
        bound = datetime.combine(bound, time.min)
    if bound.tzinfo is None:
        bound = bound.replace(tzinfo=ZoneInfo(zone))
        if bound.replace(fold=0).utcoffset() != bound.replace(fold=1).utcoffset():
            raise ValueError(
                f"{bound:%Y-%m-%d %H:%M} falls in a clock change; give its offset."
            )
    return bound.astimezone(UTC)


def to_local_day(bound: Bound) -> date:
    """Convert ``bound`` to a local date, raising ``ValueError`` if it is not local midnight."""
    local_datetime = to_instant(bound).astimezone(ZoneInfo(TIME_ZONE))
    if local_datetime.time() != time.min:
        raise ValueError(f"{bound} is not the start of a whole local day.")
    return local_datetime.date()


class Period:
    """A time interval from ``start`` (inclusive) to ``end`` (exclusive). Either side may be unbounded."""

    def __init__(
        self,
        start: Bound | None = None,
        end: Bound | None = None,
        zone: str = TIME_ZONE,
    ):
        self.start = None if start is None else to_instant(start, zone)
        self.end = None if end is None else to_instant(end, zone)
        if self.start and self.end and self.start >= self.end:
            raise ValueError(f"The start {start} must lie before the end {end}.")

    @classmethod
    def of_days(cls, first_day: date, last_day: date | None = None) -> Period:
        """Create a period of local days from ``first_day`` through ``last_day``, which defaults to ``first_day``."""
        return cls(first_day, (last_day or first_day) + timedelta(days=1))

    @classmethod
    def history_of(cls, day: date) -> Period:
        """Return the lookback window of local days used to compute the load features for ``day``."""
        return cls(day - timedelta(days=LOOKBACK_DAYS), day)

    def on_clocks_of(self, zone: str) -> Period:
        """Return a period with the same wall-clock bounds in ``zone`` as this one has in the default time zone."""
        default_zone = ZoneInfo(TIME_ZONE)
        start, end = (
            bound and bound.astimezone(default_zone).replace(tzinfo=None)
            for bound in (self.start, self.end)
        )
        return Period(start, end, zone)

    def with_history(self) -> Period:
        """Return this period extended backwards to cover the feature lookback window of its first day."""
        return Period(
            self.start and self.start - timedelta(days=LOOKBACK_DAYS + 2), self.end
        )

    def overlaps(self, other: Period) -> bool:
        bound_pairs = (self.start, other.end), (other.start, self.end)
        return not any(start and end and end <= start for start, end in bound_pairs)

    def covers(self, other: Period) -> bool:
        covers_start = not self.start or (other.start and self.start <= other.start)
        return bool(
            covers_start and (not self.end or (other.end and other.end <= self.end))
        )

    def contains(self, column: str) -> Column:
        """Build a range filter on the untransformed column, which allows Parquet predicate pushdown."""
        return self.meets(column, column)

    def meets(self, first: Column | str, last: Column | str) -> Column:
        """Build a predicate that checks whether the inclusive range ``first`` to ``last`` overlaps this period."""
        first, last = (
            F.col(bound) if isinstance(bound, str) else bound for bound in (first, last)
        )
        condition = F.lit(True)
        if self.start:
            condition &= last >= F.lit(self.start)
        if self.end:
            condition &= first < F.lit(self.end)
        return condition

    def require_whole_hours(self) -> None:
        for bound in filter(None, (self.start, self.end)):
            if bound.minute or bound.second or bound.microsecond:
                raise ValueError(f"The bound {bound.isoformat()} is not a whole hour.")

    def __repr__(self) -> str:
        return f"Period({self.start}, {self.end})"


ALL_TIME = Period()


def in_any_period(periods: Sequence[Period], column: str) -> Column:
    return reduce(or_, (period.contains(column) for period in periods))
