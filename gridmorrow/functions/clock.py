"""Column expressions for UTC hours and local calendar days.

Timestamps are shifted with epoch arithmetic and explicit time zone conversions, so results do not depend
on the session time zone. Only midnights are converted from local time to UTC: unlike 02:00, they are
never skipped or repeated in the zones that :func:`gridmorrow.periods.require_zone` accepts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmorrow.settings import TIME_ZONE

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
HOUR_MICROS = HOUR_SECONDS * 1_000_000
LONGEST_DAY_HOURS = 25


def hour_start(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, HOUR_SECONDS))


def is_whole_hour(timestamp: Column | str) -> Column:
    return F.unix_micros(timestamp) % HOUR_MICROS == 0


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * HOUR_MICROS)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole hours elapsed from ``start`` to ``end``. Assumes ``end >= start``."""
    return ((F.unix_seconds(end) - F.unix_seconds(start)) / HOUR_SECONDS).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def local_date(timestamp: Column | str, zone: str = TIME_ZONE) -> Column:
    return utc_date(F.from_utc_timestamp(timestamp, zone))


def local_midnight(day: Column | str, zone: str = TIME_ZONE) -> Column:
    """Return the timestamp at which the local day starts."""
    return F.to_utc_timestamp(utc_midnight(day), zone)


def next_local_midnight(day: Column | str, zone: str = TIME_ZONE) -> Column:
    """Return the timestamp at which the local day ends."""
    return local_midnight(F.date_add(day, 1), zone)


def hours_in_day(day: Column | str, zone: str = TIME_ZONE) -> Column:
    """Return the number of hours in the local day: 23, 24 or 25."""
    return hours_between(local_midnight(day, zone), next_local_midnight(day, zone))


def clock_hour(timestamp: Column | str, zone: str = TIME_ZONE) -> Column:
    """Return the local wall-clock hour, from 0 to 23."""
    return (
        F.pmod(_local_epoch_seconds(timestamp, zone), DAY_SECONDS) / HOUR_SECONDS
    ).cast("int")


def utc_offset_minutes(timestamp: Column | str, zone: str = TIME_ZONE) -> Column:
    return (
        (_local_epoch_seconds(timestamp, zone) - F.unix_seconds(timestamp)) / 60
    ).cast("int")


def format_local_time(timestamp: Column | str, zone: str = TIME_ZONE) -> Column:
    """Format the timestamp as local ``YYYY-MM-DDTHH:MM:SS+HH:MM``, truncating fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    local_text = F.timestamp_add(
        "SECOND", _local_epoch_seconds(timestamp, zone), epoch
    ).cast("string")
    offset = utc_offset_minutes(timestamp, zone)
    hours = (F.abs(offset) / 60).cast("int")
    minutes = F.abs(offset) % 60
    return F.concat(
        F.replace(local_text, F.lit(" "), F.lit("T")),
        F.when(offset < 0, "-").otherwise("+"),
        F.concat_ws(":", F.lpad(hours, 2, "0"), F.lpad(minutes, 2, "0")),
    )


def dst_transition_hour(day: Column | str, zone: str = TIME_ZONE) -> Column:
    """Return the wall-clock hour skipped or repeated by a DST transition, or null on a 24-hour day."""
    midnight = local_midnight(day, zone)
    num_hours = hours_in_day(day, zone)
    offsets = F.sequence(F.lit(0), num_hours - 1)
    num_unshifted = F.size(
        F.filter(
            offsets, lambda hour: clock_hour(add_hours(midnight, hour), zone) == hour
        )
    )
    return F.when(num_hours < 24, num_unshifted).when(num_hours > 24, num_unshifted - 1)


def _local_epoch_seconds(timestamp: Column | str, zone: str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(timestamp, zone))
