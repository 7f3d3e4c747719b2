"""UTC calendar arithmetic on epoch seconds and timestamps.

Every result is computed from the instant itself, so it is the same whatever the
session time zone is.  The expressions are plain column arithmetic and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = 86_400_000_000

#: Weekday names in ``dayofweek`` order, 1 = Sunday to 7 = Saturday.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(epoch_seconds: Column | str) -> Column:
    """Epoch seconds as a timestamp instant; null stays null."""
    return F.timestamp_seconds(_col(epoch_seconds))


def epoch_of(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp (floor), independent of the session zone."""
    return F.unix_seconds(_col(ts))


def utc_day_number(epoch_seconds: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar day holding the instant."""
    e = _col(epoch_seconds)
    return ((e - F.pmod(e, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(utc_day_number(epoch_seconds))


def utc_day_start(epoch_seconds: Column | str) -> Column:
    """Midnight UTC of the instant's day, as a timestamp."""
    e = _col(epoch_seconds)
    return F.timestamp_seconds(e - F.pmod(e, F.lit(SECONDS_PER_DAY)))


def utc_day_start_ts(ts: Column | str) -> Column:
    """Midnight UTC of a timestamp's day, as a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_DAY)))


def utc_hour(epoch_seconds: Column | str) -> Column:
    """Hour of day 0-23 in UTC."""
    return (F.pmod(_col(epoch_seconds), F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def utc_minute(epoch_seconds: Column | str) -> Column:
    """Minute of the hour 0-59 in UTC."""
    return (F.pmod(_col(epoch_seconds), F.lit(3600)) / F.lit(60)).cast("int")


def two_digits(n: Column) -> Column:
    """An integer 0-99 as two-digit text, such as ``07``."""
    return F.lpad(n.cast("string"), 2, "0")


def weekday_name(weekday: Column | str) -> Column:
    """Name of a ``dayofweek`` number; ``N/A`` when it is null."""
    w = _col(weekday)
    expr = F.when(w == 1, WEEKDAY_NAMES[0])
    for number, name in enumerate(WEEKDAY_NAMES[1:], start=2):
        expr = expr.when(w == number, name)
    return expr.otherwise("N/A")


def time_parts(epoch_seconds: Column | str) -> dict[str, Column]:
    """All calendar parts of epoch seconds in UTC, keyed by output column name."""
    e = _col(epoch_seconds)
    day = utc_date(e)
    hour = utc_hour(e)
    return {
        "order_ts": epoch_to_timestamp(e),
        "order_date": day,
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "hour": hour,
        "minute": utc_minute(e),
        "hour_text": two_digits(hour),
        "weekday": F.dayofweek(day),
        "day_start": utc_day_start(e),
    }
