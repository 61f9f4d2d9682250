"""Epoch-millisecond and calendar functions, all independent of the session time zone.

Event times arrive as epoch milliseconds (UTC). Star tables store
``start_time`` as TIMESTAMP_NTZ holding UTC wall-clock time, so every
calendar part below is read from wall-clock fields and never shifts with
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def epoch() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("MILLISECOND", _col(ms), epoch())


def add_time_units(unit: str, n: Column | str, t: Column | str) -> Column:
    """Add a per-row number of ``unit`` (YEAR, MONTH, DAY, HOUR, ...) to ``t``."""
    return F.timestamp_add(unit, _col(n), _col(t))


def hour_number(ms: Column | str) -> Column:
    """Whole hours since the epoch, floored toward the past (negative ms too)."""
    return _floor_div(_col(ms), MS_PER_HOUR)


def _floor_div(ms: Column, unit: int) -> Column:
    # Subtracting the non-negative remainder leaves an exact multiple, so the
    # division is exact for every bigint value and rounds toward the past.
    return ((ms - F.pmod(ms, F.lit(unit))) / F.lit(unit)).cast("bigint")


def hour_bucket(ms: Column | str) -> Column:
    """Epoch milliseconds floored to the hour, as UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("HOUR", hour_number(ms), epoch())


def shift_hour(h: Column | str) -> Column:
    """The start time the legacy date arithmetic produces from an hour ``h``.

    It is the first day of the month after ``h``'s month, plus
    day-of-month(h) days, plus hour(h) hours: 2018-11-01 21:00 becomes
    2018-12-02 21:00, and 2019-01-31 and 2019-02-03 both become 2019-03-04.
    """
    h = _col(h)
    day = F.date_add(F.last_day(h.cast("date")), F.dayofmonth(h) + F.lit(1))
    return F.timestamp_add("HOUR", F.hour(h), day.cast("timestamp_ntz"))


def hour_bucket_shifted(ms: Column | str) -> Column:
    """``shift_hour`` of the floored hour of epoch milliseconds."""
    return shift_hour(hour_bucket(ms))


def start_time(ms: Column | str, hour_mode: str = "floor") -> Column:
    """The fact/time start time of an event, in ``floor`` or ``shifted`` mode."""
    if hour_mode == "floor":
        return hour_bucket(ms)
    if hour_mode == "shifted":
        return hour_bucket_shifted(ms)
    raise ValueError(f"hour_mode must be 'floor' or 'shifted', not {hour_mode!r}")


def week_of_year(t: Column | str) -> Column:
    """ISO 8601 week number, reported beside the calendar year."""
    return F.weekofyear(_col(t))


def weekday_sunday_zero(t: Column | str) -> Column:
    """Weekday with Sunday 0 through Saturday 6."""
    return F.dayofweek(_col(t)) - F.lit(1)


def years_since_epoch(t: Column | str) -> Column:
    return F.year(_col(t)) - F.lit(1970)


def epoch_day(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_add(F.lit("1970-01-01").cast("date"), _floor_div(_col(ms), MS_PER_DAY).cast("int"))


def calendar_parts(t: Column | str) -> list[Column]:
    """hour, day, week, month, year, weekday of a TIMESTAMP_NTZ, as named int columns."""
    t = _col(t)
    return [
        F.hour(t).cast("int").alias("hour"),
        F.dayofmonth(t).cast("int").alias("day"),
        week_of_year(t).cast("int").alias("week"),
        F.month(t).cast("int").alias("month"),
        F.year(t).cast("int").alias("year"),
        weekday_sunday_zero(t).cast("int").alias("weekday"),
    ]
