"""Epoch-microsecond arithmetic as built-in column expressions.

Every result is computed with integer arithmetic on the long value, so it is in UTC
whatever the session time zone is, and stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_div(c: str | Column, n: int) -> Column:
    """Integer division truncating toward zero (Spark's ``div``)."""
    return F.call_function("div", col(c), F.lit(n))


def floor_div(c: str | Column, n: int) -> Column:
    """Integer division rounding toward negative infinity."""
    c = col(c)
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n))


def truncated_seconds(event_time: str | Column) -> Column:
    """Whole seconds of an epoch-microsecond value, truncated toward zero."""
    return trunc_div(event_time, MICROS_PER_SECOND)


def seconds_to_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).cast("int"))


def seconds_to_hms(seconds: Column) -> Column:
    """UTC time of day of epoch seconds as ``HH:mm:ss``."""
    sod = F.pmod(seconds, F.lit(SECONDS_PER_DAY))

    def two_digits(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        two_digits(F.call_function("div", sod, F.lit(3600))),
        F.lit(":"),
        two_digits(F.call_function("div", sod % 3600, F.lit(60))),
        F.lit(":"),
        two_digits(sod % 60),
    )


def local_wall_clock(seconds: Column, timezone: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock text of epoch seconds in ``timezone``.

    Works on TIMESTAMP_NTZ values, so the session time zone never enters; daylight-saving
    transitions follow the zone's rules.
    """
    utc = F.timestamp_add("SECOND", seconds, F.lit(datetime.datetime(1970, 1, 1)).cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc).cast("string")


def event_date_part(event_time: str | Column, timezone: str = "UTC") -> Column:
    """``yyyy-MM-dd`` of the event's truncated second (UTC unless ``timezone`` is given)."""
    seconds = truncated_seconds(event_time)
    if timezone == "UTC":
        return seconds_to_date(seconds).cast("string")
    return F.substring(local_wall_clock(seconds, timezone), 1, 10)


def event_time_part(event_time: str | Column, timezone: str = "UTC") -> Column:
    """``HH:mm:ss`` of the event's truncated second (UTC unless ``timezone`` is given)."""
    seconds = truncated_seconds(event_time)
    if timezone == "UTC":
        return seconds_to_hms(seconds)
    return F.substring(local_wall_clock(seconds, timezone), 12, 8)


def millisecond_part(event_time: str | Column) -> Column:
    """Sub-second remainder in milliseconds, rounded half away from zero.

    The remainder keeps the dividend's sign and is rounded without carrying into the
    seconds, so 999,500 microseconds and more give 1000.0.
    """
    return F.round((col(event_time) % F.lit(MICROS_PER_SECOND)) / F.lit(1000.0), 0)


def utc_date(event_time: str | Column) -> Column:
    """UTC calendar date of an epoch-microsecond instant (floored to the day)."""
    return F.date_from_unix_date(floor_div(event_time, MICROS_PER_DAY).cast("int"))


def utc_hour_of_truncated_second(event_time: str | Column) -> Column:
    """UTC hour of day (0-23) of the event's truncated second."""
    return F.call_function("div", F.pmod(truncated_seconds(event_time), F.lit(SECONDS_PER_DAY)), F.lit(3600)).cast("int")


def hour_of_day(micros: str | Column) -> Column:
    """Hour of day (0-23) of an epoch-microsecond value, flooring to whole seconds."""
    return F.call_function("div", F.pmod(col(micros), F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_HOUR)).cast("int")


def date_to_micros(d: str | Column) -> Column:
    """Epoch microseconds of midnight UTC starting date ``d``."""
    return F.unix_date(col(d)).cast("long") * F.lit(MICROS_PER_DAY)
