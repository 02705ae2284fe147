"""Time keys derived from epoch seconds or from ``yyyyMMddHHmmss`` text, in UTC.

All keys are computed from epoch-second arithmetic or from the digits of the
text, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
TEN_MINUTES = 600


def day_text(epoch_seconds: Column) -> Column:
    """UTC calendar day of an epoch-second time, as ``yyyyMMdd`` text."""
    return F.date_format(F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int")), "yyyyMMdd")


def day_int(epoch_seconds: Column) -> Column:
    """UTC calendar day as the integer ``yyyyMMdd``."""
    return day_text(epoch_seconds).cast("int")


def hour_of_day(epoch_seconds: Column) -> Column:
    """UTC hour 0..23 of an epoch-second time."""
    return F.floor(F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def floor_to(epoch_seconds: Column, width_seconds: int) -> Column:
    """Start of the ``width_seconds`` interval holding the time, in epoch seconds."""
    return (epoch_seconds - F.pmod(epoch_seconds, F.lit(width_seconds))).cast("long")


def compact_time(text: Column) -> Column:
    """The instant written by the first 14 characters of ``text`` as
    ``yyyyMMddHHmmss`` in UTC, or NULL if they are not a real date and time.

    Parsing is strict: 31 February and second 60 give NULL instead of rolling over.
    """
    head = F.substring(text, 1, 14)

    def part(start: int, length: int) -> Column:
        return F.substring(head, start, length).cast("int")

    return F.when(
        head.rlike(r"\A[0-9]{12}[0-5][0-9]\z"),
        F.try_make_timestamp(
            part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2), F.lit("UTC")
        ),
    )


def shift_day(day: Column, days: int) -> Column:
    """``yyyyMMdd`` text of the calendar day ``days`` after ``day`` (a date column)."""
    return F.date_format(F.date_add(day, days), "yyyyMMdd")


def strict_timestamp(text: Column) -> Column:
    """The UTC instant written as ``yyyy-MM-dd HH:mm:ss``, or NULL.

    Every field must have its full width and the date must exist, so
    ``2018-02-31 00:00:00``, ``2018-4-9 1:1:1`` and trailing text give NULL.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(
        text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"),
        F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2), F.lit("UTC")),
    )


def timestamp_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text in UTC."""
    epoch = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(epoch / SECONDS_PER_DAY).cast("int"))
    seconds = F.pmod(epoch, F.lit(SECONDS_PER_DAY))
    clock = F.format_string("%02d:%02d:%02d", (seconds / 3600).cast("int"), (F.pmod(seconds, F.lit(3600)) / 60).cast("int"),
                            F.pmod(seconds, F.lit(60)).cast("int"))
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), clock)
