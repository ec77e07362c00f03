"""Date and time expressions, all native Spark columns.

Timestamps are naive UTC (``TIMESTAMP_NTZ``). ``date_trunc`` would turn them
into session-zone timestamps, so hour flooring rebuilds the value from its
parts with ``make_timestamp_ntz`` and keeps the type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to_hour(ts: Column) -> Column:
    """The start of the clock hour containing ``ts`` (``TIMESTAMP_NTZ``)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def floor_to_minutes(ts: Column, minutes: int) -> Column:
    """The start of the ``minutes``-long slot containing ``ts``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.floor(F.minute(ts) / minutes) * minutes, F.lit(0))


def ntz_literal(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal of a datetime; aware values are taken in
    UTC. Built from text, so neither the Python nor the session time zone
    shifts it."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Calendar parts of an hour: hour, weekday (Monday 0), month, weekend flag,
    ISO week and day of year."""
    dow = F.weekday(ts)
    return {
        "hour": F.hour(ts).cast("int"),
        "day_of_week": dow.cast("int"),
        "month": F.month(ts).cast("int"),
        "is_weekend": dow.isin(5, 6),
        "week_of_year": F.weekofyear(ts).cast("int"),
        "day_of_year": F.dayofyear(ts).cast("int"),
    }


_INT_TEXT = r"^[+-]?[0-9]+$"


def hour_ending_timestamp(opr_day: Column, hour_ending: Column,
                          hour24: str = "next_day", source_tz: str | None = None) -> Column:
    """Timestamp of an operating day plus an hour-ending label.

    Both parts are trimmed. The day is year-month-day with one- or two-digit
    month and day; the hour is the integer before any ``:``. Hours 1-23 give
    the day plus ``h - 1`` hours; hour 24 gives the next day at 00:00 (so it
    coincides with the next day's hour 1), or 23:00 of the same day with
    ``hour24='same_day'``. Anything else is null. The operating day is taken
    as UTC unless ``source_tz`` names its zone, in which case the result is
    converted to naive UTC.
    """
    day_text = F.trim(opr_day)
    day_rx = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    day = F.when(day_text.rlike(day_rx), civil_timestamp(
        *[F.regexp_extract(day_text, day_rx, i) for i in (1, 2, 3)]))
    head = F.trim(F.split_part(F.trim(hour_ending), F.lit(":"), F.lit(1)))
    h = F.when(head.rlike(_INT_TEXT), head.try_cast("int"))
    offset = F.when(h.between(1, 23), h - 1).when(h == 24, F.lit(24 if hour24 == "next_day" else 23))
    start = day
    local = F.when(offset.isNotNull() & start.isNotNull(), F.timestamp_add("HOUR", offset, start))
    if source_tz:
        return F.convert_timezone(F.lit(source_tz), F.lit("UTC"), local)
    return local


def parse_period(period: Column) -> Column:
    """An hour-precision period ``yyyy-M-d'T'H`` (hour 0-23) as a timestamp;
    null when the whole text does not have that form or is not a real date."""
    rx = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2})\z"
    parts = [F.regexp_extract(period, rx, i) for i in (1, 2, 3, 4)]
    return F.when(period.rlike(rx), civil_timestamp(*parts))


def civil_timestamp(year: Column, month: Column, day: Column, hour: Column | None = None,
                    minute: Column | None = None) -> Column:
    """A naive timestamp from calendar-part text or numbers; null when the
    parts do not name a real time. No time zone is involved."""
    def part(c):
        return F.lit(0) if c is None else c.try_cast("int")
    return F.try_make_timestamp_ntz(part(year), part(month), part(day), part(hour), part(minute),
                                    F.lit(0).cast("decimal(16,6)"))


_ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?\z"


def parse_iso_local(text: Column) -> Column:
    """ISO local date-time text (``2024-05-01T00:00``, seconds optional) as a
    timestamp; null for anything else, such as a month or a date alone."""
    return F.when(text.rlike(_ISO_LOCAL), text.try_cast("timestamp_ntz"))


def resolve_period(start, end, as_of: dt.datetime | None, default_days: float = 30):
    """Turn optional range bounds into an inclusive ``(lo, hi)`` pair.

    A bound is ``None``, date text or a ``datetime``. Text means 00:00 of that
    day, except that an end given as text at midnight means 23:59:59 of that
    day. If either bound is missing, both become the ``default_days`` before
    ``as_of`` and ``as_of``. Zone-aware values are converted to UTC and made
    naive.
    """
    if start is None or end is None:
        if as_of is None:
            raise ValueError("as_of is required when a range bound is missing")
        as_of = _naive_utc(as_of)
        return as_of - dt.timedelta(days=default_days), as_of
    return _bound(start, end_of_day=False), _bound(end, end_of_day=True)


def _naive_utc(value: dt.datetime) -> dt.datetime:
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _bound(value, end_of_day: bool) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return _naive_utc(value)
    if isinstance(value, dt.date):
        value = value.isoformat()
    parsed = _naive_utc(dt.datetime.fromisoformat(str(value).strip()))
    if end_of_day and parsed.time() == dt.time(0, 0):
        parsed = parsed.replace(hour=23, minute=59, second=59)
    return parsed
