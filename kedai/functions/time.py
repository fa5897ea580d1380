"""Parsing and calendar helpers for the two time zones the business uses.

Windows and local reports use Asia/Jakarta; stored instants and fact dates are
UTC.  The session time zone is pinned to UTC (see ``kedai.session``), so casts
between instants and wall-clock values are UTC casts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

JAKARTA = "Asia/Jakarta"

# Order timestamps: 'yyyy-MM-dd HH:mm:ss' followed by a space and a +HHmm/-HHmm offset.
OFFSET_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
OFFSET_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss Z"
PLAIN_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
PLAIN_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_offset_timestamp(text: Column) -> Column:
    """Instant named by 'yyyy-MM-dd HH:mm:ss +HHmm', or null if it names no real instant."""
    return F.when(text.rlike(OFFSET_TIMESTAMP_PATTERN),
                  F.try_to_timestamp(text, F.lit(OFFSET_TIMESTAMP_FORMAT)))


def parse_plain_date(text: Column) -> Column:
    """A real calendar date written exactly as yyyy-MM-dd, else null."""
    return F.when(text.rlike(PLAIN_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_plain_datetime(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd' read as UTC; null when neither names a real time."""
    return (F.when(text.rlike(PLAIN_DATETIME_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
            .when(text.rlike(PLAIN_DATE_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))))


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(instant)


def local_date(instant: Column, zone: str = JAKARTA) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(F.from_utc_timestamp(instant, zone))


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall-clock reading of an instant, as a timestamp without zone."""
    return instant.cast("timestamp_ntz")


def year_month(date_col: Column) -> tuple[Column, Column]:
    return F.year(date_col).alias("year_"), F.month(date_col).alias("month_")


def zone_bound(text: str, zone: str = JAKARTA, end_of_day: bool = False) -> _dt.datetime:
    """A window bound as an aware UTC datetime.

    Accepts 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss' (both read in ``zone``) or either
    with a '+HHmm' offset.  A bare end date means the start of that day, as the
    feeds' inclusive bounds do, unless ``end_of_day`` asks for its last second.
    """
    from zoneinfo import ZoneInfo

    text = text.strip()
    for fmt in ("%Y-%m-%d %H:%M:%S %z", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            value = _dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
        if fmt == "%Y-%m-%d" and end_of_day:
            value = value.replace(hour=23, minute=59, second=59)
        if value.tzinfo is None:
            value = value.replace(tzinfo=ZoneInfo(zone))
        return value.astimezone(_dt.timezone.utc)
    raise ValueError(f"unreadable window bound {text!r}")


def zoned_clock(now: _dt.datetime, zone: str = JAKARTA, days_back: int = 0, as_date: bool = True) -> str:
    """``now`` in ``zone`` less ``days_back`` days, as 'yyyy-MM-dd' or with its offset."""
    from zoneinfo import ZoneInfo

    if now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    local = now.astimezone(ZoneInfo(zone)) - _dt.timedelta(days=days_back)
    return local.strftime("%Y-%m-%d") if as_date else local.strftime("%Y-%m-%d %H:%M:%S %z")


def trailing_window(now: _dt.datetime, start: str | None, end: str | None, channel: str,
                    zone: str = JAKARTA) -> tuple[str, str]:
    """Default run window, each missing or empty bound defaulted on its own.

    Online: the last 24 hours up to ``now``.  Offline: yesterday and today, as dates.
    """
    if channel == "online":
        default_start = zoned_clock(now, zone, days_back=1, as_date=False)
        default_end = zoned_clock(now, zone, as_date=False)
    else:
        default_start = zoned_clock(now, zone, days_back=1)
        default_end = zoned_clock(now, zone)
    return (start or default_start), (end or default_end)
