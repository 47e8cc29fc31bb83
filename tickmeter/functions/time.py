"""Date and time parsing, calendar parts and the day/night and weekend bins.

Parsing never raises on bad text (ANSI mode stays on): unparseable values are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_timestamp(text) -> Column:
    """Wall-clock text (yyyy-MM-dd HH:mm:ss) to a zone-less timestamp; NULL when it does not parse.

    The session's time zone plays no part, so an hour that a zone skips in spring stays as written.
    """
    t = _col(text)
    return F.when(t.rlike(_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def wall_seconds(time) -> Column:
    """Seconds on the clock since 1970-01-01 00:00:00 of a zone-less timestamp."""
    t = _col(time)
    return (F.unix_date(t.cast("date")).cast("bigint") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
            + F.second(t))


def hour_start(time) -> Column:
    """The full hour that a zone-less timestamp falls in."""
    t = _col(time)
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t), F.second(t).cast("decimal(18,6)"))


def parse_date(text, fmt: str = DATE_FORMAT) -> Column:
    """Date text to a date; NULL when it does not parse."""
    return F.try_to_date(_col(text), fmt)


def days_ago(date, as_of=None) -> Column:
    """Calendar days from ``date`` to ``as_of`` (today when omitted); negative after it."""
    ref = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return F.datediff(ref, _col(date))


def day_night(hour, first: int = 8, last: int = 20) -> Column:
    """'day' for hours first..last inclusive (so 20:59:59 is day), else 'night' (NULL too)."""
    return F.when(_col(hour).between(first, last), F.lit("day")).otherwise(F.lit("night"))


def weekend_flag(day_of_week) -> Column:
    """1 on Sunday (1) and Saturday (7), else 0; a NULL day is 0."""
    return F.when(_col(day_of_week).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


_CLOCK_PATTERN = r"^([0-9]+):([0-9]+):([0-9]+)$"


def clock_seconds(text) -> Column:
    """'H:MM:SS' text to seconds since midnight.

    NULL unless the text is three integer fields with hours 0-23 and minutes
    and seconds 0-59; an unpadded hour ('6:56:38') is accepted.
    """
    t = _col(text)
    parts = [F.regexp_extract(t, _CLOCK_PATTERN, i).try_cast("int") for i in (1, 2, 3)]
    h, m, s = parts
    valid = t.rlike(_CLOCK_PATTERN) & h.between(0, 23) & m.between(0, 59) & s.between(0, 59)
    return F.when(valid, h * 3600 + m * 60 + s)
