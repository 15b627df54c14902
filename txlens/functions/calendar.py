"""Time-of-day, weekday and banking-calendar predicates on wall-clock timestamps.

Everything works on ``timestamp_ntz`` values through field extraction
(``hour``, ``minute``, ``second``, ``weekday``), which never shifts a
wall-clock time for daylight saving, whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_of_day(ts: str | Column) -> Column:
    """Seconds since midnight of a wall-clock timestamp."""
    ts = _col(ts)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def clock_seconds(text: str) -> int:
    """'HH:mm:ss' as seconds since midnight."""
    h, m, s = (int(part) for part in text.split(":"))
    return h * 3600 + m * 60 + s


def time_of_day(ts: str | Column) -> Column:
    """The time part of a timestamp as 'HH:mm:ss' text; null for a null timestamp."""
    ts = _col(ts)
    return F.when(ts.isNotNull(), F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts)))


def is_weekend(ts: str | Column) -> Column:
    """Saturday or Sunday (``weekday`` numbers Monday 0 to Sunday 6)."""
    return F.weekday(_col(ts)).isin(5, 6)


def elapsed(unit: str, start: str | Column, end: str | Column) -> Column:
    """Whole days, hours or minutes from one wall-clock time to another, cut towards zero.

    The difference of two times without a zone is an interval without one,
    so no hour is won or lost where the session's zone changes its clocks.
    """
    between = _col(end) - _col(start)
    days, hours, minutes = (F.date_part(F.lit(part), between).cast("long") for part in ("DAY", "HOUR", "MINUTE"))
    return {"DAY": days, "HOUR": days * 24 + hours, "MINUTE": (days * 24 + hours) * 60 + minutes}[unit]


@dataclass(frozen=True)
class BankingCalendar:
    """Opening hours and holidays of the branch network.

    A transaction is out of hours before ``opens`` or after ``closes``; both
    exact times are within hours.  The defaults are the bank's audit rule:
    09:00:00 to 16:00:00, with 25 and 26 December 2022 as holidays.
    """

    opens: str = "09:00:00"
    closes: str = "16:00:00"
    holidays: tuple[str, ...] = field(default=("2022-12-25", "2022-12-26"))

    def out_of_hours(self, ts: str | Column) -> Column:
        """Flag for a timestamp outside banking hours, on a weekend or on a holiday.

        Null when the timestamp is null, so a filter on it drops such rows.
        """
        ts = _col(ts)
        secs = seconds_of_day(ts)
        holiday_dates = [F.lit(dt.date.fromisoformat(d)) for d in self.holidays]
        flagged = (secs < clock_seconds(self.opens)) | (secs > clock_seconds(self.closes)) | is_weekend(ts)
        if holiday_dates:
            flagged = flagged | F.to_date(ts).isin(*holiday_dates)
        return F.when(ts.isNotNull(), flagged)


DEFAULT_CALENDAR = BankingCalendar()
