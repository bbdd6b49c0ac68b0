"""Calendar arithmetic on wall-clock timestamps (``timestamp_ntz``) and dates.

All helpers work on wall-clock fields, so results do not depend on the
session time zone, and all of them stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.date(1970, 1, 1)
# 1970-01-05 was a Monday and 1970-01-03 a Saturday: anchors for week numbers.
MONDAY_ANCHOR = dt.date(1970, 1, 5)
SATURDAY_ANCHOR = dt.date(1970, 1, 3)

UNITS = ("minute", "hour", "day", "week", "month", "quarter", "year")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day_number(c: Column) -> Column:
    return F.datediff(c.cast("date"), F.lit(EPOCH))


def _floor_div(x: Column, k: int) -> Column:
    return F.floor(x / F.lit(k)).cast("long")


def period_index(unit: str, c) -> Column:
    """Number of the ``unit`` period holding ``c``, counted from 1970.

    Weeks start on Monday.  Two values lie in the same period exactly when
    their indexes are equal, so differences count boundaries crossed.
    """
    c = _col(c)
    unit = unit.lower()
    if unit == "minute":
        return (_day_number(c).cast("long") * 1440 + F.hour(c) * 60 + F.minute(c))
    if unit == "hour":
        return _day_number(c).cast("long") * 24 + F.hour(c)
    if unit == "day":
        return _day_number(c).cast("long")
    if unit == "week":
        return _floor_div(F.datediff(c.cast("date"), F.lit(MONDAY_ANCHOR)), 7)
    if unit == "month":
        return F.year(c).cast("long") * 12 + F.month(c) - 1
    if unit == "quarter":
        return F.year(c).cast("long") * 4 + F.quarter(c) - 1
    if unit == "year":
        return F.year(c).cast("long")
    raise ValueError(f"unknown unit {unit!r}; expected one of {UNITS}")


def boundary_diff(unit: str, start, end) -> Column:
    """Unit boundaries crossed from ``start`` to ``end`` (negative if reversed).

    One microsecond across New Year counts as one year, one month, and so on.
    NULL on either side gives NULL.
    """
    return period_index(unit, end) - period_index(unit, start)


def week_start(c, first_day: str = "saturday") -> Column:
    """First day of the week holding ``c`` for weeks starting on ``first_day``."""
    anchors = {"saturday": SATURDAY_ANCHOR, "monday": MONDAY_ANCHOR}
    anchor = anchors[first_day.lower()]
    d = _col(c).cast("date")
    return F.date_sub(d, F.pmod(F.datediff(d, F.lit(anchor)), F.lit(7)).cast("int"))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(_col(c).cast("date"), "month")


# Text stamps such as 2024/03/01 12:00:05 or 2024/03/01 12:00:05.123456.
SLASH_STAMP = r"^(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?$"


def parse_slash_stamp(c) -> Column:
    """Parse ``yyyy/MM/dd HH:mm:ss[.ffffff]`` text to ``timestamp_ntz``.

    Any other text (ISO stamps, empty, ``N/A``, impossible dates such as all
    zeros) gives NULL instead of failing the job.
    """
    s = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(s, SLASH_STAMP, i)

    ok = s.rlike(SLASH_STAMP)
    frac = F.when(part(7) == "", F.lit(".0")).otherwise(part(7))
    seconds = F.concat(part(6), frac).cast("decimal(16,6)")
    stamp = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), seconds)
    return F.when(ok & (part(6).cast("int") < 60), stamp)


def epoch_seconds_to_date(c) -> Column:
    """Calendar date (UTC) of an epoch-seconds count."""
    return F.to_date(F.timestamp_seconds(_col(c)))


def month_label(c) -> Column:
    """Month label such as ``Mar-2024``."""
    return F.date_format(_col(c), "MMM-yyyy")


def utc_to_zone(c, zone: str) -> Column:
    """Wall time in ``zone`` of a UTC wall-clock timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(c))


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime, date or ISO text.

    Built from text, so it names the same wall-clock time whatever the session
    or Python time zone (a bare ``lit(datetime)`` is zoned).
    """
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def literal(value) -> Column:
    """``ts_literal`` for datetimes, a plain literal for anything else."""
    return ts_literal(value) if isinstance(value, dt.datetime) else F.lit(value)


def as_datetime(value) -> dt.datetime:
    """Normalise a run time given as text, date or datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return value.replace(tzinfo=None)


def minus_months(value, months: int) -> dt.datetime:
    """Calendar subtraction of whole months, clamping the day of month."""
    v = as_datetime(value)
    y, m = divmod(v.year * 12 + v.month - 1 - months, 12)
    m += 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return v.replace(year=y, month=m, day=min(v.day, last))
