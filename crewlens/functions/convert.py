"""Casts and conversions with explicit NULL behaviour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_cast(c, to: str) -> Column:
    """Cast that yields NULL instead of failing on text that does not parse."""
    return _col(c).try_cast(to)


def period_end(c, unit: str) -> Column:
    """Last day of the month or quarter holding a date."""
    d = _col(c).cast("date")
    if unit == "month":
        return F.last_day(d)
    if unit == "quarter":
        return F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1)
    if unit == "year":
        return F.date_sub(F.add_months(F.trunc(d, "year"), 12), 1)
    raise ValueError("unit must be month, quarter or year")


def array_text(c) -> Column:
    """Array rendered as ``[1,2,3]`` (JSON, no spaces)."""
    return F.to_json(_col(c))


def json_field(c, index: int, key: str) -> Column:
    """``key`` of element ``index`` of a JSON array held as text; NULL on bad JSON."""
    return F.get_json_object(_col(c), f"$[{index}].{key}")
