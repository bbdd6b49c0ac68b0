"""Numeric helpers: equal-width buckets, NULL-safe sums and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles and miles-to-kilometres factor of the distance formula.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def width_bucket(c, lo: float, hi: float, n: int) -> Column:
    """Equal-width bucket 1..n of [lo, hi); 0 below, n+1 at or above ``hi``.

    A value on an inner edge goes to the upper bucket; NULL stays NULL.
    """
    x = _col(c).cast("double")
    width = (hi - lo) / n
    inner = (F.floor((x - F.lit(lo)) / F.lit(width)) + 1).cast("int")
    return (F.when(x.isNull(), F.lit(None).cast("int"))
            .when(x < lo, F.lit(0))
            .when(x >= hi, F.lit(n + 1))
            .otherwise(F.least(inner, F.lit(n))))


def safe_sum(*cols) -> Column:
    """Row-wise sum treating NULL as zero; never NULL."""
    total = None
    for c in cols:
        term = F.coalesce(_col(c), F.lit(0))
        total = term if total is None else total + term
    return total


def haversine(lat1, lon1, lat2, lon2, unit: str = "km") -> Column:
    """Great-circle distance between two points in degrees, in ``mi`` or ``km``."""
    la1, lo1, la2, lo2 = (_col(c).cast("double") for c in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin(F.radians((la2 - la1) / 2)), 2)
         + F.cos(F.radians(la1)) * F.cos(F.radians(la2))
         * F.pow(F.sin(F.radians((lo2 - lo1) / 2)), 2))
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(a))
    if unit == "mi":
        return miles
    if unit == "km":
        return miles * KM_PER_MILE
    raise ValueError("unit must be 'mi' or 'km'")
