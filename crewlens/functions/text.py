"""URL pieces by plain string cuts, and text clean-up expressions.

The URL rules are deliberately simple: the scheme is optional, a port stays
in the host, ``id=`` also matches inside ``uid=``, and no decoding happens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


SCHEMES = ("android-app://", "http://", "https://")


def _without_scheme(c) -> Column:
    s = _col(c)
    for scheme in SCHEMES:
        s = F.replace(s, F.lit(scheme), F.lit(""))
    return s


def url_host(c) -> Column:
    """Host (with port), without the scheme."""
    return F.split_part(F.split_part(_without_scheme(c), F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(c) -> Column:
    """What follows the host's '/', up to a '?'; a bare host is its own path.

    A host followed by a query alone has an empty path.
    """
    rest = _without_scheme(c)
    bare = ~F.contains(rest, F.lit("/")) & ~F.contains(rest, F.lit("?"))
    return F.when(bare, rest).otherwise(F.regexp_extract(rest, "^[^/]*/([^?]*)", 1))


def url_parameter(c, name: str) -> Column:
    """Value after the first ``name=`` up to the next '&'; '' becomes NULL."""
    s = _col(c)
    value = F.split_part(F.split_part(s, F.lit(f"{name}="), F.lit(2)), F.lit("&"), F.lit(1))
    return F.nullif(value, F.lit(""))


def blank_to_null(c) -> Column:
    """'' becomes NULL; strings of blanks stay."""
    return F.nullif(_col(c), F.lit(""))
