"""Release-year extraction from free-text release dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latest year the leading-digits fallback accepts.
DEFAULT_MAX_YEAR = 2026


def _valid_date(y: Column, m: Column, d: Column) -> Column:
    """True when (y, m, d) is a real calendar date with a year from 1 to 9999."""
    month_ok = (y >= 1) & (y <= 9999) & (m >= 1) & (m <= 12)
    last_day = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(month_ok, (d >= 1) & (d <= last_day)).otherwise(F.lit(False))


def release_year(c: str | Column, max_year: int = DEFAULT_MAX_YEAR) -> Column:
    """Year of a free-text release date, as an int, or NULL.

    The whole text is tried against ``yyyy-M-d``, ``yyyy-M``, ``yyyy``,
    ``d-M-yyyy`` and ``M/d/yyyy`` in that order (one- or two-digit month and
    day, four-digit year, a real calendar date, no surrounding spaces).  When
    none matches, four leading digits are taken as the year if it lies from
    1900 to ``max_year``.
    """
    s = F.col(c) if isinstance(c, str) else c

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(s, pattern, idx).try_cast("int")

    ymd = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
    ym = r"^([0-9]{4})-([0-9]{1,2})\z"
    y_only = r"^([0-9]{4})\z"
    dmy = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z"
    mdy = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    lead = r"^([0-9]{4})"

    y1, m1, d1 = part(ymd, 1), part(ymd, 2), part(ymd, 3)
    y2, m2 = part(ym, 1), part(ym, 2)
    y3 = part(y_only, 1)
    d4, m4, y4 = part(dmy, 1), part(dmy, 2), part(dmy, 3)
    m5, d5, y5 = part(mdy, 1), part(mdy, 2), part(mdy, 3)
    y6 = part(lead, 1)

    return (
        F.when(s.rlike(ymd) & _valid_date(y1, m1, d1), y1)
        .when(s.rlike(ym) & (y2 >= 1) & (m2 >= 1) & (m2 <= 12), y2)
        .when(s.rlike(y_only) & (y3 >= 1), y3)
        .when(s.rlike(dmy) & _valid_date(y4, m4, d4), y4)
        .when(s.rlike(mdy) & _valid_date(y5, m5, d5), y5)
        .when(s.rlike(lead) & (y6 >= 1900) & (y6 <= F.lit(int(max_year))), y6)
        .cast("int")
    )
