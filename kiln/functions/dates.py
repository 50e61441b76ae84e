"""Date expressions: integer yyyymmdd parsing, UTC calendar days and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def passes_int_date_guard(c: Column | str) -> Column:
    """True for a non-negative integer whose decimal text has exactly eight digits."""
    col = _col(c)
    return col.isNotNull() & (col >= 0) & (F.length(col.cast("string")) == 8)


def parse_int_date(c: Column | str) -> Column:
    """A ``yyyymmdd`` integer as a date.

    NULL when the value is NULL, negative, not eight digits long, or names no
    real calendar day (such as 20130231). Days are counted on from the first of
    the month, which is several times faster than parsing text; a day that
    doesn't exist ends up in another month.
    """
    col = _col(c)
    year, month, day = F.floor(col / 10000).cast("int"), F.floor(col / 100).cast("int") % 100, col % 100
    first = F.make_date(year, F.greatest(F.lit(1), F.least(F.lit(12), month)), F.lit(1))
    parsed = F.date_add(first, (day - 1).cast("int"))
    return F.when(col.between(10_000_000, 99_999_999) & (F.month(parsed) == month), parsed)


def is_impossible_int_date(c: Column | str) -> Column:
    """True for values that pass the eight-digit guard but name no real day."""
    col = _col(c)
    return passes_int_date_guard(col) & parse_int_date(col).isNull()


def int_date_out_of_range(c: Column | str, low: int = 19000101, high: int = 20300101) -> Column:
    """True for negative values, values not eight digits long, or values outside [low, high]; NULL is not flagged."""
    col = _col(c)
    return col.isNotNull() & (
        (col < 0) | (F.length(col.cast("string")) != 8) | (col < F.lit(low)) | (col > F.lit(high))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def whole_years_between(earlier: Column | str, later: Column) -> Column:
    """Completed years from ``earlier`` to ``later`` (birthday rule, leap days counted)."""
    e, l_ = _col(earlier), later
    before_anniversary = (F.month(l_) < F.month(e)) | (
        (F.month(l_) == F.month(e)) & (F.dayofmonth(l_) < F.dayofmonth(e))
    )
    return F.year(l_) - F.year(e) - F.when(before_anniversary, F.lit(1)).otherwise(F.lit(0))


def ten_year_band(age: Column) -> Column:
    """Lower bound of the ten-year band containing ``age`` (34 gives 30)."""
    return (F.floor(age / F.lit(10)) * F.lit(10)).cast("int")
