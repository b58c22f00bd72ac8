"""Date expressions: month cutoffs, the reporting date and elapsed whole days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlens import config


def _date_col(as_of: dt.date | str | Column) -> Column:
    if isinstance(as_of, Column):
        return as_of
    return F.lit(config.as_date(as_of))


def months_before(as_of: dt.date | str | Column, months: int) -> Column:
    """``as_of`` minus whole calendar months, the day clamped to the month's end."""
    return F.add_months(_date_col(as_of), -months)


def long_cutoff(as_of: dt.date | str | Column) -> Column:
    """T3: three calendar months before the reporting date."""
    return months_before(as_of, config.LONG_CUTOFF_MONTHS)


def short_cutoff(as_of: dt.date | str | Column) -> Column:
    """T2: two calendar months before the reporting date."""
    return months_before(as_of, config.SHORT_CUTOFF_MONTHS)


def previous_month_end(as_of: dt.date | str | Column) -> Column:
    """The reporting date of a run: the last day of the month before ``as_of``."""
    return F.last_day(F.add_months(_date_col(as_of), -1))


def after(col: Column, start: Column) -> Column:
    """Strictly after ``start``, with no upper bound.

    A NULL date gives NULL, which filters, ``CASE`` and ``count_if`` treat as not
    qualifying.  The comparison is left bare so that Spark pushes it into the Parquet scan.
    """
    return col > start


def strictly_between(col: Column, lo: Column, hi: Column) -> Column:
    """``lo < col < hi`` with both ends excluded; a NULL date never qualifies."""
    return (col > lo) & (col < hi)


def elapsed_days_from_midnight(end: Column, start_date: Column) -> Column:
    """Whole days, rounded down, from midnight of ``start_date`` to the time ``end``.

    Because the start is a midnight, the floor of the elapsed time in days equals the
    number of day boundaries between the two calendar dates, so no sub-day arithmetic
    is needed and the result is exact for negative spans too.
    """
    return F.datediff(F.to_date(end), start_date).cast("bigint")


def year_month(col: Column, prefix: str) -> list[Column]:
    """Calendar year and month (1-12) of a date, both NULL when it is NULL."""
    return [F.year(col).alias(f"{prefix}_year"), F.month(col).alias(f"{prefix}_month")]


def month_starts(first: dt.date | str, last: dt.date | str) -> list[dt.date]:
    """First days of the months from ``first`` to ``last`` inclusive."""
    lo, hi = config.as_date(first), config.as_date(last)
    if lo.day != 1 or hi.day != 1:
        raise ValueError("first and last must be first days of a month")
    if lo > hi:
        raise ValueError("first must not be after last")
    out, cur = [], lo
    while cur <= hi:
        out.append(cur)
        cur = dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return out
