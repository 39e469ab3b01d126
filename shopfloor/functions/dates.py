"""Date handling for the feed's text document dates and calendar periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A document date is accepted only in this exact shape: ISO date, optionally
# one space and a 24-hour time.  Leading blanks, slashes and other orders fail.
DOC_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def parse_doc_date(c) -> Column:
    """The calendar date of a feed ``doc_date`` text, NULL when it is not valid.

    The text must match :data:`DOC_DATE_PATTERN` and name a real day
    (``2024-02-30`` and ``2024-13-01`` are rejected by the strict parser).
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(
        col.rlike(DOC_DATE_PATTERN),
        F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"),
    )


def month_start(d) -> Column:
    return F.trunc(d, "month")


def quarter_start(d) -> Column:
    return F.trunc(d, "quarter")


def quarter_index(d) -> Column:
    """Consecutive integer per calendar quarter: 4 * year + quarter."""
    return F.year(d) * 4 + F.quarter(d)


def month_name(d) -> Column:
    """English month name, e.g. ``January``."""
    return F.date_format(d, "MMMM")


def day_name(d) -> Column:
    """English day name, e.g. ``Monday``."""
    return F.date_format(d, "EEEE")


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def before_day_start(ts, d, days_after: int) -> Column:
    """True when timestamp ``ts`` is before 00:00 UTC of date ``d`` + ``days_after``."""
    t = F.col(ts) if isinstance(ts, str) else ts
    day = F.col(d) if isinstance(d, str) else d
    limit = (F.unix_date(day).cast("long") + F.lit(days_after)) * F.lit(MICROS_PER_DAY)
    return F.unix_micros(t) < limit
