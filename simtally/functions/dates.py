"""Date parsing, formatting and period labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of a typed activation date: ISO date, optionally with a time.
# \z is the very end of the text; $ would let a final line break pass.
DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"
DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Calendar date of a ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text; anything else is null.

    The whole text must match one layout and name a real date (and time).
    Parsing the date part separately keeps the result independent of the
    session time zone.
    """
    c = _col(c)
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    time_ok = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return (
        F.when(c.rlike(DATE_ONLY), day)
        .when(c.rlike(DATE_TIME) & time_ok, day)
    )


def format_date(c: Column | str) -> Column:
    """Render a date as ``dd-MM-yyyy``; null stays null."""
    return F.date_format(_col(c), "dd-MM-yyyy")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "MM")


def period_label(month_text: str, cutoff_day: int) -> str:
    """Header of a month-to-date count column, e.g. ``Nov-26 (1-19)``."""
    return f"{month_text} (1-{cutoff_day})"
