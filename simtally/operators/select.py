"""Header binding, segment split and period windows."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidate headers of the feed columns, in order of preference.
ID_CANDIDATES = ("ICCID", "SIM_NO")
DATE_CANDIDATES = ("GA_DATE", "DATE")

# Normalised name of the sales group that is reported separately.
SEGMENT = "TLSVCAS"

def _plain(header: str) -> str:
    """A header as it is compared: upper-case, without whitespace, hyphens and underscores."""
    return "".join(c for c in header.upper() if c not in "-_" and not c.isspace())


def resolve_index(columns: Sequence[str], candidates: Sequence[str], table: str = "table") -> int:
    """Position of the header that the most preferred of ``candidates`` names.

    Of several headers that read the same, the last counts.  Without a match
    the error tells which headers were asked for and which were there.
    """
    wanted = [_plain(c) for c in candidates]
    matches = [(-wanted.index(_plain(c)), place) for place, c in enumerate(columns) if _plain(c) in wanted]
    if not matches:
        raise ValueError(f"{table} has none of the headers {', '.join(candidates)}; its headers are {', '.join(columns)}")
    return max(matches)[1]


def resolve_column(columns: Sequence[str], candidates: Sequence[str], table: str = "table") -> str:
    """The header chosen by :func:`resolve_index`."""
    return columns[resolve_index(columns, candidates, table)]


def resolve_columns(df: DataFrame, wanted: dict[str, Sequence[str]]) -> dict[str, str]:
    """The header of ``df`` for each wanted name."""
    return {name: resolve_column(df.columns, candidates) for name, candidates in wanted.items()}


def outside_segment(in_segment: Column | str = "in_segment") -> Column:
    """Rows not in the segment, including rows without a master match (null flag)."""
    c = F.col(in_segment) if isinstance(in_segment, str) else in_segment
    return ~F.coalesce(c, F.lit(False))


def in_days(ts_col: str, first_day: _dt.date, last_day: _dt.date) -> Column:
    """Whether a timestamp falls on a calendar day from ``first_day`` to ``last_day``.

    Written as a literal half-open range so that filters on it are pushed into
    the Parquet or JDBC scan.
    """
    start = F.lit(f"{first_day.isoformat()} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{(last_day + _dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    ts = F.col(ts_col)
    return (ts >= start) & (ts < end)


def day_window(df: DataFrame, ts_col: str, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """Rows whose timestamp falls on a calendar day from ``first_day`` to ``last_day``."""
    return df.where(in_days(ts_col, first_day, last_day))


def day_cutoff_filter(df: DataFrame, day_col: str, cutoff_day: int) -> DataFrame:
    """Days of month up to the cutoff."""
    return df.where(F.col(day_col) <= F.lit(cutoff_day))
