"""Column expressions used by every report."""

from simtally.functions.ids import (
    WHITESPACE_CLASS,
    clean_category,
    clean_id,
    drop_last_char,
    normalize_label,
    strip_whitespace,
)
from simtally.functions.dates import (
    format_date,
    month_start,
    parse_date,
    period_label,
)
from simtally.functions.numbers import blank_zero, gap, pct_change

__all__ = [
    "WHITESPACE_CLASS",
    "blank_zero",
    "clean_category",
    "clean_id",
    "drop_last_char",
    "format_date",
    "gap",
    "month_start",
    "normalize_label",
    "parse_date",
    "pct_change",
    "period_label",
    "strip_whitespace",
]
