"""Identifier and label cleaning.

SIM ids arrive typed by hand in spreadsheets and stored inconsistently in
databases: quoted, padded, split by spaces, with leading zeros or upper-case
check letters.  ``clean_id`` maps every spelling of one SIM to one key and is
applied to both sides of every SIM join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() treats as whitespace, as a regex
# character-class body (Java and RE2 syntax): tab, line feed, vertical tab,
# form feed, carriage return, U+001C-U+001F, space, U+0085, no-break space,
# U+1680, U+2000-U+200A, line separator, paragraph separator, U+202F, U+205F
# and U+3000.  U+200B (zero-width space) is deliberately not in the list.
WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Quote marks removed from ids: apostrophe and double quote.
_QUOTES = r"\x{27}\x{22}"

# The same whitespace characters as a plain string, for ``translate``.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_ID_JUNK = f"[{_QUOTES}{WHITESPACE_CLASS}]+"
_LABEL_JUNK = f"[{WHITESPACE_CLASS}_-]+"
_EDGE_SPACE = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_id(c: Column | str) -> Column:
    """Normalise a SIM id: drop quotes and all whitespace, then leading zeros, then lower-case.

    Null stays null; a blank or all-zero id becomes the empty string.  The
    function is idempotent.
    """
    # translate deletes characters without a replacement: no regex per row.
    no_junk = F.translate(_col(c).cast("string"), "'\"" + WHITESPACE_CHARS, "")
    return F.lower(F.ltrim(no_junk, F.lit("0")))


def normalize_label(c: Column | str) -> Column:
    """Upper-case a label and delete whitespace, '-' and '_' (so 'tls-vcas' == 'TLS VCAS')."""
    return F.translate(F.upper(_col(c)), WHITESPACE_CHARS + "-_", "")


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (the full Unicode set, unlike ``trim``)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_category(c: Column | str, default: str = "Unknown") -> Column:
    """Replace null by ``default``, then strip whitespace at both ends; case is kept."""
    return strip_whitespace(F.coalesce(_col(c), F.lit(default)))


def drop_last_char(c: Column | str) -> Column:
    """The id without its last character, the fallback key for ids carrying a check digit."""
    c = _col(c)
    return F.substring(c, F.lit(1), F.length(c) - 1)


# SQL text of the same expressions, for DuckDB reference queries.
def clean_id_sql(expr: str) -> str:
    """DuckDB form of :func:`clean_id`."""
    return (
        f"lower(regexp_replace(regexp_replace(CAST({expr} AS VARCHAR), "
        f"'{_ID_JUNK}', '', 'g'), '^0+', ''))"
    )


def normalize_label_sql(expr: str) -> str:
    """DuckDB form of :func:`normalize_label`."""
    return f"regexp_replace(upper({expr}), '{_LABEL_JUNK}', '', 'g')"


def clean_category_sql(expr: str) -> str:
    """DuckDB form of :func:`clean_category`."""
    return f"regexp_replace(coalesce({expr}, 'Unknown'), '{_EDGE_SPACE}', '', 'g')"
