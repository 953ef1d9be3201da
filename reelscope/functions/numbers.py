"""Lenient number and date parsing for raw text fields.

Raw deliveries carry ratings such as ``' 4'`` or ``'5.0'`` and ids with stray
spaces. Spark's ANSI ``try_cast`` rejects ``'5.0'`` as an integer, so whole
numbers are recognised with a regular expression first and only then cast.
Everything stays a native expression (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Java's \s sees it, spelled out so other SQL dialects agree.
WS = r"[ \t\n\x0B\f\r]"

# Optional sign, digits, and an optional fraction that is dropped.
_LENIENT = rf"^{WS}*([+-]?[0-9]+)(?:\.[0-9]+)?{WS}*$"
_STRICT = r"^([+-]?[0-9]+)$"


def _as(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lenient_int(col: Column | str, dtype: str = "int") -> Column:
    """Whole number of a text field: outer whitespace removed, a fraction of
    digits after a point dropped (``'5.0'`` gives 5); anything else is NULL,
    as is a value that overflows ``dtype``."""
    # One regex per value: no match extracts '', which casts to NULL.
    return F.nullif(F.regexp_extract(_as(col), _LENIENT, 1), F.lit("")).try_cast(dtype)


def strict_int(col: Column | str, dtype: str = "int") -> Column:
    """Integer of a field that must be exactly an integer (no spaces, no
    fraction); NULL otherwise."""
    return F.nullif(F.regexp_extract(_as(col), _STRICT, 1), F.lit("")).try_cast(dtype)


def trimmed_int(col: Column | str, dtype: str = "bigint") -> Column:
    """Integer of a field after removing outer whitespace; no fraction allowed."""
    pattern = rf"^{WS}*([+-]?[0-9]+){WS}*$"
    return F.nullif(F.regexp_extract(_as(col), pattern, 1), F.lit("")).try_cast(dtype)


def in_range(value: Column, low: int, high: int) -> Column:
    """The value when it lies in ``[low, high]``, else NULL."""
    return F.when(value.between(low, high), value)


def calendar_date(col: Column | str) -> Column:
    """A ``YYYY-MM-DD`` text as a DATE; impossible dates (``2005-02-30``),
    other layouts and NULL give NULL."""
    c = _as(col)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer floor division of two 64-bit integers. ``a - pmod(a, b)``
    is an exact multiple of ``b``, so the division is exact too."""
    a = a.cast("bigint")
    b = b.cast("bigint")
    return ((a - F.pmod(a, b)) / b).cast("bigint")
