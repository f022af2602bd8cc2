"""Column expressions that turn raw text fields into typed values without failing.

Spark 4 runs with ANSI mode on, so a plain ``cast`` or ``to_date`` raises on
junk.  These helpers use the ``try_`` family plus a shape check, so bad text
becomes null and never aborts a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trading day written exactly as four-digit year, two-digit month and
# two-digit day, separated by '-'.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

# A decimal number with a dot as decimal point, optional sign and exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text as a date; null unless the whole text is a real yyyy-MM-dd date.

    The text is not trimmed: padded or partial dates ('2008-1-4') are null, as
    are impossible calendar dates such as 2008-02-30.
    """
    text = _col(c)
    shape_ok = text.rlike(ISO_DATE_PATTERN) if fmt == "yyyy-MM-dd" else F.lit(True)
    return F.when(shape_ok, F.try_to_date(text, fmt))


def cast_close(c) -> Column:
    """Read a price text as double; null for junk, NaN for the text 'NaN'.

    White space around the value is removed first.  Thousands separators,
    decimal commas, 'n/a', '-' and empty text give null.
    """
    text = strip_spaces(c)
    return (F.when(text == "NaN", F.lit(float("nan")))
            .when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def is_number(c) -> Column:
    """True when a double column holds a value that is neither null nor NaN."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col)


def is_finite(c) -> Column:
    """True when a double column holds a finite number."""
    col = _col(c)
    return is_number(col) & (F.abs(col) != F.lit(float("inf")))
