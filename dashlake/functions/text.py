"""Lenient typing of raw text columns.

Raw deliveries arrive as text with padding, blanks and placeholders such as
'n/a'.  These helpers trim, turn empty text into NULL and convert only values
that match a strict pattern, so a bad value becomes NULL instead of a guess
('3.7' is not a count, '1d' or 'NaN' are not tonnages).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dashlake.functions.arith import ColumnLike, col_of

# Whole numbers: optional minus sign and digits.
INTEGER_PATTERN = r"^-?[0-9]+$"
# Decimal numbers in plain or exponent notation.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Clock time of day, 00:00:00 to 23:59:59.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# Date spellings accepted from raw files, with their parse formats.
DATE_FORMATS = {
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$": "yyyy-MM-dd",
    r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$": "yyyy/MM/dd",
}


# Characters removed from both ends of raw text: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\v"


def trim_spaces(c: ColumnLike) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks) without a regex."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def clean_text(c: ColumnLike) -> Column:
    """Trimmed text with empty text as NULL."""
    t = trim_spaces(c)
    return F.when(t == "", F.lit(None)).otherwise(t)


def to_int_strict(c: ColumnLike) -> Column:
    """Int when the text is an optional minus sign and digits, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def to_double_strict(c: ColumnLike) -> Column:
    """Double when the text is a plain or exponent-notation number, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def to_date_strict(c: ColumnLike, formats: dict[str, str] | None = None) -> Column:
    """Date from any of the accepted spellings, else NULL (invalid days too)."""
    c = col_of(c)
    expr = None
    for pattern, fmt in (formats or DATE_FORMATS).items():
        parsed = F.try_to_date(c, fmt)
        expr = F.when(c.rlike(pattern), parsed) if expr is None else expr.when(
            c.rlike(pattern), parsed)
    return expr


def clock_timestamp(day: ColumnLike, clock: ColumnLike) -> Column:
    """timestamp_ntz of a date and an HH:mm:ss text; NULL for a missing or bad time."""
    d, t = col_of(day), col_of(clock)
    parts = F.split(t, ":")
    ts = F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d),
        parts.getItem(0).cast("int"), parts.getItem(1).cast("int"),
        parts.getItem(2).cast("decimal(16,6)"),
    )
    return F.when(t.rlike(CLOCK_PATTERN) & d.isNotNull(), ts)


def first_chars_upper(c: ColumnLike, n: int) -> Column:
    """First n characters, upper-cased."""
    return F.upper(F.substring(col_of(c), 1, n))
