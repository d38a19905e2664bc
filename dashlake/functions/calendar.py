"""Calendar attributes as column expressions.

Every attribute is a Spark built-in, so it runs inside whole-stage codegen and
never needs a join to a calendar table.  Names are English; weeks are ISO-8601
with Monday as day 1; seasons are meteorological.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dashlake.functions.arith import ColumnLike, col_of

WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def month_name(d: ColumnLike) -> Column:
    """English month name, e.g. 'February'."""
    return F.date_format(col_of(d), "MMMM")


def weekday_name(d: ColumnLike) -> Column:
    """English weekday name, e.g. 'Saturday'."""
    return F.date_format(col_of(d), "EEEE")


def day_of_week_no(d: ColumnLike) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(col_of(d)) + 1).cast("int")


def iso_week(d: ColumnLike) -> Column:
    """ISO-8601 week number (2021-01-03 is week 53)."""
    return F.weekofyear(col_of(d)).cast("int")


def year_month(d: ColumnLike) -> Column:
    """yyyy-MM text of a date or timestamp."""
    c = col_of(d)
    return F.concat(F.lpad(F.year(c).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(c).cast("string"), 2, "0"))


def date_key(d: ColumnLike) -> Column:
    """yyyyMMdd as an integer."""
    c = col_of(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def is_weekend(d: ColumnLike) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(col_of(d)) >= 5


def season(d: ColumnLike) -> Column:
    """Meteorological season of a date."""
    m = F.month(col_of(d))
    return (F.when(m.isin(12, 1, 2), "Winter").when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer").otherwise("Autumn"))


def time_text(ts: ColumnLike) -> Column:
    """HH:mm clock time of a timestamp."""
    # From the parts, since formatting would pass a zone-free timestamp through the session's time zone.
    c = col_of(ts)
    return F.concat(F.lpad(F.hour(c).cast("string"), 2, "0"), F.lit(":"), F.lpad(F.minute(c).cast("string"), 2, "0"))


def half_hour_slot(ts: ColumnLike) -> Column:
    """Settlement period 1-48: 00:00-00:29 is 1, 23:30-23:59 is 48."""
    c = col_of(ts)
    return (F.hour(c) * 2 + F.when(F.minute(c) >= 30, 1).otherwise(0) + 1).cast("int")


def same_day_last_year(d: ColumnLike) -> Column:
    """The date one year earlier; 29 February maps to 28 February."""
    return F.add_months(col_of(d), -12)


def day_label(d: ColumnLike) -> Column:
    """'01 Jan 2019' style label."""
    return F.date_format(col_of(d), "dd MMM yyyy")
