"""Calendars, rolling windows and period-to-date sums.

Reports need a value for every series and calendar day, active or not.  The
missing days are generated from the gaps between a series' own rows (a
generator, not a join), and windows are partitioned by series, so each window
task holds one series' calendar, bounded by the calendar length however skewed
the facts are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_bounds(df: DataFrame, date_col: str) -> tuple[dt.date | None, dt.date | None]:
    """Smallest and largest date of a column, from one partial aggregation."""
    row = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    return row["lo"], row["hi"]


def date_spine(df: DataFrame, date_col: str, out_col: str = "date") -> DataFrame:
    """Every day from the smallest to the largest date of `df`, inclusive."""
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias(out_col)
    )


def rolling_days_sum(value: str, series: Sequence[str], date_col: str, days: int) -> Column:
    """Sum of `value` over the `days` calendar days ending on the row's date.

    A range frame on the day number, so gaps in the rows do not stretch the
    window.  NULL when no row in the frame has a value.
    """
    w = (Window.partitionBy(*series).orderBy(F.unix_date(F.col(date_col)))
         .rangeBetween(-(days - 1), 0))
    return F.sum(value).over(w)


def period_to_date_sum(value: str, series: Sequence[str], date_col: str, period: str) -> Column:
    """Running sum of `value` from the start of the date's month or year to the date."""
    start = F.trunc(F.col(date_col), "month" if period == "month" else "year")
    w = (Window.partitionBy(*series, start).orderBy(F.col(date_col))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum(value).over(w)


def value_one_year_earlier(value: str, series: Sequence[str], date_col: str) -> Column:
    """`value` of the same series on the same day one year earlier (29 Feb -> 28 Feb).

    Needs one row per series and day.  The earlier day lies 365 or 366 days
    back, so two single-row range frames cover it and the right one is picked
    per row; both share one window partitioning and sort, so no self-join is
    needed.  NULL when the series has no row on that day.
    """
    d = F.col(date_col)
    base = Window.partitionBy(*series).orderBy(F.unix_date(d))
    gap = F.datediff(d, F.add_months(d, -12))
    back_365 = F.first(value).over(base.rangeBetween(-365, -365))
    back_366 = F.first(value).over(base.rangeBetween(-366, -366))
    return F.when(gap == 365, back_365).when(gap == 366, back_366)


def fill_calendar(
    rows: DataFrame,
    series: Sequence[str],
    date_col: str,
    lo: dt.date | None = None,
    hi: dt.date | None = None,
    unit: str = "day",
) -> DataFrame:
    """Every calendar day (or month) of every series, its values NULL where it has no row.

    `rows` holds at most one row per series and period.  Each row emits itself
    plus the empty periods up to the series' next row; the first row also
    emits the periods from `lo`, the last one those up to `hi` (without `lo`
    and `hi` a series spans its own first to last row).  The neighbours come
    from `lag`/`lead` in a window partitioned by series, so the calendar needs
    no join and the data is read and shuffled once; a window task holds one
    series, bounded by the calendar length.
    """
    step = F.expr("INTERVAL 1 MONTH") if unit == "month" else F.expr("INTERVAL 1 DAY")

    def shift(c: Column, n: int) -> Column:
        return F.add_months(c, n) if unit == "month" else F.date_add(c, n)

    values = [c for c in rows.columns if c not in series and c != date_col]
    w = Window.partitionBy(*series).orderBy(date_col)
    d = F.col(date_col)
    prev, nxt = F.lag(date_col).over(w), F.lead(date_col).over(w)
    # Each row covers its own period and the empty ones up to the next row;
    # the first row also covers the periods from `lo`, the last up to `hi`.
    start = d if lo is None else F.when(prev.isNull(), F.least(F.lit(lo), d)).otherwise(d)
    last = d if hi is None else F.greatest(F.lit(hi), d)
    end = F.coalesce(shift(nxt, -1), last)
    spans = rows.select(*series, *values, d.alias("__own"), F.sequence(start, end, step).alias("__span"))
    filled = spans.select(*series, *values, "__own", F.explode("__span").alias(date_col))
    own = F.col(date_col) == F.col("__own")
    return filled.select(*series, date_col, *[F.when(own, F.col(c)).alias(c) for c in values])
