"""Arithmetic on measure columns: blank-aware sums and exact rounded quotients.

Dashboard measures treat a missing side of a sum as zero unless both sides are
missing, and divide with "blank on zero" semantics.  Money and percentages are
rounded half away from zero on exact decimals, never on doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col_of(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add_blank(a: ColumnLike, b: ColumnLike) -> Column:
    """a + b where one NULL side counts as 0; NULL only when both are NULL."""
    a, b = col_of(a), col_of(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def sub_blank(a: ColumnLike, b: ColumnLike) -> Column:
    """a - b where one NULL side counts as 0; NULL only when both are NULL."""
    a, b = col_of(a), col_of(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    )


def ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """num / den, NULL when den is 0 or NULL (never an error or infinity)."""
    return F.try_divide(col_of(num), col_of(den))


def sum_ignoring_nulls(cols: Sequence[ColumnLike]) -> Column:
    """Row-wise sum of several columns skipping NULLs; NULL when all are NULL."""
    cs = [col_of(c) for c in cols]
    total = F.coalesce(cs[0], F.lit(0))
    for c in cs[1:]:
        total = total + F.coalesce(c, F.lit(0))
    return F.when(F.coalesce(*cs).isNull(), F.lit(None)).otherwise(total)


def unscaled(c: ColumnLike, scale: int) -> Column:
    """An exact decimal with `scale` places as a whole number of its smallest unit."""
    return (col_of(c) * F.lit(10**scale)).cast("decimal(38,0)")


def rounded_quotient(
    num_units: ColumnLike,
    den_units: ColumnLike,
    *,
    places: int,
    factor: int = 1,
    result_type: str = "decimal(38,2)",
) -> Column:
    """factor x num / den rounded half away from zero to `places` decimals, exactly.

    `num_units` and `den_units` are whole numbers (integers or whole decimals);
    convert money with `unscaled` first and fold the difference of scales into
    `factor`.  The quotient is an integral division of whole decimals,
    round(x) = (2|n|F + |d|) div 2|d| with the sign restored, so neither binary
    floating point nor an intermediate decimal rounding can move a value that
    sits next to a half.  NULL when the denominator is 0 or NULL.
    """
    n = col_of(num_units).cast("decimal(38,0)")
    d = col_of(den_units).cast("decimal(38,0)")
    twice_num = (F.abs(n) * F.lit(2 * factor * 10**places)).cast("decimal(38,0)")
    twice_den = (F.abs(d) * F.lit(2)).cast("decimal(38,0)")
    magnitude = F.call_function("div", (twice_num + F.abs(d)).cast("decimal(38,0)"), twice_den)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -magnitude).otherwise(magnitude)
    value = signed.cast("decimal(38,0)") / F.lit(10**places)
    return F.when(d == 0, F.lit(None)).otherwise(value.cast(result_type))
