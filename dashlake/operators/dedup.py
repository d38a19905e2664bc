"""Keeping one current row per key.

Revised deliveries (a later publication of an interval, a later monthly file
for a port-day) replace earlier ones.  The current row per key is found with a
grouped `max` over a struct that starts with the ordering columns: the
aggregate combines map-side before the shuffle, so a key repeated many times
costs one partial row per task, and the result is deterministic because the
whole struct breaks any remaining tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ORDER_PREFIX = "__order_"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest `order_by` values.

    `columns` lists the payload to keep (default: every non-key column); keep
    it to what the caller needs so the shuffle carries no unused columns.
    NULL key values form one group each, as in SQL GROUP BY.
    """
    payload = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    order_exprs = [
        (F.col(o) if isinstance(o, str) else o).alias(f"{_ORDER_PREFIX}{i}")
        for i, o in enumerate(order_by)
    ]
    packed = F.struct(*order_exprs, *[F.col(c) for c in payload])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("__latest"))
        .select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in payload])
    )
