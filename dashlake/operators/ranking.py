"""Top-k and ranking over aggregated rows.

Global top-k is `orderBy(...).limit(n)`, which Spark plans as a per-partition
top-k followed by one merge of at most n rows per partition.  Top-k per group
filters a `row_number` window; Spark inserts a per-partition group limit
before the shuffle, so only n rows per group and task move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dashlake.sources.sinks import shared_root


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows by `order`, numbered 1..n in that order."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first n rows of every group by `order`, numbered 1..n within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)


def number_rows(df: DataFrame, order: Sequence[Column], number_col: str, after: int = 0) -> DataFrame:
    """Number all rows from `after` + 1 in `order`, without gathering them in one task.

    Rows are dealt out by ranges of `order` and sorted within each; a row's
    number is its place there plus the rows of the ranges before.  Only a count
    per range goes through a single task.
    """
    shared_root(df.sparkSession)
    # A generated id holds the partition above bit 33 and the row's place in it below.
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "__at", F.monotonically_increasing_id()).checkpoint().withColumn("__range", F.shiftright("__at", 33))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("__range").agg(F.count(F.lit(1)).alias("__n")).select(
        "__range", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    place = F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(before, "__range").withColumn(
        number_col, (F.col("__before") + place + 1 + after).cast("int")).drop("__at", "__range", "__before")


def competition_rank(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_col: str
) -> DataFrame:
    """1 + the number of rows of the group that sort strictly before (ties share)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w).cast("int"))
