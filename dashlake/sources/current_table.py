"""Tables that keep one current row per key while corrections keep arriving.

A table is a folder with two parts:

- `changes/batch=N`: the rows of each delivery as they came, a small write;
- `merged/N-...`: the months that deliveries up to N touched, one row per key.

Merging folds the waiting changes into the months they touch and leaves all
other months as they are.  Of each month, the newest complete merge counts, so a
merge takes effect in one step when Spark has written its `_SUCCESS` file.
Whatever stops a write or a merge, readers go on with the state before it, and
running it again completes it.  Folders that no reader needs any more are listed
by `outdated` for whoever cleans up.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dashlake.operators.dedup import latest_per_key
from dashlake.sources.published import folder_names, is_complete
from dashlake.sources.sinks import rebuild_table

MERGE_EVERY = 10


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Keep a delivery's rows under its number; writing the number again replaces just these."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


@dataclass(frozen=True)
class CurrentTable:
    """Where a table lies, what identifies a row, which of two rows is later, and the date that gives its month."""

    path: str
    schema: str
    keys: Sequence[str]
    order_by: Sequence[Column | str]
    date_col: str

    @property
    def changes(self) -> str:
        return os.path.join(self.path, "changes")

    def _batches(self, spark: SparkSession) -> list[int]:
        """The numbers of all complete deliveries, in order."""
        names = (n for n in folder_names(spark, self.changes) if is_complete(spark, os.path.join(self.changes, n)))
        return sorted(int(n.split("=")[1]) for n in names)

    def _merges(self, spark: SparkSession) -> list[tuple[int, str]]:
        """The last delivery in each complete merge, and the merge's folder, in order."""
        merged = os.path.join(self.path, "merged")
        return sorted((int(n.split("-")[0]), os.path.join(merged, n)) for n in folder_names(spark, merged) if is_complete(spark, os.path.join(merged, n)))

    def _months(self, spark: SparkSession) -> dict[str, str]:
        """The folder that holds each month's current rows."""
        return {month: os.path.join(folder, month) for _, folder in self._merges(spark) for month in folder_names(spark, folder)}

    def waiting(self, spark: SparkSession) -> list[int]:
        """The deliveries that no merge holds yet."""
        merges = self._merges(spark)
        return [b for b in self._batches(spark) if not merges or b > merges[-1][0]]

    def _read(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def _changed(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, [f"{self.changes}/batch={b}" for b in self.waiting(spark)])

    def _month(self) -> Column:
        return F.date_format(F.to_date(self.date_col), "yyyy-MM")

    def _months_in(self, rows: DataFrame) -> list[str]:
        """The folders of the months that `rows` fall in; there are as many as the calendar has."""
        return [f"month={r[0]}" for r in rows.select(self._month()).distinct().collect()]

    def read(self, spark: SparkSession, near: DataFrame | None = None) -> DataFrame:
        """The current rows; with `near`, only of the months that its rows fall in.

        Merged months are read as they are.  Only rows whose key has a waiting
        change are compared with it, and since these are few, Spark can broadcast
        them instead of sorting the table.
        """
        months = self._months(spark)
        folders = list(months.values()) if near is None else [months[m] for m in self._months_in(near) if m in months]
        merged = self._read(spark, folders)
        if not self.waiting(spark):
            return merged
        changes = self._changed(spark)
        if near is not None:
            changes = changes.join(F.broadcast(near.select(self._month().alias("_near")).distinct()), self._month() == F.col("_near"), "left_semi")
        keys = changes.select(*[F.col(k).alias(f"_{k}") for k in self.keys]).distinct()
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys])
        latest = latest_per_key(merged.join(keys, same, "left_semi").unionByName(changes), self.keys, self.order_by)
        return merged.join(keys, same, "left_anti").unionByName(latest.select(*merged.columns))

    def merge(self, spark: SparkSession) -> None:
        """Fold the waiting changes into the months they touch; nothing happens without any."""
        waiting = self.waiting(spark)
        if not waiting:
            return
        changes, months = self._changed(spark), self._months(spark)
        touched = self._read(spark, [months[m] for m in self._months_in(changes) if m in months])
        rows = latest_per_key(touched.unionByName(changes), self.keys, self.order_by).withColumn("month", self._month())
        rebuild_table(rows, os.path.join(self.path, "merged", f"{waiting[-1]:010d}-{uuid.uuid4().hex[:8]}"), ["month"])

    def merge_now_and_then(self, spark: SparkSession, every: int = MERGE_EVERY) -> None:
        """Merge once `every` changes are waiting."""
        if len(self.waiting(spark)) >= every:
            self.merge(spark)

    def upsert(self, rows: DataFrame) -> None:
        """Take in a delivery and merge it at once; taking it in again changes nothing."""
        spark = rows.sparkSession
        last = [*self._batches(spark), *(n for n, _ in self._merges(spark))]
        write_batch(rows, self.changes, max(last, default=0) + 1)
        self.merge(spark)

    def outdated(self, spark: SparkSession) -> list[str]:
        """Folders of merged changes and replaced months, which may be deleted when no reader has them open."""
        months, waiting = set(self._months(spark).values()), self.waiting(spark)
        old = [f"{self.changes}/batch={b}" for b in self._batches(spark) if b not in waiting]
        return old + [os.path.join(f, m) for _, f in self._merges(spark) for m in folder_names(spark, f) if os.path.join(f, m) not in months]
