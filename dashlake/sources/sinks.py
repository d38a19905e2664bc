"""Writing tables: full rebuilds, appends, partition overwrites and views.

All outputs are Parquet folders under a warehouse root.  A job's warehouse
root lives in the shared folder the cluster names in `spark.checkpoint.dir`,
so every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder (`spark.checkpoint.dir`).

    Jobs keep tables, checkpoints and stream progress there.  Where it isn't
    set, a folder in the session's warehouse (`spark.sql.warehouse.dir`) takes
    its place.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shared"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    return os.path.join(shared_root(spark), "dashlake", job, uuid.uuid4().hex)


def balanced_by(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Group rows by the output partition columns before a partitioned write.

    A rebalance lets adaptive execution merge small partitions and split a
    skewed one, so each table partition gets few files without sending a hot
    partition value to a single task.
    """
    return df.hint("rebalance", *cols)


def rebuild_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    sort_within: Sequence[str] | None = None,
) -> DataFrame:
    """Write a table to a new path and return it read back.

    A full refresh writes a new folder (jobs take a fresh run folder each
    time) instead of deleting files; writing over an existing path fails.
    """
    if partition_by:
        df = balanced_by(df, partition_by)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Insert the rows of a query result into a table, creating it if needed."""
    if partition_by:
        balanced_by(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in `df`; others stay as they are.

    Used on tables a job maintains (merge targets and tables derived from
    them).  Re-running the same write leaves the table unchanged, which is
    what makes a replayed batch harmless.
    """
    (balanced_by(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table folder at `path` holds data files or partition folders."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(hpath))


def append_new_keys(
    incoming: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_col: str,
    partition_expr: Column,
) -> DataFrame:
    """Append rows whose key is not yet in the table; return the touched partitions.

    For tables whose rows never change once written (a repeated key is an
    identical copy): only the key columns of the touched partitions are read
    for the anti-join, and nothing already written is rewritten.  Appending
    the same rows again adds nothing.
    """
    spark = incoming.sparkSession
    staged = incoming.withColumn(partition_col, partition_expr).dropDuplicates(list(keys))
    # From all incoming rows: a replayed batch adds none, but what follows from its partitions may be missing.
    touched = staged.select(partition_col).distinct().checkpoint()
    if table_exists(spark, path):
        written = spark.read.parquet(path)
        written = written.withColumn(
            partition_col, written[partition_col].cast(staged.schema[partition_col].dataType))
        known = written.join(touched, partition_col, "left_semi").select(*keys)
        staged = staged.join(known, list(keys), "left_anti")
    # Materialised before the append, so the anti-join is not re-run against the new files.
    staged = staged.checkpoint()
    append_table(staged, path, [partition_col])
    table = spark.read.parquet(path)
    table = table.withColumn(partition_col, table[partition_col].cast(staged.schema[partition_col].dataType))
    return table.join(touched, partition_col, "left_semi").select(
        *[c for c in staged.columns if c != partition_col], partition_col)
