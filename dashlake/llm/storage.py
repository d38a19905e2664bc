"""Saving intermediate tables where every executor can read them."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's shared folder (`spark.checkpoint.dir`); where none is set, one in the warehouse."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")


def saved_and_measured(df: DataFrame, *measures: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Write `df` to the shared folder; returns the written rows and aggregates taken while writing.

    Later steps neither recompute it nor depend on the executor that made it,
    and values such as generated ids stay fixed.  Compressed columns take a
    fraction of the disk that checkpointed rows do, and later steps read only
    the columns they use.  The shuffle files behind the rows go as soon as
    these are written.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/saved-{uuid.uuid4().hex}"
    observation = Observation()
    rows = df.observe(observation, *measures) if measures else df
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path), observation.get if measures else {}


def saved(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and go on from the written rows."""
    return saved_and_measured(df)[0]


def saved_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `saved`, with the number of rows."""
    rows, found = saved_and_measured(df, F.count(F.lit(1)).alias("n"))
    return rows, found["n"]
