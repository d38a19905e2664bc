"""Grid reading feed as a stream: the current interval table and the daily 24/7 match.

Readings arrive in publication order, some days late and some corrected
later.  Nothing is dropped for lateness: each micro-batch adds its readings to
the current table as a small change, and changes are merged into their months
now and then.  Then the days that the batch touched are computed anew and
replace the values they had.  A batch replayed after a stop repeats only its own
work, so the result depends neither on batches nor on restarts.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dashlake.jobs.energy import current_table
from dashlake.plans import energy
from dashlake.sources.current_table import CurrentTable, write_batch
from dashlake.sources.sinks import new_run_folder
from dashlake.sources.tables import stream_glob, table_path
from dashlake.streaming.runner import file_stream, run_until_caught_up, start_stream

INGEST_COLUMNS = ["zone_id", "interval_start", "published_at", "net_demand", "renewable", "generation",
                  "carbon_intensity"]
DAILY_COLUMNS = ["zone_id", "date", "load_mwh", "matched_mwh", "residual_mwh", "match_ratio"]
DAILY_SCHEMA = "zone_id bigint, date date, " + ", ".join(f"{c} double" for c in DAILY_COLUMNS[2:]) + ", revision bigint"


def reading_paths(warehouse: str) -> dict[str, str]:
    return {name: os.path.join(warehouse, folder) for name, folder in
            (("readings", "readings"), ("daily", "daily_match"), ("progress", "_progress"))}


def daily_table(path: str) -> CurrentTable:
    """The daily match table at `path`: of each zone and day the latest revision, numbered by batch."""
    return CurrentTable(path, DAILY_SCHEMA, ["zone_id", "date"], ["revision"], "date")


def _reading_batches(paths: dict[str, str]):
    readings, daily = current_table(paths["readings"]), daily_table(paths["daily"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch.select(*energy.READING_COLUMNS), readings.changes, batch_id)
        arrived = spark.read.parquet(f"{readings.changes}/batch={batch_id}")
        days = arrived.select(F.col("zone_id").alias("_zone"), F.to_date("interval_start").alias("_day")).distinct()
        touched = readings.read(spark, near=arrived).join(
            days, F.col("zone_id").eqNullSafe(F.col("_zone")) & (F.to_date("interval_start") == F.col("_day")), "left_semi")
        revised = energy.match_residual_by_day(touched).select(*DAILY_COLUMNS, F.lit(batch_id).cast("long").alias("revision"))
        write_batch(revised, daily.changes, batch_id)
        readings.merge_now_and_then(spark)
        daily.merge_now_and_then(spark)
    return on_batch


def read_current_readings(spark: SparkSession, warehouse: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest publication of each zone and half hour received so far."""
    rows = current_table(reading_paths(warehouse)["readings"]).read(spark)
    return rows if columns is None else rows.select(*energy.KEYS, "published_at", *columns)


def read_daily_match(spark: SparkSession, warehouse: str) -> DataFrame:
    """Daily 24/7 match per zone, as revised by the readings received so far."""
    return daily_table(reading_paths(warehouse)["daily"]).read(spark).select(*DAILY_COLUMNS)


def ingest_readings(spark: SparkSession, source: str, warehouse: str,
                    files_per_batch: int | None = None) -> dict[str, str]:
    """Stream reading files from `source` into the warehouse, then stop."""
    paths = reading_paths(warehouse)
    stream = file_stream(spark, source, spark.read.parquet(source).schema, files_per_batch)
    run_until_caught_up(stream, _reading_batches(paths), paths["progress"])
    return paths


def start_reading_feed(spark: SparkSession, source: str, warehouse: str, every: str = "1 minute",
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Keep taking in reading files as they arrive."""
    paths = reading_paths(warehouse)
    stream = file_stream(spark, source, spark.read.parquet(source).schema, files_per_batch)
    return start_stream(stream, _reading_batches(paths), paths["progress"], every)


def _feed(data_dir: str) -> str:
    return stream_glob(table_path(data_dir, "grid_intervals"))


def energy_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current intervals after streaming the whole reading feed."""
    warehouse = new_run_folder(spark, "energy_stream")
    ingest_readings(spark, _feed(data_dir), warehouse)
    return read_current_readings(spark, warehouse).select(*INGEST_COLUMNS)


def energy_stream_daily_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 24/7 match per zone after streaming the whole reading feed."""
    warehouse = new_run_folder(spark, "energy_stream")
    ingest_readings(spark, _feed(data_dir), warehouse)
    return read_daily_match(spark, warehouse)
