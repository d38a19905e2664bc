"""Port delivery files as a stream: the current port-day table and daily calls.

Rows arrive grouped by monthly file.  Each micro-batch is typed and trimmed
like the batch load; rows without a date or port name go to the quarantine, and
the rest are added to the current table as a small change, merged into its
months now and then.  The calls and trade of the port-days that a batch touched
are emitted again as they now stand.  A replayed batch repeats only its own work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashlake.functions.arith import add_blank
from dashlake.jobs.ports import current_table
from dashlake.plans import ports
from dashlake.sources.current_table import CurrentTable, write_batch
from dashlake.sources.sinks import new_run_folder, shared_root
from dashlake.sources.tables import all_text_schema, stream_glob, table_path
from dashlake.streaming.runner import file_stream, run_until_caught_up

INGEST_COLUMNS = ["port_id", "activity_date", "port_name", "iso3", "portcalls", "import", "export",
                  "object_id", "source_file"]
DAILY_COLUMNS = ["port_id", "activity_date", "port_calls", "trade_volume"]


def daily_calls(current: DataFrame) -> DataFrame:
    """Calls and trade (a NULL side as 0 unless both are NULL) per current port-day."""
    return current.select(
        "port_id", "activity_date", F.col("portcalls").alias("port_calls"),
        add_blank("import", "export").alias("trade_volume"))


def port_feed_paths(warehouse: str) -> dict[str, str]:
    return {name: os.path.join(warehouse, name) for name in ("port_days", "daily_calls", "quarantine", "_progress")}


def daily_table(path: str) -> CurrentTable:
    """The daily calls at `path`: of each port and day the latest revision, numbered by batch."""
    return CurrentTable(path, "port_id string, activity_date date, port_calls int, trade_volume double, revision bigint",
                        ports.DAY_KEYS, ["revision"], "activity_date")


def ingest_port_files(spark: SparkSession, source: str, warehouse: str,
                      files_per_batch: int | None = None) -> dict[str, str]:
    """Stream raw delivery files from `source` into the warehouse, then stop."""
    shared_root(spark)
    paths = port_feed_paths(warehouse)
    port_days, daily = current_table(paths["port_days"]), daily_table(paths["daily_calls"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        typed = ports.typed_port_rows(batch).checkpoint()
        write_batch(ports.quarantined_port_rows(typed).drop("load_ts"), paths["quarantine"], batch_id)
        write_batch(ports.clean_port_rows(typed).select(*ports.CURRENT_COLUMNS), port_days.changes, batch_id)
        arrived = session.read.parquet(f"{port_days.changes}/batch={batch_id}")
        keys = arrived.select(F.col("port_id").alias("_port"), F.col("activity_date").alias("_day")).distinct()
        touched = port_days.read(session, near=arrived).join(
            keys, F.col("port_id").eqNullSafe(F.col("_port")) & (F.col("activity_date") == F.col("_day")), "left_semi")
        write_batch(daily_calls(touched).withColumn("revision", F.lit(batch_id).cast("long")), daily.changes, batch_id)
        port_days.merge_now_and_then(session)
        daily.merge_now_and_then(session)

    stream = file_stream(spark, source, all_text_schema(ports.RAW_COLUMNS), files_per_batch)
    run_until_caught_up(stream, on_batch, paths["_progress"])
    return paths


def read_port_days(spark: SparkSession, warehouse: str) -> DataFrame:
    """The latest delivery of each port-day received so far."""
    return current_table(port_feed_paths(warehouse)["port_days"]).read(spark)


def read_daily_calls(spark: SparkSession, warehouse: str) -> DataFrame:
    """Daily calls and trade per port, as revised by the files received so far."""
    return daily_table(port_feed_paths(warehouse)["daily_calls"]).read(spark).select(*DAILY_COLUMNS)


def _feed(data_dir: str) -> str:
    return stream_glob(table_path(data_dir, "port_days_raw"))


def port_stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current port-days after streaming every delivery file."""
    warehouse = new_run_folder(spark, "port_stream")
    ingest_port_files(spark, _feed(data_dir), warehouse)
    return read_port_days(spark, warehouse).select(*INGEST_COLUMNS)


def port_stream_daily_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calls and trade per port after streaming every delivery file."""
    warehouse = new_run_folder(spark, "port_stream")
    ingest_port_files(spark, _feed(data_dir), warehouse)
    return read_daily_calls(spark, warehouse)
