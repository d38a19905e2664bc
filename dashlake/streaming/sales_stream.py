"""Order lines as a stream: distinct orders and revenue per day and hour.

Each micro-batch is cleaned like the batch load, appended to a landed-lines
table partitioned by order month (a line id seen in an earlier batch is not
landed again), and the hourly table is rebuilt for the months the batch
touched from their complete landed lines, so distinct order counts stay
exact.  Late lines simply touch an older month.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashlake.plans import sales
from dashlake.sources.sinks import append_new_keys, new_run_folder, table_exists
from dashlake.sources.tables import stream_glob, table_path
from dashlake.streaming.runner import file_stream, refresh_derived, run_until_caught_up

# A task that holds a batch's lines in memory gets about so many, however large the batch.
LINES_PER_TASK = 1_000_000
HOURLY_COLUMNS = ["order_date", "order_hour", "orders", "units", "revenue"]


def hourly_orders(lines: DataFrame) -> DataFrame:
    """Distinct orders, units and revenue per order date and hour (NULL hour kept)."""
    return lines.groupBy("order_date", F.hour("order_ts").cast("int").alias("order_hour")).agg(
        sales.orders().alias("orders"), sales.units().alias("units"), sales.revenue().alias("revenue"))


def ingest_order_lines(spark: SparkSession, source: str, warehouse: str,
                       files_per_batch: int | None = None) -> dict[str, str]:
    """Stream order-line files from `source` into landed lines and the hourly table."""
    paths = {
        "lines": os.path.join(warehouse, "landed_lines"),
        "hourly": os.path.join(warehouse, "hourly_orders"),
        "progress": os.path.join(warehouse, "_progress"),
    }

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        tasks = max(spark.sparkContext.defaultParallelism, -(-batch.count() // LINES_PER_TASK))
        clean = sales.clean_order_lines(batch.repartition(tasks, "line_id"))
        month_lines = append_new_keys(clean, paths["lines"], ["line_id"], "order_month",
                                      F.date_format("order_date", "yyyy-MM"))
        refresh_derived(month_lines, hourly_orders_by_month, paths["hourly"], "order_month")

    stream = file_stream(spark, source, sales.ORDER_LINES_SCHEMA, files_per_batch)
    run_until_caught_up(stream, on_batch, paths["progress"])
    return paths


def hourly_orders_by_month(lines: DataFrame) -> DataFrame:
    return hourly_orders(lines).withColumn("order_month", F.date_format("order_date", "yyyy-MM"))


def read_hourly_table(spark: SparkSession, path: str) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame(
            [], "order_date date, order_hour int, orders bigint, units bigint, revenue decimal(28,2)")
    return spark.read.parquet(path).select(*HOURLY_COLUMNS)


def sales_stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly orders after streaming every order-line file."""
    source = stream_glob(table_path(data_dir, "order_lines"))
    paths = ingest_order_lines(spark, source, new_run_folder(spark, "sales_stream"))
    return read_hourly_table(spark, paths["hourly"])
