"""Sales jobs: each reads the raw `order_lines` table of a data folder.

Reports read the clean lines lazily, so Catalyst prunes the scan to the
columns a report uses and pipelines cleaning into the report's first stage.
`sales_order_lines_load` and `sales_dashboard_refresh` write their tables
under the session's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashlake.plans import sales
from dashlake.sources.sinks import new_run_folder, rebuild_table
from dashlake.sources.tables import read_table

# A task that holds lines in memory gets about so many, however large the table.
LINES_PER_TASK = 1_000_000


def raw_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.clean_order_lines(raw_order_lines(spark, data_dir))


def lines_for_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines without removing repeats, for reports that only count distinct orders."""
    return sales.valid_order_lines(raw_order_lines(spark, data_dir))


def load_order_lines(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, int]:
    """Write the clean sales table, the quarantine and a load report of counts.

    The counts (lines read, repeated, quarantined and written) come from the
    written tables plus one pass over the input, so a re-run of the load
    reports the same figures.
    """
    clean_path = os.path.join(out_dir, "clean_order_lines")
    quarantine_path = os.path.join(out_dir, "quarantine_order_lines")
    rebuild_table(sales.clean_order_lines(raw), clean_path, partition_by=None,
                  sort_within=["order_date", "order_id"])
    rebuild_table(sales.quarantined_order_lines(raw), quarantine_path)
    read_rows, distinct_ids = raw.agg(
        F.count(F.lit(1)), F.count_distinct("line_id")).first()
    written = spark.read.parquet(clean_path).count()
    quarantined = spark.read.parquet(quarantine_path).count()
    counts = {
        "read": int(read_rows),
        "repeated": int(read_rows - distinct_ids),
        "quarantined": int(quarantined),
        "written": int(written),
    }
    report = spark.createDataFrame(list(counts.items()), "measure string, line_count bigint")
    rebuild_table(report.coalesce(1), os.path.join(out_dir, "load_report"))
    return counts


def sales_order_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw order lines into the clean sales table and return it."""
    out_dir = new_run_folder(spark, "sales_order_lines_load")
    load_order_lines(spark, raw_order_lines(spark, data_dir), out_dir)
    return spark.read.parquet(os.path.join(out_dir, "clean_order_lines")).select(*sales.CLEAN_COLUMNS)


def sales_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines the load sets aside (each line id once), with the reason."""
    return sales.quarantined_order_lines(raw_order_lines(spark, data_dir)).select(
        "line_id", "order_id", "item_code", "quantity", "unit_price", "total_price", "reason")


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_kpis(clean_lines(spark, data_dir))


def sales_kpis_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_kpis_by_month(clean_lines(spark, data_dir))


def sales_kpis_by_category_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_kpis_by_category_size(clean_lines(spark, data_dir))


def sales_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_daily_trend(clean_lines(spark, data_dir))


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.orders_by_weekday(lines_for_order_counts(spark, data_dir))


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.orders_by_month(lines_for_order_counts(spark, data_dir))


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.orders_by_hour(lines_for_order_counts(spark, data_dir))


def approx_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.approx_orders_by_day(lines_for_order_counts(spark, data_dir))


def sales_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_share_by_category(clean_lines(spark, data_dir))


def sales_share_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_share_by_size(clean_lines(spark, data_dir))


def category_share_in_month(spark: SparkSession, data_dir: str, month: int = 1) -> DataFrame:
    return sales.category_share_in_month(clean_lines(spark, data_dir), month)


def size_share_in_quarter(spark: SparkSession, data_dir: str, quarter: int = 1) -> DataFrame:
    return sales.size_share_in_quarter(clean_lines(spark, data_dir), quarter)


def units_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.units_by_category(clean_lines(spark, data_dir))


def top_items_by_revenue(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n items with the highest revenue (best sellers)."""
    return sales.ranked_items(clean_lines(spark, data_dir), "revenue", n, best=True)


def top_items_by_units(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n items with the most units sold."""
    return sales.ranked_items(clean_lines(spark, data_dir), "units", n, best=True)


def top_items_by_orders(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n items in the most distinct orders."""
    return sales.ranked_items(lines_for_order_counts(spark, data_dir), "orders", n, best=True)


def bottom_items_by_revenue(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n items with the lowest revenue among items that sold."""
    return sales.ranked_items(clean_lines(spark, data_dir), "revenue", n, best=False)


def bottom_items_by_units(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n items with the fewest units sold."""
    return sales.ranked_items(clean_lines(spark, data_dir), "units", n, best=False)


def bottom_items_by_orders(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n items in the fewest distinct orders."""
    return sales.ranked_items(lines_for_order_counts(spark, data_dir), "orders", n, best=False)


def item_units_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.item_units_by_hour(clean_lines(spark, data_dir))


def item_revenue_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.item_revenue_rank_by_month(clean_lines(spark, data_dir))


# Tables behind the sales dashboard, each computed from the written clean table.
DASHBOARD_TABLES = {
    "kpis": sales.sales_kpis,
    "kpis_by_month": sales.sales_kpis_by_month,
    "orders_by_weekday": sales.orders_by_weekday,
    "orders_by_hour": sales.orders_by_hour,
    "orders_by_month": sales.orders_by_month,
    "share_by_category": sales.sales_share_by_category,
    "share_by_size": sales.sales_share_by_size,
    "units_by_category": sales.units_by_category,
    "top_items_by_revenue": lambda d: sales.ranked_items(d, "revenue", 5, True),
    "top_items_by_units": lambda d: sales.ranked_items(d, "units", 5, True),
    "top_items_by_orders": lambda d: sales.ranked_items(d, "orders", 5, True),
    "bottom_items_by_revenue": lambda d: sales.ranked_items(d, "revenue", 5, False),
    "bottom_items_by_units": lambda d: sales.ranked_items(d, "units", 5, False),
    "bottom_items_by_orders": lambda d: sales.ranked_items(d, "orders", 5, False),
}


def refresh_sales_dashboard(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Reload the clean table, then rebuild every dashboard table from it.

    The clean table is written once and every report reads it back, so the
    raw export is cleaned and deduplicated a single time per refresh.
    Returns one row per written table: (table_name, row_count, path).
    """
    counts = load_order_lines(spark, raw, out_dir)
    lines = spark.read.parquet(os.path.join(out_dir, "clean_order_lines"))
    manifest = [("clean_order_lines", counts["written"], os.path.join(out_dir, "clean_order_lines"))]
    for name, build in DASHBOARD_TABLES.items():
        path = os.path.join(out_dir, name)
        written = rebuild_table(build(lines).coalesce(1), path)
        manifest.append((name, written.count(), path))
    return spark.createDataFrame(manifest, "table_name string, row_count bigint, path string")


def sales_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and write all tables behind the sales dashboard."""
    out_dir = new_run_folder(spark, "sales_dashboard_refresh")
    return refresh_sales_dashboard(spark, raw_order_lines(spark, data_dir), out_dir)


def item_pairs_in_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu items bought together, with the orders of the pair and of each item, and the lift."""
    return sales.item_pairs_in_orders(lines_for_order_counts(spark, data_dir))


def ingredient_use_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and orders per ingredient and week, to plan purchases."""
    raw = raw_order_lines(spark, data_dir)
    tasks = max(spark.sparkContext.defaultParallelism, -(-raw.count() // LINES_PER_TASK))
    return sales.ingredient_use_by_week(sales.clean_order_lines(raw.repartition(tasks, "line_id")), tasks)


def menu_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each menu item contributes, and the orders and revenue that depend on it alone."""
    return sales.menu_review(clean_lines(spark, data_dir))


def item_demand_forecast(spark: SparkSession, data_dir: str, from_date: dt.date | None = None) -> DataFrame:
    """Expected units of each item for 28 days from `from_date`; by default the last 28 days sold, to compare."""
    lines = clean_lines(spark, data_dir)
    last = lines_for_order_counts(spark, data_dir).agg(F.max("order_date")).first()[0] or dt.date(1970, 1, 1)
    return sales.item_demand_forecast(lines, from_date or last - dt.timedelta(days=sales.FORECAST_DAYS - 1), last)
