"""Port jobs: each reads the raw `port_days_raw` table of a data folder.

The chain raw -> typed -> clean -> current port-days is lazy in the reports,
so each report's scan reads only the raw columns it types.  Calendar reports
take the calendar bounds (first and last clean activity date) from one small
aggregation.  Build jobs write their tables under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashlake.operators.quality import orphan_keys
from dashlake.operators.ranking import number_rows
from dashlake.operators.time_intelligence import date_bounds
from dashlake.plans import port_pages, ports
from dashlake.sources.current_table import CurrentTable
from dashlake.sources.published import (
    fingerprint, lasting_root, open_views, publish_for_lookups, publish_table, published_path, read_published,
)
from dashlake.sources.sinks import (
    append_table, new_run_folder, overwrite_partitions, rebuild_table, shared_root, table_exists,
)
from dashlake.sources.tables import read_flat_file, read_table, table_path


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "port_days_raw")


def typed(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return ports.typed_port_rows(raw_rows(spark, data_dir), columns=columns)


def clean(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return ports.clean_port_rows(typed(spark, data_dir, columns))


def current(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Current port-days carrying only `columns` (default: all) through typing and the merge."""
    return ports.current_port_days(clean(spark, data_dir, columns), columns)


ALL_TRADE = ["portcalls", "import", "export"]
REAL_CALLS = [f"portcalls{s}" for _, s, _ in ports.REAL_TYPES]


def calendar_bounds(spark: SparkSession, data_dir: str) -> tuple[dt.date, dt.date]:
    return date_bounds(clean(spark, data_dir, []), "activity_date")


# --- loads and builds -----------------------------------------------------------

def load_port_rows(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the typed clean staging table, the quarantine and the load report.

    The report holds the date range, row count and NULL counts of the load.
    """
    typed_rows = ports.typed_port_rows(raw).checkpoint()
    paths = {n: os.path.join(out_dir, n) for n in ("clean", "quarantine", "load_profile", "load_nulls")}
    rebuild_table(ports.clean_port_rows(typed_rows), paths["clean"])
    rebuild_table(ports.quarantined_port_rows(typed_rows), paths["quarantine"])
    clean_rows = raw.sparkSession.read.parquet(paths["clean"])
    rebuild_table(ports.port_date_range_profile(clean_rows), paths["load_profile"])
    rebuild_table(ports.port_null_counts(typed_rows), paths["load_nulls"])
    return paths


def load_port_csv_files(spark: SparkSession, csv_path: str, out_dir: str) -> dict[str, str]:
    """Load monthly CSV delivery files (header row, every column read as text).

    Rows without a `source_file` of their own get the name of their file.
    """
    raw = read_flat_file(spark, csv_path, ports.RAW_COLUMNS, "source_file")
    return load_port_rows(raw.select(*ports.RAW_COLUMNS), out_dir)


def port_raw_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and trim raw deliveries into the clean staging table and return it."""
    paths = load_port_rows(raw_rows(spark, data_dir), new_run_folder(spark, "port_raw_clean_load"))
    return spark.read.parquet(paths["clean"]).select(*ports.CLEAN_COLUMNS)


_TYPES = {"activity_date": "date", **dict.fromkeys(["year_num", "month_num", "day_num", *ports.CALL_COLUMNS], "int"),
          **dict.fromkeys(ports.IMPORT_COLUMNS + ports.EXPORT_COLUMNS, "double")}
PORT_DAY_SCHEMA = ", ".join(f"`{c}` {_TYPES.get(c, 'string')}" for c in ports.CURRENT_COLUMNS)


def current_table(path: str) -> CurrentTable:
    """The current port-day table at `path`: of each port and day the latest delivery."""
    return CurrentTable(path, PORT_DAY_SCHEMA, ports.DAY_KEYS, ports.delivery_order(), "activity_date")


def upsert_port_days(clean_rows: DataFrame, table_path: str) -> None:
    """Merge clean rows into the current port-day table (later files win); merging a file again changes nothing."""
    current_table(table_path).upsert(clean_rows.select(*ports.CURRENT_COLUMNS))


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    return current_table(table_path).read(spark)


def port_days_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into the current port-day table and return it."""
    table = os.path.join(new_run_folder(spark, "port_days_upsert"), "current_port_days")
    upsert_port_days(clean(spark, data_dir), table)
    return read_current_table(spark, table)


def build_port_warehouse(spark: SparkSession, raw: DataFrame, out_dir: str, root: str) -> dict[str, str]:
    """Build the star schema in `out_dir` and publish the tables that reports read in `root`.

    Writes the clean staging table and quarantine, the date, port and
    vessel-type dimensions, and the fact with surrogate keys laid out by year.
    Publishes the reporting rows, laid out for lookups by date, vessel type and
    port, the totals reconciliation, the ports and the calendar.  Fails when a
    fact key has no dimension row.
    """
    paths = load_port_rows(raw, out_dir)
    clean_rows = spark.read.parquet(paths["clean"])
    cur = ports.current_port_days(clean_rows).checkpoint()
    more = {n: os.path.join(out_dir, n) for n in ("dim_date", "dim_port", "dim_vessel_type", "fact")}
    paths.update(more)
    dim_date = rebuild_table(ports.port_date_dimension(clean_rows), paths["dim_date"])
    dim_port = rebuild_table(ports.port_dimension_members(cur), paths["dim_port"])
    dim_types = rebuild_table(ports.vessel_type_dimension(spark), paths["dim_vessel_type"])
    write_port_fact(cur, dim_port, dim_date, dim_types, paths["fact"])
    publish_table(ports.port_reconcile_totals(cur), root, "port_reconcile_totals")
    publish_table(dim_port, root, "port_members")
    publish_table(dim_date, root, "port_calendar")
    # Last, since a warehouse counts as built once it has reporting rows.
    publish_for_lookups(ports.reporting_rows(cur), root, "port_reporting", ["year", "vessel_type"], ["port_id", "activity_date"])
    open_views(spark, root)
    return paths


REPORTING_COLUMNS = [
    "date_key", "activity_date", "year", "month", "month_name", "port_id", "port_name", "iso3",
    "country", "vessel_type_key", "vessel_type", "port_calls", "import_est", "export_est",
]


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    """Where the warehouse of a folder's present deliveries lies; other deliveries get another place."""
    return lasting_root(spark, "port_warehouse", fingerprint(spark, table_path(data_dir, "port_days_raw")))


def port_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the port warehouse from raw deliveries and return the reporting rows."""
    root = warehouse_root(spark, data_dir)
    build_port_warehouse(spark, raw_rows(spark, data_dir), new_run_folder(spark, "port_warehouse_build"), root)
    return read_published(spark, root, "port_reporting").select(*REPORTING_COLUMNS)


def built_warehouse(spark: SparkSession, data_dir: str) -> str:
    """The place of the warehouse of these deliveries, which is built first only if it is missing."""
    root = warehouse_root(spark, data_dir)
    if published_path(spark, root, "port_reporting") is None:
        port_warehouse_build(spark, data_dir)
    return root


def refresh_port_pages(spark: SparkSession, warehouse: str, root: str) -> DataFrame:
    """Write the table of each visual to `root` from a built warehouse, and return all their rows."""
    lo, hi = date_bounds(read_published(spark, warehouse, "port_calendar"), "date")
    if lo is None:
        return spark.createDataFrame([], "year string, quarter string, port_id string, visual string, item string, measure string, value double")
    tables = port_pages.page_tables(read_published(spark, warehouse, "port_reporting"), lo, hi)
    written = [publish_table(table, root, visual).withColumn("visual", F.lit(visual)) for visual, table in tables.items()]
    return reduce(DataFrame.unionByName, written).select("year", "quarter", "port_id", "visual", "item", "measure", "value")


def port_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table behind the port report pages, for each year and quarter choice, from the built warehouse."""
    return refresh_port_pages(spark, built_warehouse(spark, data_dir), lasting_root(spark, "port_dashboard", data_dir))


def port_history_lookup(spark: SparkSession, data_dir: str, port_id: str | None = None, vessel_type: str | None = None) -> DataFrame:
    """All reporting rows of one port, one vessel type or both; without either, of the first port."""
    root = built_warehouse(spark, data_dir)
    if port_id is None and vessel_type is None:
        port_id = read_published(spark, root, "port_members").agg(F.min("port_id")).first()[0]
    rows = read_published(spark, root, "port_reporting").select(*REPORTING_COLUMNS)
    if vessel_type is not None:
        rows = rows.where(F.col("vessel_type") == vessel_type)
    return rows if port_id is None and vessel_type is not None else rows.where(F.col("port_id") == F.lit(port_id))


def write_port_fact(current_days: DataFrame, dim_port: DataFrame, dim_date: DataFrame, dim_types: DataFrame,
                    path: str) -> DataFrame:
    """Write the fact laid out by year; fails when a row has a key without a dimension row."""
    fact = ports.port_fact(current_days, dim_port).withColumn("year", (F.col("date_key") / 10000).cast("int"))
    written = rebuild_table(fact, path, ["year"], ["date_key", "port_key", "vessel_type_key"])
    for key, dim in (("port_key", dim_port), ("date_key", dim_date), ("vessel_type_key", dim_types)):
        if not orphan_keys(written, dim, key).isEmpty():
            raise ValueError(f"fact rows with no {key} in the dimension")
    return written


def port_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the fact (laid out by year) and return it."""
    out = new_run_folder(spark, "port_fact_build")
    cur = current(spark, data_dir).checkpoint()
    dim_port = rebuild_table(ports.port_dimension_members(cur), os.path.join(out, "dim_port"))
    written = write_port_fact(cur, dim_port, ports.port_date_dimension(cur), ports.vessel_type_dimension(spark),
                              os.path.join(out, "fact"))
    return written.select("date_key", "port_key", "vessel_type_key", "port_calls", "import_est", "export_est")


def port_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest activity date of the port fact, its row count and the current port-days."""
    shared_root(spark)
    cur = current(spark, data_dir).checkpoint()
    return ports.port_freshness(ports.port_fact(cur, ports.port_dimension_members(cur)), ports.port_date_dimension(cur))


# --- reports ---------------------------------------------------------------------

def port_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.port_dimension_members(current(spark, data_dir, ["port_name", "country", "iso3"]))


def port_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.port_revision_audit(clean(spark, data_dir, ports.MEASURE_COLUMNS))


def port_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.port_date_dimension(clean(spark, data_dir, []))


def port_unpivot_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.port_unpivot_long(current(spark, data_dir, ["port_name", "iso3", *ports.MEASURE_COLUMNS]))


def vessel_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.vessel_type_matrix(current(spark, data_dir, ports.MEASURE_COLUMNS))


def port_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.port_trade_summary(current(spark, data_dir, ["port_name", "iso3", *ALL_TRADE]))


def country_trade_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.country_trade_by_year(current(spark, data_dir, ["iso3", *ports.MEASURE_COLUMNS]))


def container_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.container_share_by_month(current(spark, data_dir, REAL_CALLS))


def vessel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.vessel_mix(current(spark, data_dir, REAL_CALLS))


def port_seasonality_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.port_seasonality_matrix(current(spark, data_dir, ["portcalls"]))


def monthly_trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.monthly_trade_balance(current(spark, data_dir, ["import", "export"]))


def port_reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.port_reconcile_totals(current(spark, data_dir, ports.MEASURE_COLUMNS))


def trade_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [f"{m}{s}" for m in ("portcalls", "import", "export") for _, s, _ in ports.REAL_TYPES]
    return ports.trade_change_drivers(current(spark, data_dir, columns))


def top_ports_by_trade(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return ports.top_ports_by_trade(current(spark, data_dir, ["port_name", "iso3", *ALL_TRADE]), n)


def port_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the load sets aside (no date or no port name), with the reason and file."""
    return ports.quarantined_port_rows(typed(spark, data_dir, [])).select(
        "object_id", "source_file", "port_id", "port_name", "activity_date", "reason")


def port_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.port_null_counts(typed(spark, data_dir, ["iso3", *ALL_TRADE]))


def port_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.port_constraint_violations(typed(spark, data_dir, ["country"]))


def port_date_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.port_date_range_profile(clean(spark, data_dir, []))


def port_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.port_duplicate_keys(clean(spark, data_dir, ports.MEASURE_COLUMNS))


def port_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ports.port_name_collisions(clean(spark, data_dir, ["iso3"]))


def port_country_scope(spark: SparkSession, data_dir: str, iso3: str = "GBR",
                       aliases=("United Kingdom", "UK", "U.K.", "Great Britain")) -> DataFrame:
    return ports.port_country_scope(clean(spark, data_dir, ["country", "iso3", *ALL_TRADE]), iso3, aliases)


def port_name_scope(spark: SparkSession, data_dir: str, iso3: str = "GBR", name_part: str = "haven",
                    ids=("port1", "port2")) -> DataFrame:
    return ports.port_name_scope(clean(spark, data_dir, ["iso3", *ALL_TRADE]), iso3, name_part, ids)


def port_rows_preview(spark: SparkSession, data_dir: str, port_id: str | None = None, n: int = 10) -> DataFrame:
    return ports.port_rows_preview(clean(spark, data_dir, ALL_TRADE), port_id, n)


def _calendar_report(fn, columns):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        lo, hi = calendar_bounds(spark, data_dir)
        return fn(current(spark, data_dir, columns), lo, hi)
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


port_daily_trend = _calendar_report(ports.port_daily_trend, ALL_TRADE)
calls_rolling_7d_by_type = _calendar_report(ports.calls_rolling_7d_by_type, ports.CALL_COLUMNS)
port_calls_to_date = _calendar_report(ports.port_calls_to_date, ALL_TRADE)
port_trade_to_date = _calendar_report(ports.port_trade_to_date, ALL_TRADE)
trade_yoy_daily = _calendar_report(ports.trade_yoy_daily, ALL_TRADE)
trade_yoy_monthly = _calendar_report(ports.trade_yoy_monthly, ALL_TRADE)
trade_ytd_yoy = _calendar_report(ports.trade_ytd_yoy, ALL_TRADE)


def port_kpis(spark: SparkSession, data_dir: str, year: int | None = None, quarter: int | None = None,
              vessel_type: str = "All") -> DataFrame:
    lo, hi = calendar_bounds(spark, data_dir)
    suffix = {n: s for n, s, _ in ports.VESSEL_TYPES}[vessel_type]
    cols = sorted({f"portcalls{suffix}", f"import{suffix}", f"export{suffix}", "import", "export"})
    return ports.port_kpis(current(spark, data_dir, cols), lo, hi, year, quarter, vessel_type)


def port_activity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    lo, hi = calendar_bounds(spark, data_dir)
    return ports.port_activity_gaps(clean(spark, data_dir, []), lo, hi)


def port_data_through(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    lo, hi = calendar_bounds(spark, data_dir)
    return ports.port_data_through(current(spark, data_dir, []), lo, hi, year)


# --- incremental loading of monthly files --------------------------------------------

MEMBER_KEY = ["id_key", "name_key"]


def member_keys(df: DataFrame) -> DataFrame:
    """Member identity: port_id with NULL as empty, and the upper-cased name."""
    return df.withColumns({"id_key": F.coalesce("port_id", F.lit("")), "name_key": F.upper("port_name")})


def apply_port_files(spark: SparkSession, clean_rows: DataFrame, warehouse: str) -> int:
    """Apply every monthly file not yet recorded in the warehouse; return how many.

    Pending files are applied in ascending name order in one pass: a member
    new to the dimension takes its first pending file, and new members are
    numbered after the largest key by (first file, port id, upper-cased name),
    which is the numbering file-by-file application would give.  Existing
    members are never updated.  The files' port-days are written to the fact
    partition of their file, and the file names are recorded last, so a
    restart after a failure reapplies the unrecorded files with no change to
    what was already written.
    """
    dim_path = os.path.join(warehouse, "dim_port")
    fact_path = os.path.join(warehouse, "fact_port_days")
    done_path = os.path.join(warehouse, "processed_files")
    rows = member_keys(clean_rows)
    if table_exists(spark, done_path):
        rows = rows.join(spark.read.parquet(done_path), "source_file", "left_anti")
    rows = rows.checkpoint()
    files = rows.select("source_file").distinct()
    if files.isEmpty():
        return 0
    per_file = rows.groupBy(*MEMBER_KEY, "source_file").agg(
        F.min("port_id").alias("port_id"), F.min("port_name").alias("port_name"), F.min("iso3").alias("iso3"))
    first = per_file.groupBy(*MEMBER_KEY).agg(
        F.min(F.struct("source_file", "port_id", "port_name", "iso3")).alias("f"))
    first = first.select(*MEMBER_KEY, F.col("f.source_file").alias("first_file"), "f.port_id",
                         "f.port_name", "f.iso3")
    if table_exists(spark, dim_path):
        dim = spark.read.parquet(dim_path)
        first = first.join(dim.select(*MEMBER_KEY), MEMBER_KEY, "left_anti")
        top = dim.agg(F.max("port_key")).first()[0] or 0
    else:
        top = 0
    # Only new members are numbered, one row per member.
    new = number_rows(first, [F.col("first_file"), F.col("id_key"), F.col("name_key")], "port_key", after=top)
    append_table(new.select("port_key", "port_id", "port_name", "iso3", "first_file", *MEMBER_KEY), dim_path)
    dim = spark.read.parquet(dim_path).select("port_key", *MEMBER_KEY)
    fact = rows.join(dim, MEMBER_KEY).select(
        "port_key", "activity_date", *ports.MEASURE_COLUMNS, "object_id", "source_file").distinct()
    overwrite_partitions(fact, fact_path, ["source_file"])
    append_table(files, done_path)
    return files.count()


def load_port_files_in_order(spark: SparkSession, clean_rows: DataFrame, warehouse: str,
                             one_file_at_a_time: bool = False) -> DataFrame:
    """Bring the warehouse up to date with all files and return the port dimension."""
    if one_file_at_a_time:
        names = sorted(r[0] for r in clean_rows.select("source_file").distinct().collect())
        for name in names:
            apply_port_files(spark, clean_rows.filter(F.col("source_file") == name), warehouse)
    else:
        apply_port_files(spark, clean_rows, warehouse)
    return spark.read.parquet(os.path.join(warehouse, "dim_port")).select(
        "port_key", "port_id", "port_name", "iso3", "first_file")


def port_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every monthly file into a new warehouse and return the port dimension."""
    warehouse = new_run_folder(spark, "port_incremental_load")
    return load_port_files_in_order(spark, clean(spark, data_dir), warehouse)
