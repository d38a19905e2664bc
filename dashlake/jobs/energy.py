"""Energy jobs: each reads the raw `grid_intervals` table of a data folder.

Reports merge the raw readings to current intervals lazily and carry only the
columns they use through that merge.  `energy_revision_upsert` and
`energy_model_build` write their tables under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dashlake.plans import energy, energy_carbon, energy_pages, energy_series
from dashlake.sources.current_table import CurrentTable
from dashlake.sources.published import lasting_root, publish_table
from dashlake.sources.sinks import new_run_folder, rebuild_table
from dashlake.sources.tables import read_table

MATCH_COLUMNS = ["net_demand", "renewable"]
CARBON_COLUMNS = ["net_demand", "renewable", "carbon_intensity"]


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_intervals")


def current(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return energy.current_intervals(raw_readings(spark, data_dir), columns)


READING_SCHEMA = ("zone_id bigint, interval_start timestamp_ntz, published_at timestamp, "
                  + ", ".join(f"{c} double" for c in energy.READING_COLUMNS[3:]))


def current_table(path: str) -> CurrentTable:
    """The current interval table at `path`: of each zone and half hour the latest publication."""
    return CurrentTable(path, READING_SCHEMA, energy.KEYS, ["published_at"], "interval_start")


def upsert_readings(incoming: DataFrame, table_path: str) -> None:
    """Merge readings into the current interval table (latest publication wins)."""
    current_table(table_path).upsert(incoming.select(*energy.READING_COLUMNS))


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    return current_table(table_path).read(spark)


def energy_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all published readings into a current interval table and return it."""
    table = os.path.join(new_run_folder(spark, "energy_revision_upsert"), "current_intervals")
    upsert_readings(raw_readings(spark, data_dir), table)
    return read_current_table(spark, table)


def energy_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.energy_calendar(current(spark, data_dir, []))


def fuel_unpivot_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.fuel_unpivot_long(current(spark, data_dir, energy.FUEL_NAMES))


def energy_totals_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["net_demand", "generation", "renewable", "fossil", "carbon_intensity"]
    return energy.energy_totals_by_zone(current(spark, data_dir, cols))


def energy_date_range_kpis(spark: SparkSession, data_dir: str,
                           start_date: dt.date = dt.date(2020, 3, 1),
                           end_date: dt.date = dt.date(2020, 5, 31)) -> DataFrame:
    return energy.energy_date_range_kpis(raw_readings(spark, data_dir), start_date, end_date)


def energy_kpis_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.energy_kpis_by_year(current(spark, data_dir, CARBON_COLUMNS))


def match_residual_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.match_residual_by_day(current(spark, data_dir, MATCH_COLUMNS))


def emissions_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.emissions_by_method(current(spark, data_dir, CARBON_COLUMNS))


def energy_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.energy_by_fuel(current(spark, data_dir, energy.FUEL_NAMES))


def monthly_energy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.monthly_energy_summary(current(spark, data_dir, CARBON_COLUMNS))


def monthly_fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.monthly_fuel_mix(current(spark, data_dir, energy.FUEL_NAMES))


def carbon_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.carbon_group_share(current(spark, data_dir, energy.FUEL_NAMES))


def renewable_flag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.renewable_flag_share(current(spark, data_dir, energy.FUEL_NAMES))


def match_heatmap(spark: SparkSession, data_dir: str, year_month: str = "2020-01") -> DataFrame:
    return energy.match_heatmap(raw_readings(spark, data_dir), year_month)


def intraday_match_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.intraday_match_profile(current(spark, data_dir, MATCH_COLUMNS))


def interval_load_vs_renewable(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.interval_load_vs_renewable(current(spark, data_dir, CARBON_COLUMNS))


def contract_coverage_scenarios(spark: SparkSession, data_dir: str,
                                percents: Sequence[int] = tuple(range(0, 121, 10))) -> DataFrame:
    return energy.contract_coverage_scenarios(current(spark, data_dir, CARBON_COLUMNS), percents)


def energy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.energy_label(current(spark, data_dir, [*CARBON_COLUMNS, *energy.FUEL_NAMES]))


def fuel_profile_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.fuel_profile_by_slot(current(spark, data_dir, energy.FUEL_NAMES))


def fuel_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.fuel_rank_by_month(current(spark, data_dir, energy.FUEL_NAMES))


def worst_days_by_residual(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return energy.worst_days_by_residual(current(spark, data_dir, MATCH_COLUMNS), n)


def worst_days_by_market_emissions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return energy.worst_days_by_market_emissions(current(spark, data_dir, CARBON_COLUMNS), n)


def interval_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.interval_completeness(current(spark, data_dir, []))


def generation_reconciliation(spark: SparkSession, data_dir: str, tolerance_mw: float = 1.0) -> DataFrame:
    return energy.generation_reconciliation(
        current(spark, data_dir, ["generation", *energy.FUEL_NAMES]), tolerance_mw)


def seasonal_match_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.seasonal_match_profile(current(spark, data_dir, MATCH_COLUMNS))


def build_energy_model(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the half-hourly model: facts, dimensions and the two checks.

    The current intervals are merged once and checkpointed, so both facts and
    the checks read the merged readings instead of merging again.  Facts are
    laid out by year and sorted by zone and time inside each file.
    """
    cur = energy.current_intervals(raw).checkpoint()
    paths = {name: os.path.join(out_dir, name) for name in (
        "interval_fact", "fuel_fact", "date_dim", "time_dim", "fuel_dim",
        "check_completeness", "check_generation")}
    fact = energy.interval_fact(cur).withColumn("year", F.year("date"))
    rebuild_table(fact, paths["interval_fact"], ["year"], ["zone_id", "interval_start"])
    long = energy.fuel_unpivot_long(cur).withColumn("year", F.year("date"))
    rebuild_table(long, paths["fuel_fact"], ["year"], ["zone_id", "interval_start"])
    rebuild_table(energy.energy_calendar(cur), paths["date_dim"])
    rebuild_table(energy.time_slots(spark), paths["time_dim"])
    rebuild_table(energy.fuel_dimension(spark), paths["fuel_dim"])
    rebuild_table(energy.interval_completeness(cur), paths["check_completeness"])
    rebuild_table(energy.generation_reconciliation(cur), paths["check_generation"])
    return paths


def energy_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the energy model and return the interval fact as written."""
    out_dir = new_run_folder(spark, "energy_model_build")
    paths = build_energy_model(spark, raw_readings(spark, data_dir), out_dir)
    return spark.read.parquet(paths["interval_fact"]).select(*energy.INTERVAL_FACT_COLUMNS)


def refresh_energy_pages(spark: SparkSession, current_rows: DataFrame, root: str) -> DataFrame:
    """Write the table of each visual to `root`, in place of those of an earlier refresh, and return all their rows."""
    work = new_run_folder(spark, "energy_dashboard_refresh")
    rows = rebuild_table(current_rows, os.path.join(work, "intervals"))
    days = rebuild_table(energy_pages.day_sums(rows), os.path.join(work, "days"))
    written = [publish_table(table, root, visual).withColumn("visual", F.lit(visual))
               for visual, table in energy_pages.page_tables(rows, days).items()]
    return reduce(DataFrame.unionByName, written).select("slicer", "member", "zone_id", "visual", "item", "measure", "value")


def energy_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table behind the energy report pages, for each choice of the month, quarter and season slicers."""
    return refresh_energy_pages(spark, current(spark, data_dir, energy_pages.PAGE_COLUMNS),
                                lasting_root(spark, "energy_dashboard", data_dir))


def energy_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the half-hourly series with missing readings estimated and marked, and return it."""
    filled = energy_series.fill_gaps(current(spark, data_dir, energy_series.FILLED_COLUMNS))
    return rebuild_table(filled, os.path.join(new_run_folder(spark, "energy_gap_fill"), "completed_intervals"))


def storage_scenarios(spark: SparkSession, data_dir: str, capacities_mwh: Sequence[int] = (0, 1_000, 10_000, 100_000)) -> DataFrame:
    """How much shortfall stores of each capacity would cover with earlier surplus, per zone."""
    return energy_series.storage_scenarios(current(spark, data_dir, MATCH_COLUMNS), capacities_mwh)


def energy_restatement_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How later corrections changed each month's reported match and market-based emissions."""
    return energy_series.restatement_by_month(raw_readings(spark, data_dir))


def shortfall_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken period in which renewables didn't cover the load, per zone."""
    columns = [*energy_series.FILLED_COLUMNS, *energy_series.GAP_FILLERS]
    return energy_series.shortfall_periods(current(spark, data_dir, columns))


def match_by_claim_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far hourly, daily, monthly and yearly claims overstate the half-hourly match."""
    return energy_carbon.match_by_claim_period(current(spark, data_dir, MATCH_COLUMNS))


def fuel_carbon_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carbon each fuel adds per kWh in every zone, fitted to the published intensities."""
    return energy_carbon.fuel_carbon_factors(current(spark, data_dir, ["carbon_intensity", *energy.FUEL_NAMES]))
