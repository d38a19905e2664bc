"""The tables behind the energy report pages, for every choice of the slicers.

The slicers pick a month, a quarter or a season (the last two of all years
together), or nothing.  All of these consist of whole months, so the intervals
are summed once per day and once per month and time of day, and each selection
adds up these sums: no selection reads the intervals again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dashlake.functions.arith import ratio, sum_ignoring_nulls
from dashlake.functions.calendar import season, time_text, year_month
from dashlake.operators.ranking import competition_rank, top_n_per_group
from dashlake.operators.reshape import unpivot_members
from dashlake.plans import energy

PAGE_COLUMNS = ["net_demand", "renewable", "carbon_intensity", *energy.FUEL_NAMES]
SELECTION = ["slicer", "member", "zone_id"]
# Sums that can be added up further.
SUMS = ["load_mwh", "matched_mwh", "renewable_mwh", "residual_mwh", "location_t", "market_t", "intensity_sum", "intensity_count",
        *energy.FUEL_NAMES]


def day_sums(current: DataFrame) -> DataFrame:
    """All measures' sums per zone and day."""
    return current.groupBy("zone_id", F.to_date("interval_start").alias("date")).agg(
        energy.load_mwh().alias("load_mwh"), energy.matched_mwh().alias("matched_mwh"), energy.renewable_mwh().alias("renewable_mwh"),
        energy.residual_mwh().alias("residual_mwh"), energy.location_t().alias("location_t"), energy.market_t().alias("market_t"),
        F.sum("carbon_intensity").alias("intensity_sum"), F.count("carbon_intensity").alias("intensity_count"),
        *[F.sum(f).alias(f) for f in energy.FUEL_NAMES])


def add_up(sums: DataFrame, *by: Column | str) -> DataFrame:
    return sums.groupBy(*by).agg(*[F.sum(c).alias(c) for c in SUMS if c in sums.columns])


def for_each_selection(rows: DataFrame, day: Column | str) -> DataFrame:
    """Each row once for every selection that its day belongs to, with the columns slicer and member."""
    day = F.col(day) if isinstance(day, str) else day
    members = {"all": F.lit("all"), "year_month": year_month(day), "quarter": F.quarter(day).cast("string"), "season": season(day)}
    return unpivot_members(rows, rows.columns, [{"slicer": s, "member": m} for s, m in members.items()])


def measured(rows: DataFrame, item: Column, measures: Mapping[str, Column]) -> DataFrame:
    """One row for each measure: slicer, member, zone_id, item, measure, value."""
    return unpivot_members(rows, [*SELECTION, item.alias("item")],
                           [{"measure": name, "value": value.cast("double")} for name, value in measures.items()])


def page_tables(current: DataFrame, days: DataFrame) -> dict[str, DataFrame]:
    """The rows of each visual under every selection.

    `days` holds the `day_sums` of the current intervals; both are read several
    times, so pass stored tables.
    """
    months = add_up(days, "zone_id", F.trunc("date", "month").alias("month"))
    picked = add_up(for_each_selection(months, "month"), *SELECTION)
    by_month = for_each_selection(months, "month")
    all_ = F.lit("all")
    match = ratio("matched_mwh", "load_mwh")

    fuels = unpivot_members(months, ["zone_id", "month"], [{"fuel": f, "mwh": F.col(f) * energy.HALF_HOUR_H} for f in energy.FUEL_NAMES])
    ranked = competition_rank(fuels, ["zone_id", "month"], [F.col("mwh").desc_nulls_last()], "fuel_rank")
    groups = {g: sum_ignoring_nulls([f for f, _, group in energy.FUELS if group == g]) for g in energy.CARBON_GROUPS}
    whole = sum_ignoring_nulls(energy.FUEL_NAMES)
    worst = top_n_per_group(for_each_selection(days.select("zone_id", "date", "residual_mwh"), "date"), SELECTION,
                            [F.col("residual_mwh").desc_nulls_last(), F.col("date")], 10)
    times = current.groupBy("zone_id", F.trunc(F.to_date("interval_start"), "month").alias("month"), time_text("interval_start").alias("time")).agg(
        energy.matched_mwh().alias("matched_mwh"), energy.load_mwh().alias("load_mwh"))
    cells = current.groupBy("zone_id", F.to_date("interval_start").alias("date"), time_text("interval_start").alias("time")).agg(
        energy.matched_mwh().alias("matched_mwh"), energy.load_mwh().alias("load_mwh"))

    return {
        "kpi_cards": measured(picked, all_, {
            "match_ratio": match, "load_mwh": F.col("load_mwh"), "renewable_mwh": F.col("renewable_mwh"), "market_t": F.col("market_t"),
            "emissions_intensity": ratio("market_t", "load_mwh")}),
        "monthly_trend": measured(by_month, year_month("month"), {
            "load_mwh": F.col("load_mwh"), "match_ratio": match, "avg_carbon_intensity": ratio("intensity_sum", "intensity_count"),
            "market_t": F.col("market_t")}),
        "worst_days": measured(worst, F.col("date").cast("string"), {"residual_mwh": F.col("residual_mwh")}),
        "emissions": measured(picked, F.lit("Location-based"), {"tco2": F.col("location_t")}).unionByName(
            measured(picked, F.lit("Market-based"), {"tco2": F.col("market_t")})),
        "fuel_mix": measured(for_each_selection(ranked, "month"), F.concat_ws(" ", year_month("month"), "fuel"), {
            "mwh": F.col("mwh"), "fuel_rank": F.col("fuel_rank")}),
        "carbon_groups": unpivot_members(picked, SELECTION, [
            {"item": g, "measure": "share", "value": ratio(mw, whole).cast("double")} for g, mw in groups.items()]),
        "intraday": measured(add_up(for_each_selection(times, "month"), *SELECTION, "time"), F.col("time"), {"match_ratio": match}),
        "heatmap": measured(cells.withColumns({"slicer": F.lit("year_month"), "member": year_month("date")}),
                            F.concat_ws(" ", F.col("date").cast("string"), "time"), {"match_ratio": match}),
    }
