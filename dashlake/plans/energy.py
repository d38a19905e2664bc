"""Half-hourly renewable matching and Scope 2 carbon accounting per grid zone.

Readings are published, sometimes corrected days later and sometimes repeated;
`current_intervals` keeps the latest publication per zone and half hour.
Every measure is computed per interval and then summed (a surplus in one
interval never covers another), ratios are ratios of sums, and values are MW
means over 30 minutes, so MWh = MW x 0.5.  Missing load or renewable counts as
0, and an interval with no carbon intensity adds no emissions.

Fuel reports aggregate the ten wide fuel columns first and unpivot the small
aggregate, which gives the same sums as aggregating the long fuel rows while
moving a tenth of the rows through the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dashlake.functions.arith import ratio, sum_ignoring_nulls
from dashlake.functions.calendar import (
    day_of_week_no, half_hour_slot, is_weekend, iso_week, month_name, season, time_text,
    weekday_name, year_month,
)
from dashlake.operators.ranking import competition_rank, top_n_per_group
from dashlake.operators.reshape import unpivot_members
from dashlake.operators.time_intelligence import date_spine, fill_calendar

KEYS = ["zone_id", "interval_start"]

# The ten fuel columns with their renewable flag and carbon group.
FUELS = [
    ("gas", False, "Fossil"),
    ("coal", False, "Fossil"),
    ("nuclear", False, "ZeroCarbon"),
    ("wind", True, "ZeroCarbon"),
    ("hydro", True, "ZeroCarbon"),
    ("solar", True, "ZeroCarbon"),
    ("biomass", False, "LowCarbon"),
    ("imports", False, "Other"),
    ("other", False, "Other"),
    ("storage", False, "Other"),
]
FUEL_NAMES = [f for f, _, _ in FUELS]
CARBON_GROUPS = ["ZeroCarbon", "LowCarbon", "Fossil", "Other"]

READING_COLUMNS = [
    "zone_id", "interval_start", "published_at", "net_demand", "generation", "renewable", "fossil",
    *FUEL_NAMES, "carbon_intensity",
]

HALF_HOUR_H = 0.5


# --- current readings and keys -------------------------------------------------

def current_intervals(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One reading per (zone_id, interval_start): the latest publication.

    Exact repeats share zone, interval and publication time, so any copy
    serves.  Pass `columns` to carry only what a report needs.  Readings are
    numbers, so each column's latest value can be kept in a hash table; a
    `max` over whole rows would sort them all first.
    """
    wanted = READING_COLUMNS if columns is None else columns
    payload = [c for c in wanted if c not in (*KEYS, "published_at")]
    return raw.groupBy(*KEYS).agg(
        F.max("published_at").alias("published_at"), *[F.max_by(c, "published_at").alias(c) for c in payload])


def in_date_range(raw: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Readings whose interval starts on a day in [start, end], as a scan-level range filter."""
    lo = F.expr(f"TIMESTAMP_NTZ '{start.isoformat()} 00:00:00'")
    hi = F.expr(f"TIMESTAMP_NTZ '{(end + dt.timedelta(days=1)).isoformat()} 00:00:00'")
    ts = F.col("interval_start")
    return raw.filter((ts >= lo) & (ts < hi))


def with_interval_keys(df: DataFrame) -> DataFrame:
    """Adds date, HH:mm time text and the settlement slot 1-48 (UTC clock)."""
    ts = F.col("interval_start")
    return df.withColumns({
        "date": F.to_date(ts),
        "time_text": time_text(ts),
        "slot": half_hour_slot(ts),
    })


# --- per-interval terms and measures ----------------------------------------------

def load_mw() -> Column:
    return F.coalesce(F.col("net_demand"), F.lit(0.0))


def renewable_mw() -> Column:
    return F.coalesce(F.col("renewable"), F.lit(0.0))


def matched_mw() -> Column:
    return F.least(load_mw(), renewable_mw())


def residual_mw() -> Column:
    return F.greatest(load_mw() - renewable_mw(), F.lit(0.0))


def load_mwh() -> Column:
    return F.sum(load_mw()) * HALF_HOUR_H


def renewable_mwh() -> Column:
    return F.sum(renewable_mw()) * HALF_HOUR_H


def matched_mwh() -> Column:
    return F.sum(matched_mw()) * HALF_HOUR_H


def residual_mwh() -> Column:
    return F.sum(residual_mw()) * HALF_HOUR_H


def location_t() -> Column:
    """tCO2 on all load: sum(L x 0.5 x CI) / 1000."""
    return F.sum(load_mw() * HALF_HOUR_H * F.col("carbon_intensity")) / 1000


def market_t() -> Column:
    """tCO2 on the load renewables leave uncovered."""
    return F.sum(residual_mw() * HALF_HOUR_H * F.col("carbon_intensity")) / 1000


def energy_totals(current: DataFrame, by: Sequence[str]) -> DataFrame:
    """All headline energy and carbon measures per group."""
    agg = current.groupBy(*by).agg(
        load_mwh().alias("load_mwh"),
        (F.sum("generation") * HALF_HOUR_H).alias("generation_mwh"),
        renewable_mwh().alias("renewable_mwh"),
        (F.sum("fossil") * HALF_HOUR_H).alias("fossil_mwh"),
        matched_mwh().alias("matched_mwh"),
        residual_mwh().alias("residual_mwh"),
        location_t().alias("location_t"),
        market_t().alias("market_t"),
        F.avg("carbon_intensity").alias("avg_carbon_intensity"),
    )
    return agg.select(
        *by, "load_mwh", "generation_mwh", "renewable_mwh", "fossil_mwh", "matched_mwh",
        "residual_mwh", ratio("matched_mwh", "load_mwh").alias("match_ratio"),
        "location_t", "market_t", (F.col("location_t") - F.col("market_t")).alias("avoided_t"),
        "avg_carbon_intensity", ratio("market_t", "load_mwh").alias("emissions_intensity"),
    )


def energy_totals_by_zone(current: DataFrame) -> DataFrame:
    """Every headline energy and carbon measure per zone."""
    return energy_totals(current, ["zone_id"])


def energy_kpis(current: DataFrame, by: Sequence[str]) -> DataFrame:
    """The KPI cards: match ratio, load, renewable, market tCO2 and intensity."""
    agg = current.groupBy(*by).agg(
        matched_mwh().alias("_matched"), load_mwh().alias("load_mwh"),
        renewable_mwh().alias("renewable_mwh"), market_t().alias("market_t"))
    return agg.select(
        *by, ratio("_matched", "load_mwh").alias("match_ratio"), "load_mwh", "renewable_mwh",
        "market_t", ratio("market_t", "load_mwh").alias("emissions_intensity"))


def energy_kpis_by_year(current: DataFrame) -> DataFrame:
    """The KPI cards per zone and calendar year of the interval start."""
    return energy_kpis(current.withColumn("year", F.year("interval_start")), ["zone_id", "year"])


def energy_date_range_kpis(raw: DataFrame, start: dt.date = dt.date(2020, 3, 1),
                           end: dt.date = dt.date(2020, 5, 31)) -> DataFrame:
    """KPI cards per zone for intervals starting in [start, end].

    The range is applied to the raw readings before the merge, on the key
    column, so it reaches the Parquet scan as a pushed filter.
    """
    cols = ["net_demand", "renewable", "carbon_intensity"]
    return energy_kpis(current_intervals(in_date_range(raw, start, end), cols), ["zone_id"])


def match_residual_by_day(current: DataFrame) -> DataFrame:
    """Daily load, renewable, matched and residual MWh and the 24/7 match ratio."""
    agg = current.groupBy("zone_id", F.to_date("interval_start").alias("date")).agg(
        F.count(F.lit(1)).alias("intervals"), load_mwh().alias("load_mwh"),
        renewable_mwh().alias("renewable_mwh"), matched_mwh().alias("matched_mwh"),
        residual_mwh().alias("residual_mwh"))
    return agg.withColumn("match_ratio", ratio("matched_mwh", "load_mwh"))


def emissions_by_method(current: DataFrame) -> DataFrame:
    """Location-based and market-based tCO2 per zone, one row each."""
    agg = current.groupBy("zone_id").agg(location_t().alias("loc"), market_t().alias("mkt"))
    return unpivot_members(agg, ["zone_id"], [
        {"method": "Location-based", "tco2": F.col("loc")},
        {"method": "Market-based", "tco2": F.col("mkt")},
    ])


def monthly_energy_summary(current: DataFrame) -> DataFrame:
    """Per zone and month: load, match ratio, mean intensity and market tCO2."""
    agg = current.groupBy("zone_id", year_month("interval_start").alias("year_month")).agg(
        load_mwh().alias("load_mwh"), matched_mwh().alias("_matched"),
        F.avg("carbon_intensity").alias("avg_carbon_intensity"), market_t().alias("market_t"))
    return agg.select("zone_id", "year_month", "load_mwh",
                      ratio("_matched", "load_mwh").alias("match_ratio"),
                      "avg_carbon_intensity", "market_t")


def seasonal_match_profile(current: DataFrame) -> DataFrame:
    """Match ratio and residual MWh by meteorological season and weekend flag."""
    d = F.to_date("interval_start")
    agg = current.groupBy("zone_id", season(d).alias("season"), is_weekend(d).alias("is_weekend")).agg(
        load_mwh().alias("load_mwh"), residual_mwh().alias("residual_mwh"),
        matched_mwh().alias("_matched"))
    return agg.select("zone_id", "season", "is_weekend", "load_mwh", "residual_mwh",
                      ratio("_matched", "load_mwh").alias("match_ratio"))


def match_heatmap(raw: DataFrame, month: str = "2020-01") -> DataFrame:
    """Match ratio by date and time of day for one yyyy-MM month per zone."""
    first = dt.date.fromisoformat(f"{month}-01")
    last = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    current = current_intervals(in_date_range(raw, first, last), ["net_demand", "renewable"])
    agg = current.groupBy("zone_id", F.to_date("interval_start").alias("date"),
                          time_text("interval_start").alias("time_text")).agg(
        matched_mwh().alias("_m"), load_mwh().alias("_l"))
    return agg.select("zone_id", "date", "time_text", ratio("_m", "_l").alias("match_ratio"))


def intraday_match_profile(current: DataFrame) -> DataFrame:
    """Match ratio per time of day, all days pooled (a ratio of sums)."""
    agg = current.groupBy("zone_id", time_text("interval_start").alias("time_text")).agg(
        F.sum(matched_mw()).alias("_m"), F.sum(load_mw()).alias("_l"))
    return agg.select("zone_id", "time_text", ratio("_m", "_l").alias("match_ratio"))


def interval_load_vs_renewable(current: DataFrame) -> DataFrame:
    """Per interval: load, renewable, own match ratio and carbon intensity."""
    return current.select(
        "zone_id", "interval_start", load_mw().alias("load_mw"), renewable_mw().alias("renewable_mw"),
        ratio(matched_mw(), load_mw()).alias("match_ratio"), "carbon_intensity")


def contract_coverage_scenarios(current: DataFrame, percents: Sequence[int] = tuple(range(0, 121, 10))) -> DataFrame:
    """What-if of renewable contract coverage: renewable scaled to p percent.

    All scenarios are conditional sums of one aggregation, so the intervals are
    read once and never multiplied by the number of scenarios.  Comparing
    L x 100 with R x p keeps whole-MW terms exact until the final division.
    """
    L, R, CI = load_mw(), renewable_mw(), F.col("carbon_intensity")
    aggs = [F.sum(L).alias("_load")]
    for p in sorted({*percents, 100}):
        aggs.append(F.sum(F.least(L * 100, R * p)).alias(f"_m{p}"))
        aggs.append(F.sum(F.greatest(L * 100 - R * p, F.lit(0.0)) * CI).alias(f"_e{p}"))
    agg = current.groupBy("zone_id").agg(*aggs)

    def match_ratio(p: int) -> Column:
        return ratio(F.col(f"_m{p}") / 100, F.col("_load"))

    def market(p: int) -> Column:
        return F.col(f"_e{p}") * HALF_HOUR_H / 100 / 1000

    members = [
        {"percent": int(p), "contract_match_ratio": match_ratio(p), "contract_market_t": market(p),
         "emissions_delta_t": market(p) - market(100),
         "uplift_pp": (match_ratio(p) - match_ratio(100)) * 100}
        for p in percents
    ]
    return unpivot_members(agg, ["zone_id"], members)


# --- fuels ---------------------------------------------------------------------------

def fuel_members(value: str = "mw") -> list[dict]:
    return [
        {"fuel": f, value: F.col(f), "is_renewable": ren, "carbon_group": grp}
        for f, ren, grp in FUELS
    ]


def fuel_unpivot_long(current: DataFrame) -> DataFrame:
    """Ten rows per interval: fuel, MW (NULL kept), renewable flag and carbon group."""
    keyed = with_interval_keys(current)
    return unpivot_members(keyed, ["zone_id", "interval_start", "date", "slot"], fuel_members())


def fuel_sums(current: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Summed MW of every fuel per group (NULLs skipped), still one column per fuel."""
    return current.groupBy(*by).agg(*[F.sum(f).alias(f) for f in FUEL_NAMES])


def energy_by_fuel(current: DataFrame) -> DataFrame:
    """Summed MW and MWh per zone and fuel."""
    sums = fuel_sums(current, ["zone_id"])
    long = unpivot_members(sums, ["zone_id"], [{"fuel": f, "total_mw": F.col(f)} for f in FUEL_NAMES])
    return long.withColumn("mwh", F.col("total_mw") * HALF_HOUR_H)


def monthly_fuel_mix(current: DataFrame) -> DataFrame:
    """MWh per zone, month and fuel."""
    sums = fuel_sums(current, ["zone_id", year_month("interval_start").alias("year_month")])
    return unpivot_members(sums, ["zone_id", "year_month"],
                           [{"fuel": f, "mwh": F.col(f) * HALF_HOUR_H} for f in FUEL_NAMES])


def fuel_profile_by_slot(current: DataFrame) -> DataFrame:
    """Mean MW of every fuel per zone, season and half-hour slot, and the readings behind it."""
    keys = ["zone_id", "season", "slot", "time_text"]
    ts = F.col("interval_start")
    agg = current.groupBy("zone_id", season(F.to_date(ts)).alias("season"), half_hour_slot(ts).cast("int").alias("slot"),
                          time_text(ts).alias("time_text")).agg(
        *[F.avg(f).alias(f"{f}_mean") for f in FUEL_NAMES], *[F.count(f).alias(f"{f}_n") for f in FUEL_NAMES])
    return unpivot_members(agg, keys, [
        {"fuel": f, "mean_mw": F.col(f"{f}_mean"), "readings": F.col(f"{f}_n")} for f in FUEL_NAMES]).select(
        "zone_id", "season", "fuel", "slot", "time_text", "mean_mw", "readings")


def fuel_rank_by_month(current: DataFrame) -> DataFrame:
    """Fuels ranked by MWh within each zone and month; ties share, NULL last."""
    mix = monthly_fuel_mix(current)
    return competition_rank(mix, ["zone_id", "year_month"], [F.col("mwh").desc_nulls_last()], "fuel_rank")


def _group_share(sums: DataFrame, by: Sequence[str], groups: dict[object, list[str]], label: str) -> DataFrame:
    members = [
        {label: key, "mwh": sum_ignoring_nulls([F.col(f) for f in fuels]) * HALF_HOUR_H}
        for key, fuels in groups.items()
    ]
    long = unpivot_members(sums, by, members)
    total = F.sum("mwh").over(Window.partitionBy(*by))
    return long.withColumn("share", ratio(F.col("mwh"), total))


def carbon_group_share(current: DataFrame) -> DataFrame:
    """Share of generated MWh per carbon group and zone (storage with its sign)."""
    groups = {g: [f for f, _, grp in FUELS if grp == g] for g in CARBON_GROUPS}
    return _group_share(fuel_sums(current, ["zone_id"]), ["zone_id"], groups, "carbon_group")


def renewable_flag_share(current: DataFrame) -> DataFrame:
    """Share of MWh from renewable versus other fuels per zone and month."""
    groups = {True: [f for f, ren, _ in FUELS if ren], False: [f for f, ren, _ in FUELS if not ren]}
    sums = fuel_sums(current, ["zone_id", year_month("interval_start").alias("year_month")])
    return _group_share(sums, ["zone_id", "year_month"], groups, "is_renewable")


def energy_label(current: DataFrame) -> DataFrame:
    """Per zone and year: headline KPIs, avoided tCO2 and each fuel's MWh and share.

    Interval measures and the ten fuel sums come from one aggregation of the
    wide intervals, and only the aggregate is unpivoted, so no interval
    measure is repeated per fuel before summing.
    """
    by = ["zone_id", F.year("interval_start").alias("year")]
    agg = current.groupBy(*by).agg(
        matched_mwh().alias("_matched"), load_mwh().alias("load_mwh"),
        renewable_mwh().alias("renewable_mwh"), market_t().alias("market_t"),
        location_t().alias("_location"), *[F.sum(f).alias(f) for f in FUEL_NAMES])
    kpis = [ratio("_matched", "load_mwh").alias("match_ratio"), "load_mwh", "renewable_mwh", "market_t",
            (F.col("_location") - F.col("market_t")).alias("avoided_t")]
    fuels = unpivot_members(agg, ["zone_id", "year", *kpis],
                            [{"fuel": f, "fuel_mwh": F.col(f) * HALF_HOUR_H} for f in FUEL_NAMES])
    # The share's denominator spans the ten rows of one zone and year.
    share = ratio(F.col("fuel_mwh"), F.sum("fuel_mwh").over(Window.partitionBy("zone_id", "year")))
    return fuels.select("zone_id", "year", "fuel", "match_ratio", "load_mwh", "renewable_mwh", "market_t",
                        "avoided_t", "fuel_mwh", share.alias("fuel_share"))


# --- worst days, checks and calendars ---------------------------------------------------

def worst_days_by_residual(current: DataFrame, n: int = 10) -> DataFrame:
    """The n days per zone with the most load uncovered by renewables."""
    daily = current.groupBy("zone_id", F.to_date("interval_start").alias("date")).agg(
        residual_mwh().alias("residual_mwh"))
    top = top_n_per_group(daily, ["zone_id"], [F.col("residual_mwh").desc_nulls_last(), F.col("date")], n)
    return top.select("zone_id", "rank", "date", "residual_mwh")


def worst_days_by_market_emissions(current: DataFrame, n: int = 10) -> DataFrame:
    """The n days per zone with the highest market-based tCO2."""
    daily = current.groupBy("zone_id", F.to_date("interval_start").alias("date")).agg(
        market_t().alias("market_t"))
    top = top_n_per_group(daily, ["zone_id"], [F.col("market_t").desc_nulls_last(), F.col("date")], n)
    return top.select("zone_id", "rank", "date", "market_t")


def interval_completeness(current: DataFrame, expected: int = 48) -> DataFrame:
    """Days of each zone's calendar without all 48 slots, empty days included.

    The days between a zone's first and last day that have no interval are
    generated from the gaps between its daily rows, so no join is needed.
    """
    daily = current.groupBy("zone_id", F.to_date("interval_start").alias("date")).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count_distinct(half_hour_slot("interval_start")).alias("distinct_slots"))
    days = fill_calendar(daily, ["zone_id"], "date").select(
        "zone_id", "date",
        F.coalesce("intervals", F.lit(0)).cast("bigint").alias("intervals"),
        F.coalesce("distinct_slots", F.lit(0)).cast("bigint").alias("distinct_slots"))
    return days.withColumn("missing_slots", (F.lit(expected) - F.col("distinct_slots")).cast("bigint")) \
        .filter(F.col("distinct_slots") != expected)


def generation_reconciliation(current: DataFrame, tolerance_mw: float = 1.0) -> DataFrame:
    """Intervals whose ten fuels do not add up to the published generation."""
    fuel_sum = sum_ignoring_nulls(FUEL_NAMES)
    out = current.select("zone_id", "interval_start", "generation", fuel_sum.alias("fuel_sum"))
    out = out.withColumn("difference", F.col("generation") - F.col("fuel_sum"))
    return out.filter(
        F.col("generation").isNull() | F.col("fuel_sum").isNull()
        | (F.abs(F.col("difference")) > tolerance_mw))


def calendar_attributes(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Reporting calendar attributes of each date."""
    d = F.col(date_col)
    return dates.select(
        d.alias("date"), F.year(d).alias("year"), F.month(d).alias("month_no"),
        month_name(d).alias("month"), year_month(d).alias("year_month"),
        F.quarter(d).alias("quarter"), iso_week(d).alias("week"), F.dayofmonth(d).alias("day"),
        day_of_week_no(d).alias("day_of_week_no"), weekday_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"), season(d).alias("season"))


def energy_calendar(current: DataFrame) -> DataFrame:
    """Every day from the first to the last interval date over all zones."""
    dates = current.select(F.to_date("interval_start").alias("d"))
    return calendar_attributes(date_spine(dates, "d"))


def time_slots(spark: SparkSession) -> DataFrame:
    """The 48 settlement periods with their HH:mm labels, 00:00 (1) to 23:30 (48)."""
    return spark.range(1, 49).select(
        F.col("id").cast("int").alias("slot"),
        F.format_string("%02d:%02d", F.floor((F.col("id") - 1) / 2), ((F.col("id") - 1) % 2) * 30)
        .alias("time_text"))


def fuel_dimension(spark: SparkSession) -> DataFrame:
    """The ten fuels with renewable flag and carbon group."""
    return spark.createDataFrame(FUELS, "fuel string, is_renewable boolean, carbon_group string")


INTERVAL_FACT_COLUMNS = [
    "zone_id", "interval_start", "date", "time_text", "slot",
    "net_demand", "generation", "renewable", "fossil", "carbon_intensity",
]


def interval_fact(current: DataFrame) -> DataFrame:
    """The interval fact: readings keyed by date, HH:mm time and slot."""
    return with_interval_keys(current).select(*INTERVAL_FACT_COLUMNS)
