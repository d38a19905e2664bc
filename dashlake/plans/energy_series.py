"""Reports that follow a zone's half hours through time or through their publications.

A zone's series is cut into months that are worked on side by side.  What one
month needs of the others (the nearest known values, or how full a store is) is
passed on through a few values per month, so no task holds a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dashlake.functions.arith import ratio
from dashlake.functions.calendar import half_hour_slot, year_month
from dashlake.operators.reshape import unpivot_members
from dashlake.plans import energy

FILLED_COLUMNS = ["net_demand", "generation", "renewable", "fossil", "carbon_intensity"]


# --- missing readings ---------------------------------------------------------

def half_hour_number(ts: Column | str) -> Column:
    """Half hours since 1970 of a timestamp on :00 or :30."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.unix_date(F.to_date(ts)).cast("long") * 48 + half_hour_slot(ts) - 1)


def _next_known(column: str, series: str, order: str) -> Column:
    """The nearest later value that isn't NULL.

    Unlike a frame that reaches to the series' end, which Spark adds up anew for
    every row, this passes over the rows once.
    """
    return F.expr(f"lead({column}) IGNORE NULLS OVER (PARTITION BY {series} ORDER BY {order})")


def fill_gaps(current: DataFrame) -> DataFrame:
    """Every half hour from a zone's first to its last reading, missing values on the line between their neighbours.

    Within a month, windows find each column's nearest known value before and
    after a reading.  Where the month has none, it comes from the first and last
    known values of the other months, one row per zone and month.  A reading then
    also yields the absent half hours up to the next reading, which share its
    neighbours.
    """
    ts = F.col("interval_start")
    on_grid = current.where(F.minute(ts).isin(0, 30) & (F.date_part(F.lit("SECOND"), ts) == 0))
    rows = on_grid.select("zone_id", F.trunc(F.to_date(ts), "month").alias("month"), half_hour_number(ts).alias("at"), "interval_start", *FILLED_COLUMNS)
    known = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.col("at").alias("at"), F.col(c).alias("value")))

    edges = rows.groupBy("zone_id", "month").agg(
        F.min("at").alias("first_at"), *[F.min(known(c)).alias(f"first_{c}") for c in FILLED_COLUMNS],
        *[F.max(known(c)).alias(f"last_{c}") for c in FILLED_COLUMNS])
    months = Window.partitionBy("zone_id").orderBy("month")
    earlier = months.rowsBetween(Window.unboundedPreceding, -1)
    passed_on = edges.select(
        F.col("zone_id").alias("_zone"), F.col("month").alias("_month"), F.lead("first_at").over(months).alias("next_month_at"),
        *[F.last(f"last_{c}", True).over(earlier).alias(f"earlier_{c}") for c in FILLED_COLUMNS],
        *[_next_known(f"first_{c}", "zone_id", "month").alias(f"later_{c}") for c in FILLED_COLUMNS])

    month = Window.partitionBy("zone_id", "month").orderBy("at")
    so_far = month.rowsBetween(Window.unboundedPreceding, 0)
    near = rows.select("*", *[known(c).alias(f"known_{c}") for c in FILLED_COLUMNS]).select(
        "zone_id", "month", "at", "interval_start", *FILLED_COLUMNS, F.lead("at").over(month).alias("next_at"),
        *[F.last(f"known_{c}", True).over(so_far).alias(f"before_{c}") for c in FILLED_COLUMNS],
        *[_next_known(f"known_{c}", "zone_id, month", "at").alias(f"after_{c}") for c in FILLED_COLUMNS])
    joined = near.join(passed_on, near["zone_id"].eqNullSafe(passed_on["_zone"]) & (near["month"] == passed_on["_month"]))

    until = F.coalesce("next_at", "next_month_at", F.col("at") + 1) - F.col("at") - 1
    steps = joined.withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), until)))
    place, own = F.col("at") + F.col("step"), F.col("step") == 0

    def value(c: str) -> Column:
        before, after = F.coalesce(f"before_{c}", f"earlier_{c}"), F.coalesce(f"after_{c}", f"later_{c}")
        share = (place - before["at"]) / (after["at"] - before["at"])
        between = before["value"] + (after["value"] - before["value"]) * share
        return F.when(own & F.col(c).isNotNull(), F.col(c)).otherwise(F.coalesce(between, before["value"], after["value"]))

    lacking = F.greatest(*[(~own | F.col(c).isNull()) & value(c).isNotNull() for c in FILLED_COLUMNS])
    start = F.col("interval_start") + F.make_dt_interval(mins=(F.col("step") * 30).cast("int"))
    return steps.select("zone_id", start.alias("interval_start"), *[value(c).alias(c) for c in FILLED_COLUMNS],
                        own.alias("is_published"), lacking.alias("is_estimated"))


# --- storage ------------------------------------------------------------------

def _run_store(changes: str, start: Column, capacity: Column) -> Column:
    """A store's level, and the energy delivered and spilled, after a list of changes in MWh."""
    def step(store: Column, change: Column) -> Column:
        wanted = store["level"] + change["mwh"]
        level = F.least(F.greatest(wanted, F.lit(0.0)), capacity)
        return F.struct(
            level.alias("level"), (store["delivered"] + F.greatest(store["level"] - level, F.lit(0.0))).alias("delivered"),
            (store["spilled"] + F.greatest(wanted - capacity, F.lit(0.0))).alias("spilled"))

    empty = F.struct(start.alias("level"), F.lit(0.0).alias("delivered"), F.lit(0.0).alias("spilled"))
    return F.aggregate(changes, empty, step)


def storage_scenarios(current: DataFrame, capacities_mwh: Sequence[int]) -> DataFrame:
    """What stores of each capacity would deliver, leave uncovered and spill, per zone.

    A store starts empty, fills with surplus and covers shortfalls as far as it
    lasts.  What a month does to a store depends on how full it comes in, in a
    simple way: more energy at the start is first delivered in addition, then
    left over at the end, and beyond that spilled.  So one run from an empty and
    one from a full store describe the month for every level in between.  All
    months run side by side, and following the level from month to month takes
    one step for each.
    """
    change = (energy.renewable_mw() - energy.load_mw()) * energy.HALF_HOUR_H
    months = current.groupBy("zone_id", F.trunc(F.to_date("interval_start"), "month").alias("month")).agg(
        F.sort_array(F.collect_list(F.struct("interval_start", change.alias("mwh")))).alias("changes"),
        energy.load_mwh().alias("load_mwh"), energy.matched_mwh().alias("matched_mwh"), energy.residual_mwh().alias("short_mwh"))
    capacity = F.col("capacity_mwh").cast("double")
    runs = months.withColumn("capacity_mwh", F.explode(F.array(*[F.lit(int(c)).cast("long") for c in capacities_mwh]))).select(
        "zone_id", "capacity_mwh", "month", "load_mwh", "matched_mwh", "short_mwh",
        _run_store("changes", F.lit(0.0), capacity).alias("empty"), _run_store("changes", capacity, capacity).alias("full"))

    def follow(store: Column, month: Column) -> Column:
        more = month["full"]["delivered"] - month["empty"]["delivered"]
        left = month["full"]["level"] - month["empty"]["level"]
        used = F.least(store["level"], more)
        kept = F.least(store["level"] - used, left)
        return F.struct(
            (month["empty"]["level"] + kept).alias("level"), (store["delivered"] + month["empty"]["delivered"] + used).alias("delivered"),
            (store["spilled"] + month["empty"]["spilled"] + store["level"] - used - kept).alias("spilled"))

    zones = runs.groupBy("zone_id", "capacity_mwh").agg(
        F.sort_array(F.collect_list(F.struct("month", "empty", "full"))).alias("months"),
        *[F.sum(c).alias(c) for c in ("load_mwh", "matched_mwh", "short_mwh")])
    start = F.struct(F.lit(0.0).alias("level"), F.lit(0.0).alias("delivered"), F.lit(0.0).alias("spilled"))
    total = zones.withColumn("store", F.aggregate("months", start, follow))
    delivered = F.col("store.delivered")
    return total.select(
        "zone_id", "capacity_mwh", delivered.alias("delivered_mwh"), (F.col("short_mwh") - delivered).alias("residual_mwh"),
        F.col("store.spilled").alias("spilled_mwh"), ratio(F.col("matched_mwh") + delivered, F.col("load_mwh")).alias("match_ratio"))


# --- restated months ------------------------------------------------------------

RESTATED_COLUMNS = ["net_demand", "renewable", "carbon_intensity"]


def restatement_by_month(readings: DataFrame) -> DataFrame:
    """Match ratio and market-based emissions per zone and month, as first published and as they stand.

    One aggregation keeps the first and the latest publication of each half
    hour, a second one adds up both.
    """
    reading = F.struct("published_at", *RESTATED_COLUMNS)
    both = readings.groupBy(*energy.KEYS).agg(F.min(reading).alias("first"), F.max(reading).alias("current"))
    changed = ~F.struct(*[F.col(f"first.{c}") for c in RESTATED_COLUMNS]).eqNullSafe(F.struct(*[F.col(f"current.{c}") for c in RESTATED_COLUMNS]))
    states = unpivot_members(both, [*energy.KEYS, changed.alias("changed")], [
        {"state": s, **{c: F.col(f"{s}.{c}") for c in RESTATED_COLUMNS}} for s in ("first", "current")])
    only = lambda state, term: F.sum(F.when(F.col("state") == state, term))
    months = states.groupBy("zone_id", year_month("interval_start").alias("year_month")).agg(
        F.count(F.when(F.col("state") == "first", 1)).alias("intervals"), F.count(F.when((F.col("state") == "first") & F.col("changed"), 1)).alias("restated_intervals"),
        *[f(s).alias(f"{s}_{name}") for s in ("first", "current") for name, f in {
            "matched": lambda s: only(s, energy.matched_mw()), "load": lambda s: only(s, energy.load_mw()),
            "market": lambda s: only(s, energy.residual_mw() * energy.HALF_HOUR_H * F.col("carbon_intensity")) / 1000}.items()])
    return months.select(
        "zone_id", "year_month", "intervals", "restated_intervals", ratio("first_matched", "first_load").alias("first_match_ratio"),
        ratio("current_matched", "current_load").alias("current_match_ratio"), F.col("first_market").alias("first_market_t"),
        F.col("current_market").alias("current_market_t"))


# --- shortfall periods ------------------------------------------------------------

GAP_FILLERS = ["biomass", "coal", "gas", "imports", "nuclear", "other", "storage"]


def shortfall_periods(current: DataFrame) -> DataFrame:
    """Every unbroken period in which renewables didn't cover the load, with its depth and the main source in the gap.

    Runs of half hours are found month by month first; then runs that touch
    across a month's end are joined, which takes one row per run.
    """
    at = half_hour_number("interval_start")
    short = fill_gaps(current).select("zone_id", "interval_start", (energy.load_mw() - energy.renewable_mw()).alias("short")).where("short > 0")
    fuels = current.select(F.col("zone_id").alias("_zone"), F.col("interval_start").alias("_start"), *GAP_FILLERS)
    rows = short.join(fuels, short["zone_id"].eqNullSafe(fuels["_zone"]) & (short["interval_start"] == fuels["_start"]), "left").select(
        "zone_id", F.trunc(F.to_date("interval_start"), "month").alias("month"), at.alias("at"), "interval_start", "short", *GAP_FILLERS)
    # Successive half hours keep the same distance from their place among the month's rows.
    run = F.col("at") - F.row_number().over(Window.partitionBy("zone_id", "month").orderBy("at"))
    sums = [F.sum(c).alias(c) for c in ("short", *GAP_FILLERS)]
    runs = rows.withColumn("run", run).groupBy("zone_id", "month", "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min("interval_start").alias("period_start"), F.max("interval_start").alias("last_start"),
        F.count(F.lit(1)).alias("intervals"), F.max("short").alias("peak_mw"), *sums)
    in_order = Window.partitionBy("zone_id").orderBy("first")
    begins = F.coalesce((F.col("first") != F.lag("last").over(in_order) + 1).cast("int"), F.lit(1))
    periods = runs.withColumn("begins", begins).withColumn("period", F.sum("begins").over(in_order)).groupBy("zone_id", "period").agg(
        F.min("period_start").alias("period_start"), F.max("last_start").alias("last_start"), F.sum("intervals").alias("intervals"),
        F.max("peak_mw").alias("peak_mw"), *sums)
    source = F.array_max(F.array(*[F.when(F.col(f).isNotNull(), F.struct(F.col(f).alias("mw"), F.lit(-i).alias("place"), F.lit(f).alias("fuel")))
                                   for i, f in enumerate(GAP_FILLERS)]))
    return periods.select(
        "zone_id", "period_start", (F.col("last_start") + F.make_dt_interval(mins=F.lit(30))).alias("period_end"), "intervals",
        (F.col("short") * energy.HALF_HOUR_H).alias("residual_mwh"), "peak_mw", source["fuel"].alias("main_source"))
