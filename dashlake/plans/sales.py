"""Sales analytics over food-order lines.

The load step (`clean_order_lines`) sets aside invalid lines, counts a
repeated till export once and trims item names; every report reads its
output.  Reports are aggregations with partial (map-side) combining: revenue
is an exact decimal sum, orders are exact distinct counts, and percentages
and per-order ratios are rounded half away from zero on exact values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dashlake.functions.arith import rounded_quotient, unscaled
from dashlake.functions.calendar import month_name, weekday_name, year_month
from dashlake.functions.text import clock_timestamp, trim_spaces
from dashlake.operators.ranking import competition_rank, top_n
from dashlake.operators.reshape import unpivot_members

# Declared schema of the raw order-line export.
ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("order_time", T.StringType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("total_price", T.DecimalType(18, 2)),
    T.StructField("size", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("ingredients", T.StringType()),
    T.StructField("item_name", T.StringType()),
])

CLEAN_COLUMNS = [
    "line_id", "order_id", "item_code", "quantity", "order_date", "order_time", "order_ts",
    "unit_price", "total_price", "size", "category", "ingredients", "item_name",
]


def invalid_reason() -> Column:
    """Why a line cannot be loaded, or NULL for a valid line."""
    q, total, unit = F.col("quantity"), F.col("total_price"), F.col("unit_price")
    return (
        F.when(q.isNull(), F.lit("quantity_null"))
        .when(q < 1, F.lit("quantity_below_1"))
        .when(total.isNull(), F.lit("total_price_null"))
        .when(~total.eqNullSafe(unit * q), F.lit("total_price_mismatch"))
    )


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per line_id; repeated exports of a line are identical copies."""
    return raw.dropDuplicates(["line_id"])


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Valid order lines, one per line_id, with trimmed names and an order timestamp."""
    return distinct_lines(valid_order_lines(raw))


def valid_order_lines(raw: DataFrame) -> DataFrame:
    """Valid lines with trimmed names and an order timestamp, repeated exports kept.

    A repeated export is an identical copy of its line, so reports that only
    count distinct orders give the same result on these lines as on the clean
    lines, without the shuffle that removes repeats.
    """
    lines = raw.filter(invalid_reason().isNull())
    return lines.select(
        "line_id", "order_id", "item_code", "quantity", "order_date", "order_time",
        clock_timestamp("order_date", "order_time").alias("order_ts"),
        "unit_price", "total_price", "size", "category", "ingredients",
        trim_spaces("item_name").alias("item_name"),
    )


def quarantined_order_lines(raw: DataFrame) -> DataFrame:
    """Invalid lines (each line_id once) with the reason they were set aside."""
    # Filtered first: only the few invalid lines are shuffled to remove repeats.
    return distinct_lines(raw.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull()))


# --- measures -----------------------------------------------------------------

def revenue() -> Column:
    return F.sum("total_price")


def orders() -> Column:
    return F.count_distinct(F.col("order_id"))


def units() -> Column:
    return F.sum("quantity").cast("bigint")


def _kpi_columns(rev: str, n_orders: str, n_units: str | None) -> list[Column]:
    cols = [
        F.col(rev).alias("total_revenue"),
        rounded_quotient(unscaled(rev, 2), F.col(n_orders) * 100, places=2)
        .alias("avg_order_value"),
    ]
    if n_units:
        cols += [
            F.col(n_units).alias("total_units"),
            F.col(n_orders).alias("total_orders"),
            rounded_quotient(n_units, n_orders, places=2).alias("units_per_order"),
        ]
    return cols


def sales_kpis(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, average order value, units, distinct orders and units per order."""
    agg = lines.groupBy(*by).agg(
        revenue().alias("_rev"), orders().alias("_orders"), units().alias("_units"))
    return agg.select(*by, *_kpi_columns("_rev", "_orders", "_units"))


def sales_kpis_by_month(lines: DataFrame) -> DataFrame:
    """The five KPIs for every calendar month (yyyy-MM)."""
    return sales_kpis(lines.withColumn("year_month", year_month("order_date")), ["year_month"])


def sales_kpis_by_category_size(lines: DataFrame) -> DataFrame:
    """Revenue, units, orders and average order value per (category, size) pair."""
    agg = lines.groupBy("category", "size").agg(
        revenue().alias("total_revenue"), units().alias("total_units"), orders().alias("total_orders"))
    return agg.select(
        "category", "size", "total_revenue", "total_units", "total_orders",
        rounded_quotient(unscaled("total_revenue", 2), F.col("total_orders") * 100, places=2)
        .alias("avg_order_value"),
    )


def sales_daily_trend(lines: DataFrame) -> DataFrame:
    """Orders, units and revenue for every day with sales."""
    return lines.groupBy("order_date").agg(
        orders().alias("orders"), units().alias("units"), revenue().alias("revenue")
    ).select("order_date", weekday_name("order_date").alias("weekday"), "orders", "units", "revenue")


def orders_by_weekday(lines: DataFrame) -> DataFrame:
    """Distinct orders per weekday name, all dates pooled."""
    return lines.groupBy(weekday_name("order_date").alias("order_day")).agg(
        orders().alias("total_orders"))


def orders_by_month(lines: DataFrame) -> DataFrame:
    """Distinct orders per month name, years pooled, busiest month first."""
    agg = lines.groupBy(F.month("order_date").alias("_m")).agg(
        F.first(month_name("order_date")).alias("month_name"), orders().alias("total_orders"))
    return agg.orderBy(F.desc("total_orders"), F.asc("_m")).select("month_name", "total_orders")


def orders_by_hour(lines: DataFrame) -> DataFrame:
    """Distinct orders per hour of day; lines without a valid time form the NULL hour."""
    return lines.groupBy(F.hour("order_ts").cast("int").alias("order_hour")).agg(
        orders().alias("total_orders"))


def approx_orders_by_day(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct orders per day from a bounded-size HLL sketch per day.

    Each task builds a sketch per day and only sketches are shuffled and
    merged, so a busy day never gathers its order ids in one place.  The
    sketch counts exactly while a day is small and has a relative standard
    error of about 1.04 / sqrt(2^lg_config_k) (0.8% at the default) beyond.
    """
    sketch = F.hll_sketch_agg("order_id", lg_config_k)
    return lines.groupBy("order_date").agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("approx_orders"))


def revenue_share(lines: DataFrame, by: str) -> DataFrame:
    """Revenue per value of `by` and its percent (0-100) of all revenue in `lines`."""
    agg = lines.groupBy(by).agg(revenue().alias("total_revenue"))
    # The grand total is summed over the grouped rows (one per value of `by`).
    total = F.sum("total_revenue").over(Window.partitionBy())
    return agg.select(
        by, "total_revenue",
        rounded_quotient(unscaled("total_revenue", 2), unscaled(total, 2),
                         places=2, factor=100, result_type="decimal(10,2)").alias("pct_sales"),
    )


def sales_share_by_category(lines: DataFrame) -> DataFrame:
    """Revenue and percent of all revenue per category (NULL category its own row)."""
    return revenue_share(lines, "category")


def sales_share_by_size(lines: DataFrame) -> DataFrame:
    """Revenue and percent of all revenue per size (NULL size its own row)."""
    return revenue_share(lines, "size")


def category_share_in_month(lines: DataFrame, month: int = 1) -> DataFrame:
    """Category share of revenue within one month number, every year pooled."""
    return revenue_share(lines.filter(F.month("order_date") == month), "category")


def size_share_in_quarter(lines: DataFrame, quarter: int = 1) -> DataFrame:
    """Size share of revenue within one quarter number, every year pooled."""
    return revenue_share(lines.filter(F.quarter("order_date") == quarter), "size")


def units_by_category(lines: DataFrame) -> DataFrame:
    """Units sold per category."""
    return lines.groupBy("category").agg(units().alias("total_units"))


def item_units_by_hour(lines: DataFrame) -> DataFrame:
    """Units per item name and hour of day, all dates pooled (NULL hour: no valid time)."""
    return lines.groupBy("item_name", F.hour("order_ts").cast("int").alias("order_hour")).agg(
        units().alias("units"))


# --- best and worst sellers ------------------------------------------------------

_ITEM_MEASURES = {
    "revenue": ("total_revenue", revenue),
    "units": ("total_units", units),
    "orders": ("total_orders", orders),
}


def item_totals(lines: DataFrame, measure: str) -> DataFrame:
    """One row per item name (sizes pooled) with the chosen measure."""
    name, agg = _ITEM_MEASURES[measure]
    return lines.groupBy("item_name").agg(agg().alias(name))


def ranked_items(lines: DataFrame, measure: str, n: int = 5, best: bool = True) -> DataFrame:
    """The n best (or worst) items by a measure, ties by name; rank 1..n."""
    name, _ = _ITEM_MEASURES[measure]
    value = F.col(name).desc() if best else F.col(name).asc()
    ranked = top_n(item_totals(lines, measure), [value, F.col("item_name").asc()], n)
    return ranked.select("rank", "item_name", name)


def item_revenue_rank_by_month(lines: DataFrame) -> DataFrame:
    """Every item ranked by revenue within each month; ties share a rank."""
    agg = lines.groupBy(year_month("order_date").alias("year_month"), "item_name").agg(
        revenue().alias("revenue"), units().alias("units"))
    return competition_rank(agg, ["year_month"], [F.col("revenue").desc()], "revenue_rank")


# --- baskets and purchases ----------------------------------------------------------

def item_pairs_in_orders(lines: DataFrame) -> DataFrame:
    """Pairs of different items that share at least one order, and how much more often than by chance.

    Each order's distinct items are listed once, with NULL standing for "any
    item", and only pairs within this list are formed.  Counting them gives the
    orders of each pair, of each item (paired with NULL) and of all (NULL with
    NULL) in one aggregation.
    """
    order = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("item_name")).alias("items"))
    listed = order.select(F.concat(F.array(F.lit(None).cast("string")), "items").alias("items"))
    first = listed.select("items", F.posexplode("items").alias("place", "item_a"))
    # NULL is also paired with itself, an item only with those after it.
    rest = F.slice("items", F.when(F.col("item_a").isNull(), 1).otherwise(F.col("place") + 2), F.size("items"))
    counts = first.select("item_a", F.explode(rest).alias("item_b")).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders"))
    single = counts.where("item_a is null and item_b is not null")
    of = lambda side: single.select(F.col("item_b").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}"))
    every = counts.where("item_a is null and item_b is null").select(F.col("orders").alias("all_orders"))
    pairs = counts.where("item_a is not null").join(of("a"), "item_a").join(of("b"), "item_b").join(F.broadcast(every))
    lift = F.col("orders").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("item_a", "item_b", F.col("orders").alias("orders_together"), "orders_a", "orders_b", lift.alias("lift"))


def ingredient_use_by_week(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Units sold and distinct orders per ingredient and week (its Monday); an ingredient counts once a line.

    With `tasks`, each order's lines meet in one of so many tasks before their
    ingredients are listed, so the much longer list isn't shuffled.
    """
    if tasks:
        lines = lines.repartition(tasks, "order_id")
    named = F.transform(F.split("ingredients", ","), lambda part: F.lower(trim_spaces(part)))
    used = lines.select(
        F.date_sub("order_date", F.weekday("order_date")).alias("week_start"), "order_id", "quantity",
        F.explode(F.array_distinct(F.filter(named, lambda part: part != ""))).alias("ingredient"))
    # Per order first, so that counting orders needs no second shuffle of all lines.
    orders = used.groupBy("week_start", "ingredient", "order_id").agg(F.sum("quantity").alias("units"))
    return orders.groupBy("week_start", "ingredient").agg(F.sum("units").alias("units"), F.count("order_id").alias("orders"))


# --- menu and demand ------------------------------------------------------------------

def menu_review(lines: DataFrame) -> DataFrame:
    """Each item's revenue, its place in the running total, and the orders that hold nothing else.

    An order's items are listed once with their revenue, so one pass tells both
    what an item earns and where it stands alone.
    """
    in_order = lines.groupBy("order_id", "item_name").agg(F.sum("total_price").alias("revenue"))
    orders_ = in_order.groupBy("order_id").agg(F.collect_list(F.struct("item_name", "revenue")).alias("items"))
    alone = F.size("items") == 1
    items = orders_.select(alone.alias("alone"), F.inline("items")).groupBy("item_name").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("orders"), F.count(F.when(F.col("alone"), 1)).alias("sole_orders"),
        F.coalesce(F.sum(F.when(F.col("alone"), F.col("revenue"))), F.lit(0)).cast("decimal(28,2)").alias("sole_revenue"))
    # One row per item is left, so its running total may pass through one task.
    at_least = F.sum("revenue").over(Window.orderBy(F.desc("revenue")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    every = F.sum("revenue").over(Window.partitionBy())
    share = rounded_quotient(unscaled(at_least, 2), unscaled(every, 2), places=2, factor=100, result_type="decimal(10,2)")
    return items.select("item_name", "revenue", share.alias("cumulative_pct"), "orders", "sole_orders", "sole_revenue")


FORECAST_DAYS, LEARNED_WEEKS = 28, 8


def item_demand_forecast(lines: DataFrame, from_date: dt.date, last_date: dt.date) -> DataFrame:
    """Expected units of every item for each of the 28 days from `from_date`, beside the units sold.

    A weekday's expected units are its mean over the eight weeks before
    `from_date`, or since the item was first sold; an item too new for a weekday
    gets its mean day.  One aggregation per item holds all these sums, and only
    its result is spread over the days.
    """
    day, units_ = F.col("order_date"), F.col("quantity")
    start = from_date - dt.timedelta(days=7 * LEARNED_WEEKS)
    learned = day.between(F.lit(start), F.lit(from_date - dt.timedelta(days=1)))
    days = [from_date + dt.timedelta(days=k) for k in range(FORECAST_DAYS)]
    items = lines.groupBy("item_name").agg(
        F.min(day).alias("first_day"), *[F.sum(F.when(learned & (F.weekday(day) == w), units_)).alias(f"weekday_{w}") for w in range(7)],
        *[F.sum(F.when(day == F.lit(d), units_)).alias(f"sold_{k}") for k, d in enumerate(days)]).where(F.col("first_day") < F.lit(from_date))
    # How often each weekday came since the item was first sold, within the weeks learned from.
    known = F.least(F.datediff(F.lit(from_date), "first_day"), F.lit(7 * LEARNED_WEEKS))
    total = sum((F.coalesce(f"weekday_{w}", F.lit(0)) for w in range(7)), F.lit(0))

    def expected(d: dt.date) -> Column:
        ago = (d - from_date).days % 7
        times = F.floor((known - (7 - ago)) / 7) + 1
        mean = F.coalesce(f"weekday_{d.weekday()}", F.lit(0)) / F.greatest(times, F.lit(1))
        return F.when(times > 0, mean).otherwise(total / known).cast("double")

    return unpivot_members(items, ["item_name"], [
        {"date": F.lit(d), "expected_units": expected(d), "sold_units": F.coalesce(f"sold_{k}", F.lit(0)) if d <= last_date else F.lit(None).cast("long")}
        for k, d in enumerate(days)])
