"""The tables behind the port report pages, for every choice of the year and quarter slicers.

Every selection consists of whole months, so the reporting rows are summed per
month once and each selection adds these sums up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dashlake.functions.arith import add_blank, ratio, sub_blank
from dashlake.functions.calendar import date_key, month_name, weekday_name, year_month
from dashlake.operators.reshape import unpivot_members
from dashlake.operators.time_intelligence import fill_calendar, rolling_days_sum
from dashlake.plans.ports import REAL_TYPES, selection_bounds

SELECTION = ["year", "quarter", "port_id"]
_SUMS = ["port_calls", "import_est", "export_est"]


def for_each_selection(rows: DataFrame, month: str = "month") -> DataFrame:
    """Each row once for every year and quarter choice its month belongs to, "all" included."""
    year, quarter = F.year(month).cast("string"), F.quarter(month).cast("string")
    return unpivot_members(rows, rows.columns, [{"year": y, "quarter": q} for y in (F.lit("all"), year) for q in (F.lit("all"), quarter)])


def measured(rows: DataFrame, item, measures: dict) -> DataFrame:
    """One row for each measure: year, quarter, port_id, item, measure, value."""
    return unpivot_members(rows, [*SELECTION, item.alias("item")],
                           [{"measure": name, "value": value.cast("double")} for name, value in measures.items()])


def years_to_date(months: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Trade from January to a selection's last day, and to the same day a year earlier, per port and vessel type.

    Selections end with a month, except where the calendar itself ends within
    one; then the month a year earlier counts only up to that day.
    """
    spans = []
    for year in (None, *range(lo.year, hi.year + 1)):
        for quarter in (None, 1, 2, 3, 4):
            _, last = selection_bounds(lo, hi, year, quarter)
            name = (str(year or "all"), str(quarter or "all"), last.month)
            spans.append((*name, last.year, False, False))
            earlier = last.replace(year=last.year - 1, day=min(last.day, 28)) if (last.month, last.day) == (2, 29) else last.replace(year=last.year - 1)
            if earlier >= lo:
                spans.append((*name, last.year - 1, True, last == hi))
    spans = months.sparkSession.createDataFrame(spans, "year string, quarter string, until int, of_year int, earlier boolean, cut boolean")
    joined = months.join(F.broadcast(spans), (F.year("month") == F.col("of_year")) & (F.month("month") <= F.col("until")))
    trade = F.when(F.col("cut") & (F.month("month") == F.col("until")), F.col("trade_to_day")).otherwise(add_blank("import_est", "export_est"))
    return joined.groupBy(*SELECTION, "vessel_type").agg(
        F.sum(F.when(~F.col("earlier"), trade)).alias("to_date"), F.sum(F.when(F.col("earlier"), trade)).alias("to_date_earlier"))


def page_tables(view: DataFrame, lo: dt.date, hi: dt.date) -> dict[str, DataFrame]:
    """The rows of each visual under every selection, from the reporting rows and the first and last calendar day."""
    day = F.col("activity_date")
    trade = add_blank("import_est", "export_est")
    months = view.groupBy("port_id", "vessel_type", F.trunc(day, "month").alias("month")).agg(
        *[F.sum(c).alias(c) for c in _SUMS], F.sum(F.when(F.dayofmonth(day) <= hi.day, trade)).alias("trade_to_day"), F.max(day).alias("last_day"))
    whole = months.where("vessel_type = 'All'")

    sums = for_each_selection(months).groupBy(*SELECTION, "vessel_type").agg(*[F.sum(c).alias(c) for c in _SUMS], F.max("last_day").alias("last_day"))
    # Both sides hold a row per selection, port and type; grouping joins them with NULL port ids matching.
    types = sums.unionByName(years_to_date(months, lo, hi), allowMissingColumns=True).groupBy(*SELECTION, "vessel_type").agg(
        *[F.sum(c).alias(c) for c in (*_SUMS, "to_date", "to_date_earlier")], F.max("last_day").alias("last_day")).where("last_day is not null")
    growth = ratio(F.coalesce("to_date", F.lit(0.0)) - F.col("to_date_earlier"), F.col("to_date_earlier"))
    port = Window.partitionBy(*SELECTION)
    mix = sums.where(F.col("vessel_type").isin([name for name, _, _ in REAL_TYPES])).withColumn(
        "share", ratio(F.col("port_calls"), F.sum("port_calls").over(port)))
    weekdays = view.where("vessel_type = 'All'").groupBy("port_id", F.trunc(day, "month").alias("month"), weekday_name(day).alias("weekday")).agg(
        F.sum("port_calls").alias("port_calls"))
    seasons = for_each_selection(weekdays).groupBy(*SELECTION, month_name("month").alias("name"), "weekday").agg(F.sum("port_calls").alias("port_calls"))
    days = fill_calendar(view.where("vessel_type = 'All'").select("port_id", day.alias("date"), "port_calls", trade.alias("trade_volume")),
                         ["port_id"], "date", lo, hi)
    trend = days.select("port_id", "date", "port_calls", rolling_days_sum("port_calls", ["port_id"], "date", 7).alias("calls_7d"), "trade_volume",
                        F.lit("all").alias("year"), F.lit("all").alias("quarter"))

    volumes = {"import_volume": F.col("import_est"), "export_volume": F.col("export_est"), "trade_volume": trade,
               "trade_balance": sub_blank("export_est", "import_est")}
    return {
        "vessel_types": measured(types, F.col("vessel_type"), {
            "port_calls": F.col("port_calls"), **volumes, "tons_per_call": ratio(trade, F.col("port_calls")),
            "trade_ytd_growth": growth, "data_through": date_key("last_day")}),
        "vessel_mix": measured(mix, F.col("vessel_type"), {"share_of_port": F.col("share")}),
        "seasonality": measured(seasons, F.concat_ws(" ", "name", "weekday"), {"port_calls": F.col("port_calls")}),
        "monthly_balance": measured(for_each_selection(whole), year_month("month"), volumes),
        "daily_trend": measured(trend, F.col("date").cast("string"), {c: F.col(c) for c in ("port_calls", "calls_7d", "trade_volume")}),
    }
