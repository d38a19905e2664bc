"""Port activity and trade: typing raw deliveries, the star schema and reports.

Raw monthly files arrive as text.  `typed_port_rows` trims and types every
value strictly; `clean_port_rows` sets aside rows without a date or port name;
`current_port_days` keeps, per port and day, the row of the latest file (a
later delivery revises a day).  Each port-day carries 21 measures: calls,
imports and exports for five vessel types plus two stored totals, Cargo Total
and All, which are reported next to their parts and never added to them.

Reports that only need sums per vessel type aggregate the wide columns and
unpivot the small result; reports that list vessel-type rows unpivot with a
generator, producing only the types they need.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dashlake.functions.arith import add_blank, ratio, sub_blank, sum_ignoring_nulls
from dashlake.functions.calendar import (
    WEEKDAY_NAMES, date_key, day_label, iso_week, month_name, same_day_last_year, weekday_name,
    year_month,
)
from dashlake.functions.text import (
    clean_text, first_chars_upper, to_date_strict, to_double_strict, to_int_strict,
)
from dashlake.operators.dedup import latest_per_key
from dashlake.operators.quality import differs_within_group, null_counts, rule_violations
from dashlake.operators.ranking import number_rows, top_n, top_n_per_group
from dashlake.operators.reshape import unpivot_members
from dashlake.operators.time_intelligence import (
    date_spine, fill_calendar, period_to_date_sum, rolling_days_sum, value_one_year_earlier,
)

# Vessel types in key order: (name, column suffix, key).
VESSEL_TYPES = [
    ("Container", "_container", 1),
    ("Dry Bulk", "_dry_bulk", 2),
    ("General Cargo", "_general_cargo", 3),
    ("RoRo", "_roro", 4),
    ("Tanker", "_tanker", 5),
    ("Cargo Total", "_cargo", 6),
    ("All", "", 7),
]
REAL_TYPES = [v for v in VESSEL_TYPES if v[2] <= 5]
TYPE_NAMES = [v[0] for v in VESSEL_TYPES]

CALL_COLUMNS = [f"portcalls{s}" for _, s, _ in VESSEL_TYPES]
IMPORT_COLUMNS = [f"import{s}" for _, s, _ in VESSEL_TYPES]
EXPORT_COLUMNS = [f"export{s}" for _, s, _ in VESSEL_TYPES]
MEASURE_COLUMNS = CALL_COLUMNS + IMPORT_COLUMNS + EXPORT_COLUMNS

RAW_COLUMNS = [
    "date", "year", "month", "day", "portid", "portname", "country", "ISO3",
    *MEASURE_COLUMNS, "ObjectId", "source_file",
]

CLEAN_COLUMNS = [
    "activity_date", "year_num", "month_num", "day_num", "port_id", "port_name", "country", "iso3",
    *MEASURE_COLUMNS, "object_id", "source_file", "load_ts",
]

CURRENT_COLUMNS = [
    "port_id", "activity_date", "year_num", "month_num", "day_num", "port_name", "country", "iso3",
    *MEASURE_COLUMNS, "object_id", "source_file",
]

DAY_KEYS = ["port_id", "activity_date"]


# --- typing, quarantine and the current port-day ----------------------------------

# Columns every typed row keeps: the quarantine rule and the latest-delivery merge read them.
TYPED_KEYS = ["activity_date", "port_id", "port_name", "object_id", "source_file"]


def _typers(load_ts: dt.datetime | None) -> dict:
    """How each typed column is computed from the raw text columns."""
    ts = F.current_timestamp() if load_ts is None else F.lit(load_ts).cast("timestamp")
    typers = {
        "activity_date": lambda: to_date_strict(clean_text("date")),
        "year_num": lambda: to_int_strict(clean_text("year")),
        "month_num": lambda: to_int_strict(clean_text("month")),
        "day_num": lambda: to_int_strict(clean_text("day")),
        "port_id": lambda: clean_text("portid"),
        "port_name": lambda: clean_text("portname"),
        "country": lambda: clean_text("country"),
        "iso3": lambda: first_chars_upper(clean_text("ISO3"), 3),
    }
    for c in CALL_COLUMNS:
        typers[c] = lambda c=c: to_int_strict(clean_text(c))
    for c in IMPORT_COLUMNS + EXPORT_COLUMNS:
        typers[c] = lambda c=c: to_double_strict(clean_text(c))
    typers["object_id"] = lambda: clean_text("ObjectId")
    typers["source_file"] = lambda: clean_text("source_file")
    typers["load_ts"] = lambda: ts
    return typers


def typed_port_rows(raw: DataFrame, load_ts: dt.datetime | None = None,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Raw rows trimmed and typed; values that fail a strict pattern become NULL.

    `columns` limits the typed output to those columns plus the keys (default:
    every clean column), so a report builds only the expressions it reads.
    """
    typers = _typers(load_ts)
    wanted = CLEAN_COLUMNS if columns is None else [
        c for c in CLEAN_COLUMNS if c in set(TYPED_KEYS) | set(columns)]
    return raw.select(*[typers[c]().alias(c) for c in wanted])


def quarantine_reason() -> Column:
    return F.concat_ws(
        ",",
        F.when(F.col("activity_date").isNull(), F.lit("date_null")),
        F.when(F.col("port_name").isNull(), F.lit("port_name_null")),
    )


def clean_port_rows(typed: DataFrame) -> DataFrame:
    """Typed rows that have an activity date and a port name; no deduplication."""
    return typed.filter(F.col("activity_date").isNotNull() & F.col("port_name").isNotNull())


def quarantined_port_rows(typed: DataFrame) -> DataFrame:
    """Typed rows set aside, with the reason."""
    return typed.withColumn("reason", quarantine_reason()).filter(F.col("reason") != "")


def delivery_order() -> list[Column]:
    """Later monthly files win; within a file the larger numeric object id wins."""
    return [F.col("source_file"), F.col("object_id").try_cast("decimal(38,0)")]


def current_port_days(clean: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (port_id, activity_date): the latest delivery; NULL port_id is one id."""
    return latest_per_key(clean, DAY_KEYS, delivery_order(), CURRENT_COLUMNS if columns is None else columns)


def port_revision_audit(clean: DataFrame) -> DataFrame:
    """Every measure that a later delivery of a port-day changed, with the values and files before and after.

    Deliveries of a port-day follow each other as in `current_port_days`; a row
    delivered twice under one object id counts once.
    """
    deliveries = clean.dropDuplicates([*DAY_KEYS, "object_id"])
    in_order = Window.partitionBy(*DAY_KEYS).orderBy(*delivery_order())
    row = F.struct("source_file", *MEASURE_COLUMNS)
    revised = deliveries.select(
        *DAY_KEYS, "object_id", row.alias("now"), F.lag(row).over(in_order).alias("before"),
        F.last(row).over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("current"),
    ).where("before is not null")
    value = lambda which, c: F.col(f"{which}.{c}").cast("double")
    long = unpivot_members(revised, [*DAY_KEYS, F.col("object_id").alias("revised_object_id"),
                                     F.col("before.source_file").alias("earlier_file"),
                                     F.col("now.source_file").alias("revised_file")], [
        {"measure": c, "earlier_value": value("before", c), "revised_value": value("now", c),
         "current_value": value("current", c)} for c in MEASURE_COLUMNS])
    return long.where(~F.col("earlier_value").eqNullSafe(F.col("revised_value"))).select(
        *DAY_KEYS, "measure", "revised_object_id", "earlier_value", "revised_value", "current_value",
        "earlier_file", "revised_file")


# --- dimensions ------------------------------------------------------------------------

def port_dimension_members(current: DataFrame) -> DataFrame:
    """One member per port_id with a surrogate key in ascending port_id (NULL last).

    The members are aggregated first, so one row per port is numbered, never
    fact rows.
    """
    members = current.groupBy("port_id").agg(
        F.min("port_name").alias("port_name"),
        F.min("country").alias("country"),
        F.min("iso3").alias("iso3"),
        F.count_distinct(F.upper("port_name")).cast("int").alias("name_spellings"),
    )
    return number_rows(members, [F.col("port_id").asc_nulls_last()], "port_key").select(
        "port_key", "port_id", "port_name", "country", "iso3", "name_spellings")


def port_date_dimension(clean: DataFrame) -> DataFrame:
    """Every day from the first to the last activity date with keys and attributes."""
    d = F.col("date")
    return date_spine(clean, "activity_date").select(
        date_key(d).alias("date_key"), d.alias("date"), F.year(d).alias("year"),
        F.month(d).alias("month"), F.dayofmonth(d).alias("day"), F.quarter(d).alias("quarter"),
        iso_week(d).alias("iso_week"), month_name(d).alias("month_name"),
        weekday_name(d).alias("day_of_week"))


def vessel_type_dimension(spark) -> DataFrame:
    """The seven vessel types with keys 1-7."""
    return spark.createDataFrame([(k, n) for n, _, k in VESSEL_TYPES],
                                 "vessel_type_key int, vessel_type string")


def join_on_port(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on port_id where NULL matches NULL (NULL port_id is one port)."""
    r = right.withColumnRenamed("port_id", "__rp")
    return left.join(r, left["port_id"].eqNullSafe(r["__rp"]), how).drop("__rp")


# --- unpivot and reporting rows ------------------------------------------------------------

def vessel_members(types: Sequence[tuple[str, str, int]] = VESSEL_TYPES, with_key: bool = False) -> list[dict]:
    members = []
    for name, suffix, key in types:
        m = {"vessel_type": name}
        if with_key:
            m["vessel_type_key"] = key
        m.update({
            "port_calls": F.col(f"portcalls{suffix}"),
            "import_est": F.col(f"import{suffix}"),
            "export_est": F.col(f"export{suffix}"),
        })
        members.append(m)
    return members


def select_types(names: Sequence[str] | None) -> list[tuple[str, str, int]]:
    return [v for v in VESSEL_TYPES if names is None or v[0] in names]


def port_unpivot_long(current: DataFrame) -> DataFrame:
    """Seven vessel-type rows per port-day; all-NULL measures still give seven rows."""
    return unpivot_members(current, ["port_id", "activity_date", "port_name", "iso3"], vessel_members())


def port_names(current: DataFrame) -> DataFrame:
    """The smallest spelling of each port's name among its current rows."""
    return current.groupBy("port_id").agg(F.min("port_name").alias("port_name"))


def reporting_rows(current: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """The reporting view: one row per current port-day and vessel type.

    Only the requested vessel types are generated.  Port names come from a
    per-port aggregate joined back on port_id, so no window spans a port's
    rows however many days it has.
    """
    d = F.col("activity_date")
    base = current.drop("port_name")
    long = unpivot_members(base, [
        date_key(d).alias("date_key"), "activity_date", F.year(d).alias("year"),
        F.month(d).alias("month"), month_name(d).alias("month_name"), "port_id", "iso3", "country",
    ], vessel_members(select_types(types), with_key=True))
    named = join_on_port(long, port_names(current))
    return named.select(
        "date_key", "activity_date", "year", "month", "month_name", "port_id", "port_name", "iso3",
        "country", F.col("vessel_type_key").cast("int").alias("vessel_type_key"), "vessel_type",
        "port_calls", "import_est", "export_est")


def port_fact(current: DataFrame, dim_port: DataFrame) -> DataFrame:
    """Fact rows: date, port and vessel-type keys with calls and tonnages.

    A port missing from the dimension leaves a NULL key for the caller's check.
    """
    long = unpivot_members(current.select("port_id", "activity_date", *MEASURE_COLUMNS),
                           ["port_id", "activity_date"], vessel_members(with_key=True))
    keyed = join_on_port(long, dim_port.select("port_id", "port_key"))
    return keyed.select(
        date_key("activity_date").alias("date_key"), "port_key",
        F.col("vessel_type_key").cast("int").alias("vessel_type_key"),
        "port_calls", "import_est", "export_est")


# --- trade measures ------------------------------------------------------------------------------

def trade_columns(calls: str, imp: str, exp: str) -> list[Column]:
    """Calls, import, export, trade, balance, tons per call and trade shares from sums."""
    trade = add_blank(imp, exp)
    return [
        F.col(calls).cast("bigint").alias("port_calls"),
        F.col(imp).alias("import_volume"),
        F.col(exp).alias("export_volume"),
        trade.alias("trade_volume"),
        sub_blank(exp, imp).alias("trade_balance"),
        ratio(trade, F.col(calls)).alias("tons_per_call"),
        ratio(F.col(imp), trade).alias("import_share"),
        ratio(F.col(exp), trade).alias("export_share"),
    ]


def type_sums(current: DataFrame, by: Sequence[Column | str], types=VESSEL_TYPES) -> DataFrame:
    """Sums of calls, imports and exports per vessel type, still one column each."""
    aggs = []
    for _, s, _ in types:
        aggs += [F.sum(f"portcalls{s}").alias(f"portcalls{s}"), F.sum(f"import{s}").alias(f"import{s}"),
                 F.sum(f"export{s}").alias(f"export{s}")]
    return current.groupBy(*by).agg(*aggs)


def vessel_type_matrix(current: DataFrame) -> DataFrame:
    """All trade measures for each of the seven vessel types, totals included."""
    sums = type_sums(current, [])
    long = unpivot_members(sums, [], vessel_members())
    return long.select("vessel_type", *trade_columns("port_calls", "import_est", "export_est"))


def port_trade_summary(current: DataFrame) -> DataFrame:
    """Yearly trade measures per port from the All rows (each port-day once)."""
    return _port_year_sums(current).select("port_id", "year", "port_name", *trade_columns("c", "i", "e"))


def _port_year_sums(current: DataFrame) -> DataFrame:
    """All-type sums per port and year, with the port's name and iso3 over all its rows.

    The port-wide attributes come from a window over the aggregated rows (one
    per port and year), so the port-days are read and merged only once.
    """
    sums = current.groupBy("port_id", F.year("activity_date").alias("year")).agg(
        F.sum("portcalls").alias("c"), F.sum("import").alias("i"), F.sum("export").alias("e"),
        F.min("port_name").alias("_name"), F.min("iso3").alias("_iso3"))
    port = Window.partitionBy("port_id")
    return sums.withColumns({"port_name": F.min("_name").over(port), "iso3": F.min("_iso3").over(port)})


def country_trade_by_year(current: DataFrame) -> DataFrame:
    """Calls, imports, exports and trade per country, year and vessel type (types overlap)."""
    by = ["iso3", F.year("activity_date").alias("year")]
    aggs = [F.count_distinct("port_id").alias("ports")]
    for _, s, _ in VESSEL_TYPES:
        aggs += [F.sum(f"portcalls{s}").alias(f"portcalls{s}"), F.sum(f"import{s}").alias(f"import{s}"),
                 F.sum(f"export{s}").alias(f"export{s}")]
    sums = current.groupBy(*by).agg(*aggs)
    long = unpivot_members(sums, ["iso3", "year", "ports"], vessel_members())
    return long.select(
        "iso3", "year", "vessel_type", "ports", F.col("port_calls").cast("bigint").alias("port_calls"),
        F.col("import_est").alias("import_volume"), F.col("export_est").alias("export_volume"),
        add_blank("import_est", "export_est").alias("trade_volume"))


def container_share_by_month(current: DataFrame) -> DataFrame:
    """Container calls over calls of the five real types, per port and month."""
    real = sum_ignoring_nulls([f"portcalls{s}" for _, s, _ in REAL_TYPES])
    agg = current.groupBy("port_id", year_month("activity_date").alias("year_month")).agg(
        F.sum("portcalls_container").cast("bigint").alias("container_calls"),
        F.sum(real).cast("bigint").alias("real_calls"))
    return agg.withColumn("container_share", ratio("container_calls", "real_calls"))


def vessel_mix(current: DataFrame) -> DataFrame:
    """Calls per real vessel type per port and each type's share of the port."""
    sums = current.groupBy("port_id").agg(
        *[F.sum(f"portcalls{s}").alias(f"portcalls{s}") for _, s, _ in REAL_TYPES])
    long = unpivot_members(sums, ["port_id"], [
        {"vessel_type": n, "port_calls": F.col(f"portcalls{s}").cast("bigint")} for n, s, _ in REAL_TYPES])
    total = F.sum("port_calls").over(Window.partitionBy("port_id"))
    return long.withColumn("share_of_port", ratio(F.col("port_calls"), total))


def port_seasonality_matrix(current: DataFrame) -> DataFrame:
    """Calls of type All by month name (rows) and weekday (columns), years pooled."""
    wd = weekday_name("activity_date")
    cells = [F.sum(F.when(wd == name, F.col("portcalls"))).cast("bigint").alias(name.lower())
             for name in WEEKDAY_NAMES]
    return current.groupBy(month_name("activity_date").alias("month_name")).agg(*cells)


def monthly_trade_balance(current: DataFrame) -> DataFrame:
    """Import, export, trade and balance per port and calendar month, in date order."""
    d = F.col("activity_date")
    agg = current.groupBy("port_id", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.sum("import").alias("import_volume"), F.sum("export").alias("export_volume"))
    return agg.select(
        "port_id", "year", "month", F.format_string("%04d-%02d", "year", "month").alias("year_month"),
        "import_volume", "export_volume", add_blank("import_volume", "export_volume").alias("trade_volume"),
        sub_blank("export_volume", "import_volume").alias("trade_balance"),
    ).orderBy(F.col("port_id").asc_nulls_last(), "year", "month")


def port_reconcile_totals(current: DataFrame) -> DataFrame:
    """Per port-day: the five type sums next to the stored Cargo Total and All."""
    five = {m: [f"{m}{s}" for _, s, _ in REAL_TYPES] for m in ("portcalls", "import", "export")}
    return current.select(
        "port_id", "activity_date",
        sum_ignoring_nulls(five["portcalls"]).cast("bigint").alias("calls_five"),
        F.col("portcalls_cargo").alias("calls_cargo"), F.col("portcalls").alias("calls_all"),
        sum_ignoring_nulls(five["import"]).alias("import_five"),
        F.col("import_cargo").alias("import_cargo"), F.col("import").alias("import_all"),
        sum_ignoring_nulls(five["export"]).alias("export_five"),
        F.col("export_cargo").alias("export_cargo"), F.col("export").alias("export_all"),
    )


def top_ports_by_trade(current: DataFrame, n: int = 10) -> DataFrame:
    """The n ports with the most trade per (iso3 of the port, year)."""
    summary = _port_year_sums(current).select(
        "port_id", "year", "iso3", *trade_columns("c", "i", "e")).filter(F.col("trade_volume").isNotNull())
    ranked = top_n_per_group(summary, ["iso3", "year"],
                             [F.col("trade_volume").desc(), F.col("port_id").asc_nulls_last()], n)
    return ranked.select("iso3", "year", "rank", "port_id", "trade_volume", "port_calls")


# --- quality checks ----------------------------------------------------------------------------------

NULL_CHECK_COLUMNS = ["activity_date", "port_id", "port_name", "iso3", "portcalls", "import", "export"]


def port_null_counts(typed: DataFrame) -> DataFrame:
    """NULLs per critical column of the typed rows, before quarantine."""
    return null_counts(typed, NULL_CHECK_COLUMNS)


def port_constraint_violations(typed: DataFrame) -> DataFrame:
    """Rows breaking a required field or a length limit of the staging table."""
    rules = [
        ("date_null", F.col("activity_date").isNull()),
        ("port_name_null", F.col("port_name").isNull()),
        ("port_id_too_long", F.char_length("port_id") > 50),
        ("port_name_too_long", F.char_length("port_name") > 50),
        ("country_too_long", F.char_length("country") > 100),
        ("object_id_too_long", F.char_length("object_id") > 100),
    ]
    return rule_violations(typed, rules, ["object_id", "source_file"])


def port_date_range_profile(clean: DataFrame) -> DataFrame:
    """First and last activity date, row count and distinct port ids of the clean rows."""
    return clean.agg(
        F.min("activity_date").alias("first_date"), F.max("activity_date").alias("last_date"),
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("port_id").alias("port_count"))


def port_duplicate_keys(clean: DataFrame) -> DataFrame:
    """Port-days delivered more than once, and whether the deliveries differ."""
    agg = clean.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("source_file").alias("file_count"),
        differs_within_group(MEASURE_COLUMNS).alias("differing"))
    return agg.filter(F.col("row_count") > 1)


def port_name_collisions(clean: DataFrame) -> DataFrame:
    """Name keys (upper-cased name, iso3) shared by two or more port ids."""
    agg = clean.groupBy(F.upper(F.trim("port_name")).alias("name_key"), "iso3").agg(
        F.count_distinct("port_id").alias("id_count"),
        F.min("port_id").alias("first_id"), F.max("port_id").alias("last_id"))
    return agg.filter(F.col("id_count") >= 2)


def port_freshness(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Latest activity date with fact rows, fact row count and port-day count."""
    joined = fact.join(dim_date.select("date_key", "date"), "date_key")
    return joined.agg(
        F.max("date").alias("data_through"), F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("port_key", "date_key").alias("port_days"))


# --- scopes and preview ----------------------------------------------------------------------------

SCOPE_COLUMNS = ["object_id", "source_file", "port_id", "port_name", "country", "iso3", "activity_date",
                 "portcalls", "import", "export"]


def port_country_scope(clean: DataFrame, iso3: str = "GBR",
                       aliases: Sequence[str] = ("United Kingdom", "UK", "U.K.", "Great Britain")) -> DataFrame:
    """Rows of one country: ISO code equal, or the country name equal to an alias (any case)."""
    keep = (F.col("iso3") == iso3) | F.upper(F.trim("country")).isin([a.upper() for a in aliases])
    return clean.filter(F.coalesce(keep, F.lit(False))).select(*SCOPE_COLUMNS)


def port_name_scope(clean: DataFrame, iso3: str = "GBR", name_part: str = "haven",
                    ids: Sequence[str] = ("port1", "port2")) -> DataFrame:
    """Rows with the ISO code AND (name containing the fragment OR a listed id), any case."""
    keep = (F.upper("iso3") == iso3.upper()) & (
        F.upper("port_name").contains(name_part.upper()) | F.upper("port_id").isin([i.upper() for i in ids]))
    return clean.filter(F.coalesce(keep, F.lit(False))).select(
        *[c for c in SCOPE_COLUMNS if c != "country"])


def port_activity_gaps(clean: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Runs of consecutive calendar days on which a port has no clean row.

    Each active day looks at the port's next active day (`lead` in a window
    partitioned by port over one row per active day), so a gap is found
    without a calendar; the first and last active days also close the runs
    from the calendar start and to the calendar end.
    """
    days = clean.select("port_id", "activity_date").distinct()
    w = Window.partitionBy("port_id").orderBy("activity_date")
    d = F.col("activity_date")
    marked = days.withColumns({"_prev": F.lag(d).over(w), "_next": F.lead(d).over(w)})
    runs = [
        (F.col("_prev").isNull() & (d > F.lit(lo)), F.lit(lo), F.date_sub(d, 1)),
        (F.col("_next").isNotNull() & (F.datediff("_next", d) > 1), F.date_add(d, 1), F.date_sub("_next", 1)),
        (F.col("_next").isNull() & (d < F.lit(hi)), F.date_add(d, 1), F.lit(hi)),
    ]
    gaps = F.array(*[F.when(cond, F.struct(start.alias("gap_start"), end.alias("gap_end")))
                     for cond, start, end in runs])
    out = marked.select("port_id", F.explode(gaps).alias("g")).filter(F.col("g").isNotNull())
    return out.select("port_id", "g.gap_start", "g.gap_end",
                      (F.datediff("g.gap_end", "g.gap_start") + 1).cast("int").alias("gap_days"))


def port_rows_preview(clean: DataFrame, port_id: str | None = None, n: int = 10) -> DataFrame:
    """The n most recent clean rows, of one port or of all."""
    rows = clean if port_id is None else clean.filter(F.col("port_id") == port_id)
    order = [F.col("activity_date").desc(), F.col("port_id").asc_nulls_last(),
             F.col("source_file").desc_nulls_last(), F.col("object_id").asc_nulls_last()]
    return top_n(rows, order, n).select(
        "rank", "port_id", "activity_date", "port_name", "portcalls", "import", "export",
        "object_id", "source_file")


# --- time intelligence --------------------------------------------------------------------------------

def daily_all(current: DataFrame) -> DataFrame:
    """Calls and trade of type All per port-day (one current row per port-day)."""
    return current.select(
        "port_id", F.col("activity_date").alias("date"),
        F.col("portcalls").cast("bigint").alias("port_calls"),
        add_blank("import", "export").alias("trade_volume"))


def port_daily_trend(current: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Per port and calendar day: calls, rolling seven-day calls and trade."""
    days = fill_calendar(daily_all(current), ["port_id"], "date", lo, hi)
    return days.select(
        "port_id", "date", "port_calls",
        rolling_days_sum("port_calls", ["port_id"], "date", 7).cast("bigint").alias("calls_7d"),
        "trade_volume")


def calls_rolling_7d_by_type(current: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Seven-day calls for every port, vessel type and calendar day."""
    long = unpivot_members(current.select("port_id", "activity_date", *CALL_COLUMNS),
                           ["port_id", F.col("activity_date").alias("date")],
                           [{"vessel_type": n, "port_calls": F.col(f"portcalls{s}")} for n, s, _ in VESSEL_TYPES])
    days = fill_calendar(long, ["port_id", "vessel_type"], "date", lo, hi)
    return days.select(
        "port_id", "vessel_type", "date",
        rolling_days_sum("port_calls", ["port_id", "vessel_type"], "date", 7).cast("bigint").alias("calls_7d"))


def port_calls_to_date(current: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Month-to-date and year-to-date calls per port for every calendar day."""
    days = fill_calendar(daily_all(current), ["port_id"], "date", lo, hi)
    return days.select(
        "port_id", "date",
        period_to_date_sum("port_calls", ["port_id"], "date", "month").cast("bigint").alias("calls_mtd"),
        period_to_date_sum("port_calls", ["port_id"], "date", "year").cast("bigint").alias("calls_ytd"))


def trade_to_date(current: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    days = fill_calendar(daily_all(current), ["port_id"], "date", lo, hi)
    return days.select(
        "port_id", "date", "trade_volume",
        period_to_date_sum("trade_volume", ["port_id"], "date", "month").alias("trade_mtd"),
        period_to_date_sum("trade_volume", ["port_id"], "date", "year").alias("trade_ytd"))


def port_trade_to_date(current: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Month-to-date and year-to-date trade per port for every calendar day."""
    return trade_to_date(current, lo, hi).select("port_id", "date", "trade_mtd", "trade_ytd")


def _growth(cur: str, prior: str) -> Column:
    return ratio(F.coalesce(F.col(cur), F.lit(0.0)) - F.col(prior), F.col(prior))


def trade_yoy_daily(current: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Day-level trade growth against the same day a year earlier (29 Feb vs 28 Feb)."""
    daily = daily_all(current).select("port_id", "date", F.col("trade_volume").alias("trade"))
    days = fill_calendar(daily, ["port_id"], "date", lo, hi)
    with_prior = days.withColumn("prior_trade", value_one_year_earlier("trade", ["port_id"], "date"))
    return with_prior.select("port_id", "date", "trade", "prior_trade",
                             _growth("trade", "prior_trade").alias("yoy_growth"))


def trade_ytd_yoy(current: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Year-to-date trade against the year-to-date of the same day last year."""
    ytd = trade_to_date(current, lo, hi).select("port_id", "date", "trade_ytd")
    with_prior = ytd.withColumn("prior_ytd", value_one_year_earlier("trade_ytd", ["port_id"], "date"))
    return with_prior.select("port_id", "date", "trade_ytd", "prior_ytd",
                             _growth("trade_ytd", "prior_ytd").alias("ytd_growth"))


def trade_yoy_monthly(current: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Month-level trade growth; a month cut short by the calendar end compares like days."""
    partial_end = hi != _month_end(hi)
    daily = daily_all(current)
    months = daily.groupBy("port_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("trade_volume").alias("trade"),
        F.sum(F.when(F.dayofmonth("date") <= hi.day, F.col("trade_volume"))).alias("trade_to_day"))
    # One row per port and month, so the same month a year earlier is 12 rows back.
    rows = fill_calendar(months, ["port_id"], "month", lo.replace(day=1), hi.replace(day=1), unit="month")
    back = Window.partitionBy("port_id").orderBy("month")
    prior_full = F.lag("trade", 12).over(back)
    prior_cut = F.lag("trade_to_day", 12).over(back)
    is_last = F.col("month") == F.lit(hi.replace(day=1))
    prior_trade = F.when(is_last & F.lit(partial_end), prior_cut).otherwise(prior_full)
    return rows.select(
        "port_id", year_month("month").alias("year_month"), "trade", prior_trade.alias("prior_trade"),
    ).withColumn("yoy_growth", _growth("trade", "prior_trade"))


def _month_end(d: dt.date) -> dt.date:
    return (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)


# --- slicer reports -------------------------------------------------------------------------------------

def selection_bounds(lo: dt.date, hi: dt.date, year: int | None, quarter: int | None) -> tuple[dt.date, dt.date]:
    """First and last calendar day inside the year and quarter slicers."""
    first, last = lo, hi
    if year is not None:
        q_first = dt.date(year, 1 if quarter is None else 3 * quarter - 2, 1)
        q_last = dt.date(year, 12, 31) if quarter is None else _month_end(dt.date(year, 3 * quarter, 1))
        first, last = max(lo, q_first), min(hi, q_last)
    elif quarter is not None and (hi.month + 2) // 3 != quarter:
        # That quarter of every year: the last one ends this year or, if it is still to come, last year.
        last = _month_end(dt.date(hi.year - (3 * quarter > hi.month), 3 * quarter, 1))
    return first, last


def port_kpis(current: DataFrame, lo: dt.date, hi: dt.date, year: int | None = None,
              quarter: int | None = None, vessel_type: str = "All") -> DataFrame:
    """KPI cards per port under year, quarter and vessel-type slicers.

    Year-to-date growth reads dates outside the selection (the same day a
    year earlier), so every measure is a conditional sum of one aggregation
    over all dates: the selection's sums and both year-to-date sums.
    """
    first, last = selection_bounds(lo, hi, year, quarter)
    suffix = dict((n, s) for n, s, _ in VESSEL_TYPES)[vessel_type]
    d = F.col("activity_date")
    in_sel = d.between(F.lit(first), F.lit(last)) & (F.lit(quarter is None) | (F.quarter(d) == (quarter or 0)))
    prior_day = same_day_last_year(F.lit(last))
    trade = add_blank("import", "export")
    ytd_now = F.sum(F.when(d.between(F.trunc(F.lit(last), "year"), F.lit(last)), trade))
    ytd_prior = F.sum(F.when(d.between(F.trunc(prior_day, "year"), prior_day) & (prior_day >= F.lit(lo)), trade))
    picked = {m: F.when(in_sel, F.col(f"{m}{suffix}")) for m in ("portcalls", "import", "export")}
    agg = current.groupBy("port_id").agg(
        F.sum(picked["portcalls"]).alias("c"), F.sum(picked["import"]).alias("i"),
        F.sum(picked["export"]).alias("e"), F.max(F.when(in_sel, d)).alias("data_through"),
        ytd_now.alias("_ytd"), ytd_prior.alias("_prior"))
    trade_sel = add_blank("i", "e")
    return agg.filter(F.col("data_through").isNotNull()).select(
        "port_id", F.col("c").cast("bigint").alias("port_calls"), trade_sel.alias("trade_volume"),
        ratio(trade_sel, F.col("c")).alias("tons_per_call"), sub_blank("e", "i").alias("trade_balance"),
        _growth("_ytd", "_prior").alias("trade_ytd_growth"), "data_through")


def port_data_through(current: DataFrame, lo: dt.date, hi: dt.date, year: int | None = None) -> DataFrame:
    """Latest activity date per port in the selection and the period label."""
    first, last = selection_bounds(lo, hi, year, None)
    label = F.concat(F.lit("Reporting period  ("), day_label(F.lit(first)), F.lit(" → "),
                     day_label(F.lit(last)), F.lit(")"))
    sel = current.filter(F.col("activity_date").between(F.lit(first), F.lit(last)))
    return sel.groupBy("port_id").agg(F.max("activity_date").alias("data_through")).withColumn(
        "period_label", label)


# --- drivers of change -------------------------------------------------------------------------------------

def trade_change_drivers(current: DataFrame) -> DataFrame:
    """Each port's yearly change in trade, split into the effects of calls, vessel mix and tons per call.

    One row per port and year holds the sums of the five vessel types, so the
    year before is the row before and no type is joined with itself.
    """
    sums = type_sums(current, ["port_id", F.year("activity_date").alias("year")], REAL_TYPES)
    zero = lambda c: F.coalesce(c, F.lit(0))
    years = sums.select("port_id", "year", F.array(*[F.struct(
        zero(f"portcalls{s}").cast("double").alias("calls"), (zero(f"import{s}") + zero(f"export{s}")).cast("double").alias("tons")) for _, s, _ in REAL_TYPES]).alias("types"))
    whole = lambda types, field: F.aggregate(F.transform(types, lambda t: t[field]), F.lit(0.0), lambda a, b: a + b)
    totals = years.withColumns({"calls": whole(F.col("types"), "calls"), "tons": whole(F.col("types"), "tons")})
    before = F.lag(F.struct("year", "types", "calls", "tons")).over(Window.partitionBy("port_id").orderBy("year"))
    both = totals.withColumn("before", before).where(F.col("before.year") == F.col("year") - 1)
    growth = ratio("calls", "before.calls")
    mix = F.aggregate(F.zip_with("before.types", "types", lambda old, new: (new["calls"] - old["calls"] * growth) * F.coalesce(
        ratio(old["tons"], old["calls"]), ratio(new["tons"], new["calls"]), F.lit(0.0))), F.lit(0.0), lambda a, b: a + b)
    change = F.col("tons") - F.col("before.tons")
    split = both.select("port_id", "year", F.col("tons").alias("trade"), change.alias("trade_change"),
                        ((F.col("calls") - F.col("before.calls")) * ratio("before.tons", "before.calls")).alias("calls_effect"), mix.alias("mix_effect"))
    return split.withColumn("efficiency_effect", F.col("trade_change") - F.col("calls_effect") - F.col("mix_effect"))
