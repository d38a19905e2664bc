"""Reports over a few hand-made rows, with every expected value worked out by hand: ties, NULLs and two groups each."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from dashlake.plans import energy, energy_carbon, energy_series, ports, sales

from .test_golden_energy import SCHEMA, _reading
from .test_golden_ports import _raw, _schema


def rows(df, *columns):
    """The rows as tuples, in an order that puts NULLs last."""
    found = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    return sorted(found, key=lambda r: [(v is None, str(v)) for v in r])


# --- sales ------------------------------------------------------------------------

@pytest.fixture(scope="module")
def lines(spark):
    day = dt.date
    return spark.createDataFrame([
        (1, "Ann", 2, Decimal(10), "X", day(2022, 3, 5)), (1, "Bob", 2, Decimal(10), None, day(2022, 3, 5)),
        (2, "Ann", 1, Decimal(5), "X", day(2023, 3, 1)), (3, "Cy", 3, Decimal(4), None, day(2022, 1, 1))],
        "order_id long, item_name string, quantity int, total_price decimal(18,2), category string, order_date date")


@pytest.mark.parametrize("measure, best, expected", [
    ("revenue", True, [(1, "Ann", 15), (2, "Bob", 10)]), ("units", True, [(1, "Ann", 3), (2, "Cy", 3)]), ("orders", True, [(1, "Ann", 2), (2, "Bob", 1)]),
    ("revenue", False, [(1, "Cy", 4), (2, "Bob", 10)]), ("units", False, [(1, "Bob", 2), (2, "Ann", 3)]), ("orders", False, [(1, "Bob", 1), (2, "Cy", 1)])])
def test_best_and_worst_sellers(lines, measure, best, expected):
    assert rows(sales.ranked_items(lines, measure, 2, best)) == expected


def test_months_and_categories(lines):
    assert [tuple(r) for r in sales.orders_by_month(lines).collect()] == [("March", 2), ("January", 1)]
    assert rows(sales.units_by_category(lines)) == [("X", 3), (None, 5)]


def test_menu_review(lines):
    alone = lines.unionByName(lines.where("order_id = 3").withColumn("quantity", F.lit(1)))
    assert rows(sales.menu_review(alone)) == [
        ("Ann", 15, Decimal("45.45"), 2, 1, 5), ("Bob", 10, Decimal("75.76"), 1, 0, 0), ("Cy", 8, Decimal("100.00"), 1, 1, 8)]
    tied = lines.withColumn("total_price", F.lit(1).cast("decimal(18,2)")).where("quantity > 1")
    assert {r.cumulative_pct for r in sales.menu_review(tied).collect()} == {100}


def test_demand_forecast(spark):
    """Made-up sales: one item repeats its week for nine weeks, one is three days old, one starts too late."""
    start = dt.date(2022, 1, 3)
    day = lambda k: start + dt.timedelta(days=k)
    steady = [("steady", day(k), k % 7) for k in range(70) if k % 7]
    lines = spark.createDataFrame([*steady, ("new", day(60), 3), ("new", day(62), 6), ("late", day(63), 5)], "item_name string, order_date date, quantity int")
    found = {(r.item_name, (r.date - start).days): (r.expected_units, r.sold_units) for r in sales.item_demand_forecast(lines, day(63), day(69)).collect()}
    assert len(found) == 56
    assert all(found["steady", k] == (k % 7, k % 7 if k < 70 else None) for k in range(63, 91))
    # Its third day was without sales, and weekdays it hasn't seen get its mean day.
    assert [found["new", k][0] for k in range(63, 70)] == [3, 3, 3, 3, 3, 0, 6]
    # Sales from the first forecast day on change nothing.
    more = lines.unionByName(lines.where("item_name = 'late'").withColumn("item_name", F.lit("steady")))
    again = {(r.item_name, (r.date - start).days): r.expected_units for r in sales.item_demand_forecast(more, day(63), day(69)).collect()}
    assert again == {k: v[0] for k, v in found.items()}


# --- energy -----------------------------------------------------------------------

@pytest.fixture(scope="module")
def readings(spark):
    published = "2020-02-02 00:00"
    return spark.createDataFrame([
        _reading(1, "2020-01-31 23:30", published, 100.0, 40.0, 200.0, generation=120.0, fossil=60.0, gas=60.0, wind=40.0, storage=-10.0),
        _reading(1, "2020-02-01 00:00", published, 200.0, 200.0, None, generation=100.0, fossil=0.0, gas=0.0, wind=100.0),
        _reading(1, "2020-02-01 00:30", published, None, 50.0, 100.0),
        _reading(2, "2020-02-01 00:00", published, 0.0, 0.0, 500.0, generation=10.0, fossil=10.0, gas=10.0)], SCHEMA)


@pytest.fixture(scope="module")
def intervals(readings):
    return energy.current_intervals(readings).cache()


def test_energy_sums_and_cards(intervals):
    assert rows(energy.energy_totals_by_zone(intervals), "zone_id", "generation_mwh", "fossil_mwh") == [(1, 110, 30), (2, 5, 5)]
    assert rows(energy.energy_kpis(intervals, ["zone_id"])) == [(1, 0.8, 150, 145, 6, 0.04), (2, None, 0, 0, 0, None)]
    assert rows(energy.emissions_by_method(intervals)) == [(1, "Location-based", 10), (1, "Market-based", 6), (2, "Location-based", 0), (2, "Market-based", 0)]
    assert rows(energy.monthly_energy_summary(intervals)) == [(1, "2020-01", 50, 0.4, 200, 6), (1, "2020-02", 100, 1, 100, 0), (2, "2020-02", 0, None, 500, 0)]


def test_fuels(intervals):
    known = lambda df: [r for r in rows(df) if r[-1] is not None]
    assert known(energy.energy_by_fuel(intervals)) == [(1, "gas", 60, 30), (1, "storage", -10, -5), (1, "wind", 140, 70), (2, "gas", 10, 5)]
    assert known(energy.monthly_fuel_mix(intervals)) == [
        (1, "2020-01", "gas", 30), (1, "2020-01", "storage", -5), (1, "2020-01", "wind", 20), (1, "2020-02", "gas", 0), (1, "2020-02", "wind", 50), (2, "2020-02", "gas", 5)]
    ranks = {(z, m, f): rank for z, m, f, _, rank in rows(energy.fuel_rank_by_month(intervals))}
    assert len(ranks) == 30
    assert [ranks[1, "2020-01", f] for f in ("gas", "wind", "storage", "coal", "solar")] == [1, 2, 3, 4, 4]
    assert [ranks[1, "2020-02", f] for f in ("wind", "gas", "storage")] == [1, 2, 3] and ranks[2, "2020-02", "coal"] == 2
    assert rows(energy.carbon_group_share(intervals).where("zone_id = 1"), "carbon_group", "mwh", "share") == [
        ("Fossil", 30, pytest.approx(30 / 95)), ("LowCarbon", None, None), ("Other", -5, pytest.approx(-5 / 95)), ("ZeroCarbon", 70, pytest.approx(70 / 95))]


def test_energy_label(intervals):
    label = {(r.zone_id, r.fuel): r for r in energy.energy_label(intervals).collect()}
    wind, coal = label[1, "wind"], label[1, "coal"]
    assert (wind.year, wind.match_ratio, wind.load_mwh, wind.renewable_mwh, wind.market_t, wind.avoided_t, wind.fuel_mwh) == (2020, 0.8, 150, 145, 6, 4, 70)
    assert wind.fuel_share == pytest.approx(70 / 95) and (coal.fuel_mwh, coal.fuel_share, coal.avoided_t) == (None, None, 4)
    assert (label[2, "gas"].match_ratio, label[2, "gas"].fuel_share) == (None, 1)


def test_times_of_day(readings, intervals):
    assert rows(energy.intraday_match_profile(intervals)) == [(1, "00:00", 1), (1, "00:30", None), (1, "23:30", 0.4), (2, "00:00", None)]
    day = dt.date(2020, 2, 1)
    assert rows(energy.match_heatmap(readings, "2020-02")) == [(1, day, "00:00", 1), (1, day, "00:30", None), (2, day, "00:00", None)]
    assert rows(energy.in_date_range(readings, day, day), "zone_id", "net_demand") == [(1, 200), (1, None), (2, 0)]
    assert rows(energy.interval_fact(intervals), "zone_id", "date", "time_text", "slot")[:2] == [(1, dt.date(2020, 1, 31), "23:30", 48), (1, day, "00:00", 1)]
    slots = energy.time_slots(readings.sparkSession).orderBy("slot").collect()
    assert len(slots) == 48 and [tuple(slots[i]) for i in (0, 1, 47)] == [(1, "00:00"), (2, "00:30"), (48, "23:30")]


def test_worst_days_and_generation_check(intervals):
    assert rows(energy.worst_days_by_residual(intervals, 1)) == [(1, 1, dt.date(2020, 1, 31), 30), (2, 1, dt.date(2020, 2, 1), 0)]
    assert rows(energy.worst_days_by_market_emissions(intervals, 1)) == [(1, 1, dt.date(2020, 1, 31), 6), (2, 1, dt.date(2020, 2, 1), 0)]
    assert rows(energy.generation_reconciliation(intervals), "zone_id", "generation", "fuel_sum", "difference") == [(1, 120, 90, 30), (1, None, None, None)]


def test_claims_over_longer_periods(spark):
    published = "2021-01-02 00:00"
    # Made-up readings: surplus follows shortfall in the same hour, the same day, the next month and the next year.
    current = energy.current_intervals(spark.createDataFrame([
        _reading(1, "2020-01-01 00:00", published, 100.0, 0.0, None), _reading(1, "2020-01-01 00:30", published, 0.0, 20.0, None),
        _reading(1, "2020-01-01 05:00", published, 0.0, 20.0, None), _reading(1, "2020-01-09 05:00", published, None, 20.0, None),
        _reading(1, "2020-02-01 00:00", published, 0.0, 20.0, None), _reading(1, "2021-01-01 00:00", published, 0.0, 20.0, None)], SCHEMA))
    found = {(r.year, r.claim_period): (r.load_mwh, r.matched_mwh, r.match_ratio, r.overstated_pp) for r in energy_carbon.match_by_claim_period(current).collect()}
    assert found == {(2020, p): (50, m, pytest.approx(m / 50), pytest.approx(2 * m)) for p, m in
                     (("half_hour", 0), ("hour", 10), ("day", 20), ("month", 30), ("year", 40))} | {(2021, p): (0, 0, None, None) for p in ("half_hour", "hour", "day", "month", "year")}


def test_fuel_factors_are_found_again(spark):
    """Made-up intensities that follow from known factors, and a zone where one reading lacks a fuel."""
    rng = np.random.default_rng(1)
    factors = np.array([390, 900, 0, 0, 0, 0, 120, 210, 300, 0.0])
    readings = []
    for k in range(60):
        mw = rng.integers(1, 1000, 10).astype(float)
        at = (dt.datetime(2020, 1, 1) + dt.timedelta(minutes=30 * k)).isoformat(" ")
        readings.append(_reading(1, at, "2020-02-01 00:00", 1.0, 1.0, float(mw @ factors / mw.sum()), **dict(zip(energy.FUEL_NAMES, mw.tolist()))))
    readings.append(_reading(2, "2020-01-01 00:00", "2020-02-01 00:00", 1.0, 1.0, 5.0, gas=1.0))
    found = {(r.zone_id, r.fuel): r for r in energy_carbon.fuel_carbon_factors(energy.current_intervals(spark.createDataFrame(readings, SCHEMA))).collect()}
    assert [found[1, f].factor for f in energy.FUEL_NAMES] == pytest.approx(factors, abs=1e-4) and len(found) == 10
    assert found[1, "gas"].tco2 == pytest.approx(found[1, "gas"].mwh * 0.39, rel=1e-5)


@pytest.mark.parametrize("seed", range(20))
def test_factors_have_the_least_error_of_all_choices_of_fuels(seed):
    rng = np.random.default_rng(seed)
    inputs, target = rng.normal(size=(30, 6)) + rng.normal(size=(30, 1)), rng.normal(size=30)
    inputs[:, 5] = inputs[:, 0] if seed % 2 else 0
    found = energy_carbon.nonnegative_factors(inputs.T @ inputs, inputs.T @ target)
    least = (target ** 2).sum()
    for chosen in (np.array(c, bool) for c in itertools.product([0, 1], repeat=6) if any(c)):
        x = np.linalg.lstsq(inputs[:, chosen], target, rcond=None)[0]
        if (x >= 0).all():
            least = min(least, ((inputs[:, chosen] @ x - target) ** 2).sum())
    assert (found >= 0).all() and ((inputs @ found - target) ** 2).sum() == pytest.approx(least)


def test_shortfall_periods(spark):
    published = "2020-03-01 00:00"
    # Made-up readings: a period across a month's end with a missing half hour in it, one cut by an even match, and a tie of sources.
    current = energy.current_intervals(spark.createDataFrame([
        _reading(1, "2020-01-31 23:00", published, 30.0, 10.0, None, gas=5.0, coal=9.0), _reading(1, "2020-02-01 00:00", published, 50.0, 10.0, None, gas=5.0),
        _reading(1, "2020-02-01 00:30", published, 10.0, 10.0, None, gas=99.0), _reading(1, "2020-02-01 01:00", published, 10.0, None, None, gas=2.0, coal=2.0),
        _reading(1, "2020-02-01 01:30", published, 10.0, 90.0, None), _reading(2, "2020-02-01 00:00", published, 7.0, None, None)], SCHEMA))
    at = dt.datetime
    assert rows(energy_series.shortfall_periods(current)) == [
        (1, at(2020, 1, 31, 23), at(2020, 2, 1, 0, 30), 3, 45, 40, "gas"), (2, at(2020, 2, 1), at(2020, 2, 1, 0, 30), 1, 3.5, 7, None)]


# --- ports ------------------------------------------------------------------------

FRIDAY, MONDAY = dt.date(2020, 1, 31), dt.date(2020, 2, 3)


@pytest.fixture(scope="module")
def clean(spark):
    # Made-up deliveries: one day revised by a later file, one row without a port id delivered twice.
    idle = (MONDAY.isoformat(), None, "Gamma", "BBB", (0,) * 6, "4", "b.csv")
    raw = [_raw(FRIDAY.isoformat(), "a", "Beta", "AAA", (3, 1, 30, 10, 6, 2), "1", "a.csv"), _raw(MONDAY.isoformat(), "a", "Old", "AAA", (9,) * 6, "2", "a.csv"),
           _raw(MONDAY.isoformat(), "a", "Alpha", "AAA", (0, 2, 0, 20, 0, 40), "3", "b.csv"), _raw(*idle), _raw(*idle)]
    return ports.clean_port_rows(ports.typed_port_rows(spark.createDataFrame(raw, _schema()), dt.datetime(2020, 3, 1))).cache()


@pytest.fixture(scope="module")
def current(clean):
    return ports.current_port_days(clean).cache()


def test_loaded_rows(clean):
    assert {r.load_ts for r in clean.collect()} == {dt.datetime(2020, 3, 1)}
    assert rows(ports.port_date_range_profile(clean)) == [(FRIDAY, MONDAY, 5, 1)]
    assert rows(ports.port_duplicate_keys(clean)) == [("a", MONDAY, 2, 2, True), (None, MONDAY, 2, 1, False)]
    preview = ports.port_rows_preview(clean, n=3).orderBy("rank").collect()
    assert [(r.port_id, r.port_name) for r in preview] == [("a", "Alpha"), ("a", "Old"), (None, "Gamma")]


def test_dimensions_and_reporting_rows(spark, clean, current):
    days = rows(ports.port_date_dimension(clean))
    assert len(days) == 4 and days[-1] == (20200203, MONDAY, 2020, 2, 3, 1, 6, "February", "Monday")
    assert rows(ports.vessel_type_dimension(spark)) == [
        (1, "Container"), (2, "Dry Bulk"), (3, "General Cargo"), (4, "RoRo"), (5, "Tanker"), (6, "Cargo Total"), (7, "All")]
    tankers = ports.reporting_rows(current).where("vessel_type = 'Tanker'")
    assert rows(tankers) == [
        (20200131, FRIDAY, 2020, 1, "January", "a", "Alpha", "AAA", "Atlantis", 5, "Tanker", 1, 10, 2),
        (20200203, MONDAY, 2020, 2, "February", "a", "Alpha", "AAA", "Atlantis", 5, "Tanker", 2, 20, 40),
        (20200203, MONDAY, 2020, 2, "February", None, "Gamma", "BBB", "Atlantis", 5, "Tanker", 0, 0, 0)]


def test_trade_shares_and_vessel_mix(current):
    matrix = {r.vessel_type: (r.import_share, r.export_share) for r in ports.vessel_type_matrix(current).collect()}
    assert matrix["All"] == pytest.approx((60 / 108, 48 / 108)) and matrix["Tanker"] == pytest.approx((30 / 72, 42 / 72)) and matrix["RoRo"] == (None, None)
    assert rows(ports.container_share_by_month(current)) == [("a", "2020-01", 3, 4, 0.75), ("a", "2020-02", 0, 2, 0), (None, "2020-02", 0, 0, None)]
    mix = {(r.port_id, r.vessel_type): r.share_of_port for r in ports.vessel_mix(current).collect()}
    # The stored totals are no types of their own.
    assert len(mix) == 10 and (mix["a", "Container"], mix["a", "Tanker"], mix["a", "RoRo"], mix[None, "Tanker"]) == (0.5, 0.5, 0, None)


def test_months_and_seasons(current):
    matrix = {r.month_name: r for r in ports.port_seasonality_matrix(current).collect()}
    assert (matrix["January"].friday, matrix["January"].monday, matrix["February"].monday, len(matrix)) == (4, None, 2, 2)
    assert [tuple(r) for r in ports.monthly_trade_balance(current).collect()] == [
        ("a", 2020, 1, "2020-01", 40, 8, 48, -32), ("a", 2020, 2, "2020-02", 20, 40, 60, 20), (None, 2020, 2, "2020-02", 0, 0, 0, 0)]
    to_date = {str(r.date): (r.trade_mtd, r.trade_ytd) for r in ports.port_trade_to_date(current, FRIDAY, MONDAY).where("port_id = 'a'").collect()}
    assert to_date == {"2020-01-31": (48, 48), "2020-02-01": (None, 48), "2020-02-02": (None, 48), "2020-02-03": (60, 108)}


def test_periods_and_stored_totals(current):
    label = "Reporting period  (31 Jan 2020 → 03 Feb 2020)"
    assert rows(ports.port_data_through(current, FRIDAY, MONDAY)) == [("a", MONDAY, label), (None, MONDAY, label)]
    first = rows(ports.port_reconcile_totals(current).where(F.col("activity_date") == FRIDAY))
    assert first == [("a", FRIDAY, 4, 3, 4, 40, 30, 40, 8, 6, 8)]


def test_drivers_of_trade(spark):
    schema = "port_id string, activity_date date, " + ", ".join(f"`{c}` double" for c in ports.MEASURE_COLUMNS)
    def year(port, when, **values):
        return tuple([port, dt.date(when, 6, 1), *(values.get(c) for c in ports.MEASURE_COLUMNS)])
    # Made-up years: port a doubles everything, then swaps types; port b skips a year; the port without an id starts from nothing.
    found = rows(ports.trade_change_drivers(spark.createDataFrame([
        year("a", 2019, portcalls_container=1.0, import_container=10.0, portcalls_tanker=1.0, export_tanker=30.0),
        year("a", 2020, portcalls_container=2.0, import_container=20.0, portcalls_tanker=2.0, export_tanker=60.0),
        year("a", 2021, portcalls_container=4.0, import_container=44.0),
        year("b", 2019, portcalls_roro=1.0), year("b", 2021, portcalls_roro=1.0), year(None, 2019), year(None, 2020, portcalls_roro=1.0, import_roro=5.0)], schema)))
    assert found == [("a", 2020, 80, 40, 40, 0, 0), ("a", 2021, 44, -36, 0, -40, 4), (None, 2020, 5, 5, None, None, None)]
