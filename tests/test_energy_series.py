"""Filled gaps, stores, restated months and the report pages: known answers and plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from dashlake.jobs.energy import refresh_energy_pages
from dashlake.plans import energy, energy_series

from .test_golden_energy import SCHEMA, _reading


def _readings(spark, rows):
    return energy.current_intervals(spark.createDataFrame([_reading(*r[:6], **r[6]) if len(r) > 6 else _reading(*r) for r in rows], SCHEMA))


P = "2020-03-01 00:00"


def test_gaps_lie_on_the_line_between_known_values(spark):
    # Made-up readings: a gap across a month's end, a NULL inside, one zone with values on one side only.
    current = _readings(spark, [
        (1, "2020-01-31 22:30", P, 100.0, None, 10.0), (1, "2020-01-31 23:00", P, None, 50.0, 10.0),
        (1, "2020-02-01 00:30", P, 180.0, None, None), (1, "2020-02-01 01:00", P, 200.0, 80.0, 40.0),
        (2, "2020-02-01 00:00", P, None, None, 5.0), (2, "2020-02-01 01:00", P, 7.0, None, None),
        (2, "2020-02-01 00:10", P, 999.0, 999.0, 999.0)])
    filled = energy_series.fill_gaps(current)
    rows = {(r.zone_id, r.interval_start.strftime("%H:%M")): (r.net_demand, r.renewable, r.carbon_intensity, r.is_published, r.is_estimated)
            for r in filled.collect()}
    assert rows == {
        (1, "22:30"): (100, 50, 10, True, True), (1, "23:00"): (120, 50, 10, True, True), (1, "23:30"): (140, 57.5, 17.5, False, True),
        (1, "00:00"): (160, 65, 25, False, True), (1, "00:30"): (180, 72.5, 32.5, True, True), (1, "01:00"): (200, 80, 40, True, False),
        (2, "00:00"): (7, None, 5, True, True), (2, "00:30"): (7, None, 5, False, True), (2, "01:00"): (7, None, 5, True, True)}


def test_filling_again_changes_nothing_and_inner_days_are_whole(spark, odd_dir):
    current = energy.current_intervals(spark.read.parquet(f"{odd_dir}/grid_intervals.parquet"))
    once = energy_series.fill_gaps(current).cache()
    again = energy_series.fill_gaps(once)
    columns = ["zone_id", "interval_start", *energy_series.FILLED_COLUMNS]
    assert once.select(columns).exceptAll(again.select(columns)).count() == 0 == again.where("not is_published or is_estimated").count()
    days = once.groupBy("zone_id", F.to_date("interval_start").alias("day")).count()
    ends = once.groupBy("zone_id").agg(F.to_date(F.min("interval_start")).alias("a"), F.to_date(F.max("interval_start")).alias("b"))
    assert days.join(ends, "zone_id").where("day > a and day < b and count <> 48").count() == 0


def _follow(changes, capacity):
    level = delivered = spilled = 0.0
    for change in changes:
        if change >= 0:
            level, spilled = min(level + change, capacity), spilled + max(level + change - capacity, 0)
        else:
            level, delivered = level - min(level, -change), delivered + min(level, -change)
    return delivered, sum(-c for c in changes if c < 0) - delivered, spilled


@pytest.mark.parametrize("seed", range(4))
def test_stores_match_one_step_after_another(spark, seed):
    """Months are run side by side and joined; the result must equal a single run through the whole series."""
    rng = random.Random(seed)
    start, rows, changes = dt.datetime(2020, 1, 1), [], {1: [], 2: []}
    for zone in changes:
        for k in sorted(rng.sample(range(0, 48 * 200), 400)):
            load, renewable = float(rng.randrange(100)), float(rng.randrange(100))
            rows.append((zone, (start + dt.timedelta(minutes=30 * k)).isoformat(" "), P, load, renewable, None))
            changes[zone].append((renewable - load) / 2)
    found = energy_series.storage_scenarios(_readings(spark, rows), [0, 20, 90, 300, 5000]).collect()
    assert len(found) == 10
    for r in found:
        assert (r.delivered_mwh, r.residual_mwh, r.spilled_mwh) == pytest.approx(_follow(changes[r.zone_id], r.capacity_mwh)), r


def test_without_a_store_the_residual_is_todays(spark, odd_dir):
    current = energy.current_intervals(spark.read.parquet(f"{odd_dir}/grid_intervals.parquet"))
    totals = {r.zone_id: (r.residual_mwh, r.match_ratio) for r in energy.energy_totals_by_zone(current).collect()}
    found = energy_series.storage_scenarios(current, [0]).collect()
    assert {r.zone_id: (r.residual_mwh, r.match_ratio) for r in found} == totals and {r.delivered_mwh for r in found} == {0.0}


def test_restated_months(spark):
    # Made-up publications: one half hour corrected twice, one repeated, one corrected in a column that doesn't count.
    raw = spark.createDataFrame([
        _reading(1, "2020-01-01 00:00", "2020-01-01 01:00", 100.0, 50.0, 200.0), _reading(1, "2020-01-01 00:00", "2020-01-02 01:00", 1.0, 1.0, 1.0),
        _reading(1, "2020-01-01 00:00", "2020-01-03 01:00", 100.0, 100.0, 200.0), _reading(1, "2020-01-01 00:30", "2020-01-01 01:00", 100.0, None, 100.0),
        _reading(1, "2020-01-01 00:30", "2020-01-01 01:00", 100.0, None, 100.0), _reading(1, "2020-01-01 01:00", "2020-01-01 02:00", 0.0, 0.0, None, gas=1.0),
        _reading(1, "2020-01-01 01:00", "2020-01-01 03:00", 0.0, 0.0, None, gas=2.0), _reading(2, "2020-02-01 00:00", "2020-02-01 01:00", 0.0, 5.0, None)], SCHEMA)
    found = sorted(map(tuple, energy_series.restatement_by_month(raw).collect()))
    assert found == [(1, "2020-01", 3, 1, 0.25, 0.5, 10.0, 5.0), (2, "2020-02", 1, 0, None, None, None, None)]


def _page_values(rows, visual):
    return {(r["item"], r.measure): r.value for r in rows if r.visual == visual}


def test_each_selection_shows_what_its_reports_show(spark, odd_dir):
    current = energy.current_intervals(spark.read.parquet(f"{odd_dir}/grid_intervals.parquet")).where("zone_id is not null").cache()
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages = refresh_energy_pages(spark, current, root).cache()
    zone = current.first().zone_id
    month = pages.where("slicer = 'year_month'").agg(F.min("member")).first()[0]
    day = F.to_date("interval_start")
    from dashlake.functions.calendar import season, year_month
    name = current.select(season(day)).first()[0]
    for slicer, member, chosen in [("all", "all", F.lit(True)), ("year_month", month, year_month("interval_start") == month),
                                   ("quarter", "1", F.quarter(day) == 1), ("season", name, season(day) == name)]:
        own = current.where(chosen)
        rows = pages.where((F.col("slicer") == slicer) & (F.col("member") == member) & (F.col("zone_id") == zone)).collect()
        of = lambda report: [r for r in report.collect() if r.zone_id == zone]
        kpi = of(energy.energy_kpis(own, ["zone_id"]))[0].asDict()
        assert _page_values(rows, "kpi_cards") == pytest.approx({("all", k): v for k, v in kpi.items() if k != "zone_id"})
        assert _page_values(rows, "monthly_trend") == pytest.approx({(r.year_month, k): r[k] for r in of(energy.monthly_energy_summary(own)) for k in r.asDict() if k not in ("zone_id", "year_month")})
        assert _page_values(rows, "worst_days") == pytest.approx({(str(r.date), "residual_mwh"): r.residual_mwh for r in of(energy.worst_days_by_residual(own))})
        assert _page_values(rows, "emissions") == pytest.approx({(r.method, "tco2"): r.tco2 for r in of(energy.emissions_by_method(own))})
        assert _page_values(rows, "fuel_mix") == pytest.approx({(f"{r.year_month} {r.fuel}", k): r[k] for r in of(energy.fuel_rank_by_month(own)) for k in ("mwh", "fuel_rank")})
        assert _page_values(rows, "carbon_groups") == pytest.approx({(r.carbon_group, "share"): r.share for r in of(energy.carbon_group_share(own))})
        assert _page_values(rows, "intraday") == pytest.approx({(r.time_text, "match_ratio"): r.match_ratio for r in of(energy.intraday_match_profile(own))})
        cells = _page_values(rows, "heatmap")
        assert len(cells) == (len([r for r in own.collect() if r.zone_id == zone]) if slicer == "year_month" else 0)


def test_gap_filling_passes_over_a_month_once(spark):
    """A frame that reaches to the series' end is added up anew for every row, which takes the square of the rows."""
    current = spark.createDataFrame([], "zone_id long, interval_start timestamp_ntz, " + ", ".join(f"{c} double" for c in energy_series.FILLED_COLUMNS))
    plan = energy_series.fill_gaps(current)._jdf.queryExecution().analyzed().toString().lower()
    assert "windowframe" in plan and "unboundedfollowing" not in plan
