"""Energy measures on four hand-made half hours with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from dashlake.plans import energy

COLUMNS = energy.READING_COLUMNS


def _reading(zone, ts, published, demand, renewable, ci, **fuels):
    values = {c: None for c in COLUMNS}
    values.update(zone_id=zone, interval_start=dt.datetime.fromisoformat(ts),
                  published_at=dt.datetime.fromisoformat(published), net_demand=demand,
                  renewable=renewable, carbon_intensity=ci, **fuels)
    return tuple(values[c] for c in COLUMNS)


SCHEMA = ("zone_id bigint, interval_start timestamp_ntz, published_at timestamp, net_demand double, "
          "generation double, renewable double, fossil double, "
          + ", ".join(f"{f} double" for f in energy.FUEL_NAMES) + ", carbon_intensity double")


@pytest.fixture(scope="module")
def current(spark):
    rows = [
        _reading(1, "2020-02-29 23:00", "2020-03-01 00:10", 100.0, 40.0, 200.0, wind=40.0, gas=60.0),
        _reading(1, "2020-02-29 23:30", "2020-03-01 00:40", 100.0, 160.0, 100.0),
        # Made-up first publication, corrected two days later by the row after it.
        _reading(1, "2020-03-01 00:00", "2020-03-01 01:00", 999.0, 0.0, 999.0),
        _reading(1, "2020-03-01 00:00", "2020-03-03 09:00", 200.0, 100.0, 300.0),
        _reading(1, "2020-03-01 00:30", "2020-03-01 01:30", 0.0, 100.0, 50.0),
        _reading(1, "2020-03-01 00:30", "2020-03-01 01:30", 0.0, 100.0, 50.0),
        _reading(2, "2020-03-01 00:00", "2020-03-01 01:00", 100.0, None, 100.0),
    ]
    raw = spark.createDataFrame(rows, SCHEMA)
    return energy.current_intervals(raw).cache()


def test_latest_publication_wins(current):
    assert current.count() == 5
    row = current.filter("zone_id = 1 and interval_start = timestamp_ntz'2020-03-01 00:00'").first()
    assert row.net_demand == 200.0


def test_slots(current):
    slots = sorted(r.slot for r in energy.with_interval_keys(current).filter("zone_id = 1").collect())
    assert slots == [1, 2, 47, 48]


def test_totals(current):
    z = {r.zone_id: r for r in energy.energy_totals_by_zone(current).collect()}
    one = z[1]
    assert (one.load_mwh, one.renewable_mwh, one.matched_mwh, one.residual_mwh) == (200, 200, 120, 80)
    assert one.match_ratio == pytest.approx(0.6)
    assert (one.location_t, one.market_t, one.avoided_t) == pytest.approx((45, 21, 24))
    assert one.emissions_intensity == pytest.approx(0.105)
    assert one.avg_carbon_intensity == pytest.approx(162.5)
    # A missing renewable reading counts as 0, not as fully matched.
    assert (z[2].matched_mwh, z[2].residual_mwh) == (0, 50)


def test_interval_ratio_null_on_zero_load(current):
    r = energy.interval_load_vs_renewable(current).filter(
        "interval_start = timestamp_ntz'2020-03-01 00:30'").first()
    assert r.match_ratio is None


def test_contract_coverage(current):
    rows = {(r.zone_id, r.percent): r for r in energy.contract_coverage_scenarios(current).collect()}
    r = rows[(1, 120)]
    assert r.contract_match_ratio == pytest.approx(0.67)
    assert r.contract_market_t == pytest.approx(17.2)
    assert r.emissions_delta_t == pytest.approx(-3.8)
    assert r.uplift_pp == pytest.approx(7.0)
    assert rows[(1, 100)].emissions_delta_t == 0


def test_both_days_incomplete(current):
    days = {(r.zone_id, str(r.date)) for r in energy.interval_completeness(current).collect()}
    assert {(1, "2020-02-29"), (1, "2020-03-01")} <= days


def test_fuel_unpivot_ten_rows_per_interval(current):
    long = energy.fuel_unpivot_long(current)
    assert long.count() == 10 * current.count()
    wind = long.filter("fuel = 'wind' and mw is not null").first()
    assert (wind.is_renewable, wind.carbon_group) == (True, "ZeroCarbon")


def test_law_matched_plus_residual_is_load(spark, sf001):
    from dashlake.jobs.energy import match_residual_by_day

    for r in match_residual_by_day(spark, sf001).collect():
        assert r.matched_mwh + r.residual_mwh == pytest.approx(r.load_mwh)


def test_calendar_attributes(current):
    cal = {str(r.date): r for r in energy.energy_calendar(current).collect()}
    feb29 = cal["2020-02-29"]
    assert (feb29.day_name, feb29.is_weekend, feb29.season, feb29.day_of_week_no) == ("Saturday", True, "Winter", 6)
    assert cal["2020-03-01"].season == "Spring"


def test_fuel_profile_by_slot(current):
    found = {(r.zone_id, r.season, r.fuel, r.slot, r.time_text): (r.mean_mw, r.readings)
             for r in energy.fuel_profile_by_slot(current).collect()}
    assert len(found) == 5 * len(energy.FUEL_NAMES)
    assert found[1, "Winter", "wind", 47, "23:00"] == (40.0, 1)
    assert found[1, "Winter", "wind", 48, "23:30"] == (None, 0)
