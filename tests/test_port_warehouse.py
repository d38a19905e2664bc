"""The stored port warehouse: found by a later session, read in small parts, and reported on without raw deliveries."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from dashlake.jobs import ports as jobs
from dashlake.operators.time_intelligence import date_bounds
from dashlake.plans import ports


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    """The odd deliveries' warehouse, and a stop for whoever reads raw deliveries afterwards."""
    jobs.port_warehouse_build(spark, odd_dir)
    patch = pytest.MonkeyPatch()

    def unreadable(*_):
        raise AssertionError("raw deliveries were read")

    patch.setattr(jobs, "raw_rows", unreadable)
    yield odd_dir
    patch.undo()


@pytest.fixture(scope="module")
def current(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/port_days_raw.parquet")
    clean = ports.clean_port_rows(ports.typed_port_rows(raw)).cache()
    return ports.current_port_days(clean).cache(), *date_bounds(clean, "activity_date")


def _values(rows, visual):
    return {(r.port_id, r["item"], r.measure): r.value for r in rows if r.visual == visual}


def test_pages_show_what_the_reports_show(spark, built, current):
    days, lo, hi = current
    pages = jobs.port_dashboard_refresh(spark, built).cache()
    assert pages.groupBy("year", "quarter", "port_id", "visual", "item", "measure").count().where("count > 1").count() == 0
    for year, quarter in [(None, None), (hi.year, None), (hi.year - 1, 2), (None, 3), (hi.year, (hi.month + 2) // 3)]:
        rows = pages.where((F.col("year") == str(year or "all")) & (F.col("quarter") == str(quarter or "all"))).collect()
        day = F.col("activity_date")
        own = days.where((F.year(day) == year if year else F.lit(True)) & (F.quarter(day) == quarter if quarter else F.lit(True)))
        types = _values(rows, "vessel_types")
        kpis = {r.port_id: r for r in ports.port_kpis(days, lo, hi, year, quarter).collect()}
        assert {p for p, _, _ in types} == set(kpis)
        for port, k in kpis.items():
            got = [types[port, "All", m] for m in ("port_calls", "trade_volume", "tons_per_call", "trade_balance", "trade_ytd_growth", "data_through")]
            assert got == pytest.approx([k.port_calls, k.trade_volume, k.tons_per_call, k.trade_balance, k.trade_ytd_growth, float(k.data_through.strftime("%Y%m%d"))])
        port = min(p for p in kpis if p)
        matrix = {(port, r.vessel_type, m): r[m] for r in ports.vessel_type_matrix(own.where(F.col("port_id") == port)).collect()
                  for m in ("port_calls", "import_volume", "export_volume", "trade_volume", "trade_balance", "tons_per_call")}
        assert {k: types[k] for k in matrix} == pytest.approx(matrix)
        assert _values(rows, "vessel_mix") == pytest.approx({(r.port_id, r.vessel_type, "share_of_port"): r.share_of_port for r in ports.vessel_mix(own).collect()})
        assert _values(rows, "monthly_balance") == pytest.approx({
            (r.port_id, r.year_month, m): r[m] for r in ports.monthly_trade_balance(own).collect() for m in ("import_volume", "export_volume", "trade_volume", "trade_balance")})
        weekdays = own.groupBy("port_id", F.date_format(day, "MMMM EEEE").alias("name")).agg(F.sum("portcalls").alias("calls")).collect()
        assert _values(rows, "seasonality") == {(r.port_id, r.name, "port_calls"): r.calls for r in weekdays}
        trend = _values(rows, "daily_trend")
        expected = ports.port_daily_trend(days, lo, hi).collect() if year is None and quarter is None else []
        assert trend == pytest.approx({(r.port_id, str(r.date), m): r[m] for r in expected for m in ("port_calls", "calls_7d", "trade_volume")})


def test_lookups_return_whole_histories(spark, built, current):
    days = current[0]
    port = days.agg(F.min("port_id")).first()[0]
    by_port = jobs.port_history_lookup(spark, built)
    assert by_port.select("port_id").distinct().collect() == [(port,)]
    assert by_port.count() == 7 * days.where(F.col("port_id") == port).count()
    parts = [jobs.port_history_lookup(spark, built, port, name) for name in ports.TYPE_NAMES]
    assert sum(p.count() for p in parts) == by_port.count()
    assert jobs.port_history_lookup(spark, built, vessel_type="Tanker").count() == days.count()
    assert jobs.port_history_lookup(spark, built, "no such port").count() == 0


def _rows_scanned(df):
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.collectToPython()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()
