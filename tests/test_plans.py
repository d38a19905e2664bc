"""Physical plans: built-ins only, filters and column pruning reach the scan."""

from __future__ import annotations

import pytest

from dashlake.jobs import energy as energy_jobs
from dashlake.jobs import ports as port_jobs
from dashlake.jobs import sales as sales_jobs

REPORTS = [
    (sales_jobs, "sales_kpis"), (sales_jobs, "orders_by_hour"), (sales_jobs, "item_revenue_rank_by_month"),
    (sales_jobs, "sales_share_by_size"), (sales_jobs, "approx_orders_by_day"),
    (energy_jobs, "energy_totals_by_zone"), (energy_jobs, "contract_coverage_scenarios"),
    (energy_jobs, "energy_label"), (energy_jobs, "interval_completeness"), (energy_jobs, "fuel_rank_by_month"),
    (port_jobs, "vessel_type_matrix"), (port_jobs, "port_daily_trend"), (port_jobs, "trade_ytd_yoy"),
    (port_jobs, "port_kpis"), (port_jobs, "top_ports_by_trade"), (port_jobs, "port_duplicate_keys"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", REPORTS, ids=[n for _, n in REPORTS])
def test_no_python_evaluation(spark, sf0001, module, name):
    plan = _plan(getattr(module, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_date_range_reaches_scan(spark, sf0001):
    plan = _plan(energy_jobs.energy_date_range_kpis(spark, sf0001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(interval_start), GreaterThanOrEqual(interval_start" in scan


def test_scans_read_only_needed_columns(spark, sf0001):
    kpis = _plan(sales_jobs.sales_kpis(spark, sf0001))
    assert "ingredients" not in kpis and "item_name" not in kpis
    matrix = port_jobs.vessel_type_matrix(spark, sf0001)
    scan = [line for line in _plan(matrix).split("\n") if "FileScan parquet" in line][0]
    read = scan[scan.index("FileScan parquet [") + len("FileScan parquet ["):scan.index("]")].split(",")
    read = {c.split("#")[0] for c in read}
    assert "country" not in read and "ISO3" not in read and "portname" in read


def test_top_items_is_a_per_task_top_k(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(sales_jobs.top_items_by_revenue(spark, sf0001))
