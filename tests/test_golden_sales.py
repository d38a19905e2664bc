"""Sales reports on a few hand-made order lines with known answers."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dashlake.jobs import sales as sales_jobs
from dashlake.plans import sales


def _line(line_id, order_id, day, clock, name, category, size, qty, total, unit=None):
    unit = Decimal(total) / qty if unit is None and qty else unit
    return (line_id, order_id, f"code_{line_id}", qty, dt.date.fromisoformat(day), clock,
            None if unit is None else Decimal(unit).quantize(Decimal("0.01")),
            None if total is None else Decimal(total), size, category, "cheese, basil", name)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        _line(1, 1, "2015-01-02", "12:00:00", "A", "Classic", "L", 2, "40.00"),
        _line(2, 1, "2015-01-02", "12:00:00", " B ", "Veggie", "M", 1, "15.00"),
        _line(3, 2, "2015-01-03", "18:00:00", "A", "Classic", "S", 1, "10.00"),
        _line(4, 3, "2015-02-06", "18:00:00", "C\t", "Chicken", "L", 3, "60.00"),
        _line(5, 4, "2015-07-04", "12:00:00", "B", "Veggie", "L", 2, "35.00", unit="17.50"),
        # Odd rows, made up for the test: a repeated export, invalid lines and a bad clock time.
        _line(5, 4, "2015-07-04", "12:00:00", "B", "Veggie", "L", 2, "35.00", unit="17.50"),
        _line(6, 5, "2015-07-05", "25:00:00", "D", None, None, 0, "0.00", unit="9.99"),
        _line(7, 6, "2015-07-05", None, "D", None, None, 1, "5.00", unit="4.00"),
    ]
    raw = spark.createDataFrame(rows, sales.ORDER_LINES_SCHEMA)
    return sales.clean_order_lines(raw).cache()


def test_quarantine_and_dedup(spark, lines):
    assert sorted(r.line_id for r in lines.collect()) == [1, 2, 3, 4, 5]
    raw = spark.createDataFrame([
        _line(6, 5, "2015-07-05", "10:00:00", "D", None, None, 0, "0.00", unit="9.99"),
        _line(7, 6, "2015-07-05", "10:00:00", "D", None, None, 1, "5.00", unit="4.00"),
    ], sales.ORDER_LINES_SCHEMA)
    reasons = {r.line_id: r.reason for r in sales.quarantined_order_lines(raw).collect()}
    assert reasons == {6: "quantity_below_1", 7: "total_price_mismatch"}


def test_names_trimmed_and_clock(lines):
    rows = {r.line_id: r for r in lines.collect()}
    assert rows[2].item_name == "B" and rows[4].item_name == "C"
    assert rows[1].order_ts == dt.datetime(2015, 1, 2, 12, 0)


def test_kpis(lines):
    r = sales.sales_kpis(lines).first()
    assert r.total_revenue == Decimal("160.00")
    assert (r.total_orders, r.total_units) == (4, 9)
    assert r.avg_order_value == Decimal("40.00")
    assert r.units_per_order == Decimal("2.25")


def test_weekday_and_hour(lines):
    assert {r.order_day: r.total_orders for r in sales.orders_by_weekday(lines).collect()} == {
        "Friday": 2, "Saturday": 2}
    assert {r.order_hour: r.total_orders for r in sales.orders_by_hour(lines).collect()} == {12: 2, 18: 2}


def test_shares_round_half_up(lines):
    cat = {r.category: r.pct_sales for r in sales.sales_share_by_category(lines).collect()}
    assert cat == {"Chicken": Decimal("37.50"), "Classic": Decimal("31.25"), "Veggie": Decimal("31.25")}
    size = {r.size: r.pct_sales for r in sales.sales_share_by_size(lines).collect()}
    assert size == {"L": Decimal("84.38"), "M": Decimal("9.38"), "S": Decimal("6.25")}
    jan = {r.category: r.pct_sales for r in sales.category_share_in_month(lines, 1).collect()}
    assert jan == {"Classic": Decimal("76.92"), "Veggie": Decimal("23.08")}
    q1 = {r.size: r.pct_sales for r in sales.size_share_in_quarter(lines, 1).collect()}
    assert q1 == {"L": Decimal("80.00"), "M": Decimal("12.00"), "S": Decimal("8.00")}


def test_best_sellers_tie_break(lines):
    top = [(r.rank, r.item_name) for r in sales.ranked_items(lines, "revenue", 3).collect()]
    assert sorted(top) == [(1, "C"), (2, "A"), (3, "B")]


def test_rounded_quotient_negative_and_zero(spark):
    from dashlake.functions.arith import rounded_quotient

    df = spark.createDataFrame([(-1, 8), (1, 8), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(rounded_quotient("n", "d", places=2)).collect()]
    assert got == [Decimal("-0.13"), Decimal("0.13"), None]


def test_approx_orders_within_five_percent(spark, sf001):
    from pyspark.sql import functions as F

    from dashlake.jobs.sales import clean_lines

    lines = clean_lines(spark, sf001)
    exact = lines.groupBy("order_date").agg(F.count_distinct("order_id").alias("exact"))
    approx = sales.approx_orders_by_day(lines)
    both = exact.join(approx, "order_date", "full").collect()
    assert all(r.exact is not None and r.approx_orders is not None for r in both)
    assert all(abs(r.approx_orders - r.exact) <= 0.05 * r.exact for r in both)


def test_dashboard_refresh_writes_every_table(spark, sf0001):
    import tempfile

    from dashlake.jobs.sales import DASHBOARD_TABLES, raw_order_lines, refresh_sales_dashboard

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest = {r.table_name: r for r in refresh_sales_dashboard(spark, raw_order_lines(spark, sf0001), out).collect()}
    assert set(manifest) == {"clean_order_lines", *DASHBOARD_TABLES}
    report = {r.measure: r.line_count for r in spark.read.parquet(f"{out}/load_report").collect()}
    assert report["read"] == report["repeated"] + report["quarantined"] + report["written"]
    kpis = spark.read.parquet(manifest["kpis"].path).first()
    lines = spark.read.parquet(manifest["clean_order_lines"].path)
    assert kpis.total_orders == lines.select("order_id").distinct().count()
    assert manifest["clean_order_lines"].row_count == lines.count()


def test_pairs_and_ingredients_by_hand(spark):
    # Made-up lines: order 1 has Ann twice, in two sizes; order 3 has one item only.
    rows = [(1, "Ann", 2, "2022-01-02", "Oil, Salt,oil,"), (1, "Ann", 1, "2022-01-02", " SALT"), (1, "Bob", 1, "2022-01-02", "Rice"),
            (2, "Bob", 3, "2022-01-03", "rice ,Salt"), (2, "Ann", 1, "2022-01-03", ",,"), (3, "Cy", 5, "2022-01-09", "Salt")]
    lines = spark.createDataFrame(rows, "order_id long, item_name string, quantity int, day string, ingredients string").withColumn(
        "order_date", F.to_date("day"))
    assert [tuple(r) for r in sales.item_pairs_in_orders(lines).collect()] == [("Ann", "Bob", 2, 2, 2, 1.5)]
    found = sorted((str(r.week_start), r.ingredient, r.units, r.orders) for r in sales.ingredient_use_by_week(lines).collect())
    assert found == [("2021-12-27", "oil", 2, 1), ("2021-12-27", "rice", 1, 1), ("2021-12-27", "salt", 3, 1),
                     ("2022-01-03", "rice", 3, 1), ("2022-01-03", "salt", 8, 2)]


def test_a_task_gets_no_more_order_lines_as_the_table_grows(spark, tmp_path, monkeypatch):
    """Made-up lines: 900 of them, of two units and with two ingredients each."""
    monkeypatch.setattr(sales_jobs, "LINES_PER_TASK", 10)
    spark.range(900).selectExpr(
        "id line_id", "id div 3 order_id", "'a_s' item_code", "2 quantity", "date'2022-01-03' order_date", "'12:00:00' order_time", "cast(1 as decimal(10,2)) unit_price",
        "cast(2 as decimal(18,2)) total_price", "'S' size", "'Garden' category", "'Salt, Oil' ingredients", "'A' item_name").write.parquet(str(tmp_path / "order_lines.parquet"))
    found = sales_jobs.ingredient_use_by_week(spark, str(tmp_path))
    assert sorted((r.ingredient, r.units, r.orders) for r in found.collect()) == [("oil", 1800, 300), ("salt", 1800, 300)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert {int(n) for n in re.findall(r"hashpartitioning\((?:line|order)_id#\d+L?, (\d+)\)", plan)} == {90}
