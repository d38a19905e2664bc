"""Check SQL (DuckDB dialect) for the sales reports.

Each constant states a report's result independently of the DataFrame code,
over the raw `order_lines` table, and the tests compare the two.  Rounded
values use integer arithmetic so that no floating-point step decides a half.
"""

from __future__ import annotations


def round_half_up_sql(num: str, den: str, places: int = 2, factor: int = 1, typ: str = "DECIMAL(38,2)") -> str:
    """SQL for factor x num / den rounded half away from zero, num and den whole numbers."""
    scale = 2 * factor * 10**places
    return (
        f"CASE WHEN ({den}) = 0 THEN NULL ELSE CAST(CAST(sign(({num}) * ({den})) * "
        f"((abs(CAST({num} AS HUGEINT)) * {scale} + abs(CAST({den} AS HUGEINT))) "
        f"// (2 * abs(CAST({den} AS HUGEINT)))) AS DOUBLE) / {10**places} AS {typ}) END"
    )


CLEAN_ORDER_LINES = r"""
SELECT line_id, order_id, item_code, quantity, order_date, order_time,
       CASE WHEN regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(order_date + CAST(order_time AS TIME) AS TIMESTAMP) END AS order_ts,
       unit_price, total_price, size, category, ingredients,
       trim(item_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS item_name
FROM (SELECT DISTINCT ON (line_id) * FROM order_lines)
WHERE quantity IS NOT NULL AND quantity >= 1
  AND total_price IS NOT NULL AND total_price = unit_price * quantity
"""


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_ORDER_LINES})\n{body}"


SALES_ORDER_LINES_LOAD = _with_clean("SELECT * FROM clean")

_KPI_SELECT = (
    "CAST(sum(total_price) AS DECIMAL(28,2)) AS total_revenue, "
    + round_half_up_sql("sum(total_price) * 100", "count(DISTINCT order_id) * 100") + " AS avg_order_value, "
    "CAST(sum(quantity) AS BIGINT) AS total_units, "
    "CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders, "
    + round_half_up_sql("sum(quantity)", "count(DISTINCT order_id)") + " AS units_per_order"
)

SALES_KPIS = _with_clean(f"SELECT {_KPI_SELECT} FROM clean")

SALES_KPIS_BY_MONTH = _with_clean(
    f"SELECT strftime(order_date, '%Y-%m') AS year_month, {_KPI_SELECT} FROM clean GROUP BY 1")

SALES_KPIS_BY_CATEGORY_SIZE = _with_clean(
    "SELECT category, size, CAST(sum(total_price) AS DECIMAL(28,2)) AS total_revenue, "
    "CAST(sum(quantity) AS BIGINT) AS total_units, "
    "CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders, "
    + round_half_up_sql("sum(total_price) * 100", "count(DISTINCT order_id) * 100")
    + " AS avg_order_value FROM clean GROUP BY category, size")

SALES_DAILY_TREND = _with_clean(
    "SELECT order_date, dayname(order_date) AS weekday, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, "
    "CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_price) AS DECIMAL(28,2)) AS revenue "
    "FROM clean GROUP BY order_date")

ORDERS_BY_WEEKDAY = _with_clean(
    "SELECT dayname(order_date) AS order_day, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders "
    "FROM clean GROUP BY 1")

ORDERS_BY_MONTH = _with_clean(
    "SELECT monthname(order_date) AS month_name, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders "
    "FROM clean GROUP BY 1, month(order_date) ORDER BY total_orders DESC, month(order_date)")

ORDERS_BY_HOUR = _with_clean(
    "SELECT CAST(hour(order_ts) AS INTEGER) AS order_hour, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders "
    "FROM clean GROUP BY 1")


def _share(col: str, where: str = "TRUE") -> str:
    return _with_clean(
        f"SELECT {col}, CAST(rev AS DECIMAL(28,2)) AS total_revenue, "
        + round_half_up_sql("rev * 100", "sum(rev) OVER () * 100", factor=100, typ="DECIMAL(10,2)")
        + f" AS pct_sales FROM (SELECT {col}, sum(total_price) AS rev FROM clean WHERE {where} GROUP BY {col})")


SALES_SHARE_BY_CATEGORY = _share("category")
SALES_SHARE_BY_SIZE = _share("size")
CATEGORY_SHARE_IN_MONTH = _share("category", "month(order_date) = 1")
SIZE_SHARE_IN_QUARTER = _share("size", "quarter(order_date) = 1")

UNITS_BY_CATEGORY = _with_clean(
    "SELECT category, CAST(sum(quantity) AS BIGINT) AS total_units FROM clean GROUP BY category")


def _ranked(measure_sql: str, name: str, direction: str, n: int = 5) -> str:
    return _with_clean(
        f"SELECT CAST(row_number() OVER (ORDER BY {name} {direction}, item_name) AS INTEGER) AS rank, "
        f"item_name, {name} FROM (SELECT item_name, {measure_sql} AS {name} FROM clean GROUP BY item_name) "
        f"ORDER BY {name} {direction}, item_name LIMIT {n}")


_REV = "CAST(sum(total_price) AS DECIMAL(28,2))"
_UNITS = "CAST(sum(quantity) AS BIGINT)"
_ORDERS = "CAST(count(DISTINCT order_id) AS BIGINT)"

TOP_ITEMS_BY_REVENUE = _ranked(_REV, "total_revenue", "DESC")
TOP_ITEMS_BY_UNITS = _ranked(_UNITS, "total_units", "DESC")
TOP_ITEMS_BY_ORDERS = _ranked(_ORDERS, "total_orders", "DESC")
BOTTOM_ITEMS_BY_REVENUE = _ranked(_REV, "total_revenue", "ASC")
BOTTOM_ITEMS_BY_UNITS = _ranked(_UNITS, "total_units", "ASC")
BOTTOM_ITEMS_BY_ORDERS = _ranked(_ORDERS, "total_orders", "ASC")

ITEM_REVENUE_RANK_BY_MONTH = _with_clean(
    "SELECT year_month, item_name, revenue, units, "
    "CAST(rank() OVER (PARTITION BY year_month ORDER BY revenue DESC) AS INTEGER) AS revenue_rank "
    f"FROM (SELECT strftime(order_date, '%Y-%m') AS year_month, item_name, {_REV} AS revenue, "
    f"{_UNITS} AS units FROM clean GROUP BY 1, 2)")

SALES_STREAM_HOURLY_ORDERS = _with_clean(
    "SELECT order_date, CAST(hour(order_ts) AS INTEGER) AS order_hour, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, "
    f"{_UNITS} AS units, {_REV} AS revenue FROM clean GROUP BY 1, 2")

SALES_QUARANTINE_REPORT = """
SELECT line_id, order_id, item_code, quantity, unit_price, total_price,
       CASE WHEN quantity IS NULL THEN 'quantity_null' WHEN quantity < 1 THEN 'quantity_below_1'
            WHEN total_price IS NULL THEN 'total_price_null' ELSE 'total_price_mismatch' END AS reason
FROM (SELECT DISTINCT ON (line_id) * FROM order_lines)
WHERE quantity IS NULL OR quantity < 1 OR total_price IS NULL
   OR total_price IS DISTINCT FROM unit_price * quantity
"""

ITEM_UNITS_BY_HOUR = _with_clean(
    f"SELECT item_name, CAST(hour(order_ts) AS INTEGER) AS order_hour, {_UNITS} AS units FROM clean GROUP BY 1, 2")

ITEM_PAIRS_IN_ORDERS = _with_clean("""
SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS orders_together,
       any_value(ca.orders) AS orders_a, any_value(cb.orders) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM clean)
           / (any_value(ca.orders)::DOUBLE * any_value(cb.orders)) AS lift
FROM (SELECT DISTINCT order_id, item_name FROM clean) a
JOIN (SELECT DISTINCT order_id, item_name FROM clean) b ON a.order_id = b.order_id AND a.item_name < b.item_name
JOIN (SELECT item_name, count(DISTINCT order_id) AS orders FROM clean GROUP BY 1) ca ON ca.item_name = a.item_name
JOIN (SELECT item_name, count(DISTINCT order_id) AS orders FROM clean GROUP BY 1) cb ON cb.item_name = b.item_name
GROUP BY 1, 2
""")

INGREDIENT_USE_BY_WEEK = _with_clean("""
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, ingredient,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT order_id) AS orders
FROM (SELECT DISTINCT line_id, order_id, order_date, quantity, lower(trim(part)) AS ingredient
      FROM (SELECT *, unnest(string_split(ingredients, ',')) AS part FROM clean))
WHERE ingredient <> '' GROUP BY 1, 2
""")

# Check SQL per report name.
SALES_SQL = {
    "item_units_by_hour": ITEM_UNITS_BY_HOUR,
    "sales_quarantine_report": SALES_QUARANTINE_REPORT,
    "sales_stream_hourly_orders": SALES_STREAM_HOURLY_ORDERS,
    "sales_order_lines_load": SALES_ORDER_LINES_LOAD,
    "sales_kpis": SALES_KPIS,
    "sales_kpis_by_month": SALES_KPIS_BY_MONTH,
    "sales_kpis_by_category_size": SALES_KPIS_BY_CATEGORY_SIZE,
    "sales_daily_trend": SALES_DAILY_TREND,
    "orders_by_weekday": ORDERS_BY_WEEKDAY,
    "orders_by_month": ORDERS_BY_MONTH,
    "orders_by_hour": ORDERS_BY_HOUR,
    "sales_share_by_category": SALES_SHARE_BY_CATEGORY,
    "sales_share_by_size": SALES_SHARE_BY_SIZE,
    "category_share_in_month": CATEGORY_SHARE_IN_MONTH,
    "size_share_in_quarter": SIZE_SHARE_IN_QUARTER,
    "units_by_category": UNITS_BY_CATEGORY,
    "top_items_by_revenue": TOP_ITEMS_BY_REVENUE,
    "top_items_by_units": TOP_ITEMS_BY_UNITS,
    "top_items_by_orders": TOP_ITEMS_BY_ORDERS,
    "bottom_items_by_revenue": BOTTOM_ITEMS_BY_REVENUE,
    "bottom_items_by_units": BOTTOM_ITEMS_BY_UNITS,
    "bottom_items_by_orders": BOTTOM_ITEMS_BY_ORDERS,
    "item_revenue_rank_by_month": ITEM_REVENUE_RANK_BY_MONTH,
    "item_pairs_in_orders": ITEM_PAIRS_IN_ORDERS,
    "ingredient_use_by_week": INGREDIENT_USE_BY_WEEK,
}
