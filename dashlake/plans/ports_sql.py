"""Check SQL (DuckDB dialect) for the port reports, over raw `port_days_raw`."""

from __future__ import annotations

_TYPES = [
    ("Container", "_container", 1), ("Dry Bulk", "_dry_bulk", 2), ("General Cargo", "_general_cargo", 3),
    ("RoRo", "_roro", 4), ("Tanker", "_tanker", 5), ("Cargo Total", "_cargo", 6), ("All", "", 7),
]
_CALLS = [f"portcalls{s}" for _, s, _ in _TYPES]
_IMPORTS = [f"import{s}" for _, s, _ in _TYPES]
_EXPORTS = [f"export{s}" for _, s, _ in _TYPES]
_MEASURES = _CALLS + _IMPORTS + _EXPORTS
_TEXT = ["date", "year", "month", "day", "portid", "portname", "country", "ISO3", *_MEASURES,
         "ObjectId", "source_file"]


def _q(c: str) -> str:
    return f'"{c}"'


def _blank_add(a: str, b: str) -> str:
    return f"CASE WHEN {a} IS NULL AND {b} IS NULL THEN NULL ELSE coalesce({a}, 0) + coalesce({b}, 0) END"


def _blank_sub(a: str, b: str) -> str:
    return f"CASE WHEN {a} IS NULL AND {b} IS NULL THEN NULL ELSE coalesce({a}, 0) - coalesce({b}, 0) END"


def _div(a: str, b: str) -> str:
    return f"(({a}) / NULLIF({b}, 0))"


# Space, tab, line feed, carriage return, form feed and vertical tab.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

_TRIMMED = ", ".join(
    f"nullif(trim({_q(c)}, {_WS}), '') AS {_q('t_' + c)}" for c in _TEXT)

_INT = "CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
_DBL = (r"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        "THEN TRY_CAST({c} AS DOUBLE) END")

_TYPED_SELECT = ", ".join([
    "CASE WHEN regexp_full_match(t_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t_date, '%Y-%m-%d') AS DATE) "
    "WHEN regexp_full_match(t_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(t_date, '%Y/%m/%d') AS DATE) "
    "END AS activity_date",
    _INT.format(c="t_year") + " AS year_num",
    _INT.format(c="t_month") + " AS month_num",
    _INT.format(c="t_day") + " AS day_num",
    "t_portid AS port_id", "t_portname AS port_name", "t_country AS country",
    'upper(substr("t_ISO3", 1, 3)) AS iso3',
    *[_INT.format(c=_q("t_" + c)) + f" AS {_q(c)}" for c in _CALLS],
    *[_DBL.format(c=_q("t_" + c)) + f" AS {_q(c)}" for c in _IMPORTS + _EXPORTS],
    '"t_ObjectId" AS object_id', "t_source_file AS source_file",
])

_CURRENT_COLS = ", ".join(["port_id", "activity_date", "year_num", "month_num", "day_num", "port_name", "country", "iso3",
                           *[_q(c) for c in _MEASURES], "object_id", "source_file"])

BASE = f"""
WITH typed AS (SELECT {_TYPED_SELECT} FROM (SELECT {_TRIMMED} FROM port_days_raw)),
clean AS (SELECT * FROM typed WHERE activity_date IS NOT NULL AND port_name IS NOT NULL),
cur AS (SELECT {_CURRENT_COLS} FROM clean
        QUALIFY row_number() OVER (PARTITION BY port_id, activity_date
                                   ORDER BY source_file DESC, TRY_CAST(object_id AS DECIMAL(38,0)) DESC NULLS LAST) = 1),
cal AS (SELECT min(activity_date) AS lo, max(activity_date) AS hi FROM clean),
names AS (SELECT port_id, min(port_name) AS port_name FROM cur GROUP BY port_id),
long AS ({" UNION ALL ".join(
    f"SELECT port_id, activity_date, port_name, iso3, country, '{n}' AS vessel_type, {k} AS vessel_type_key, "
    f'"portcalls{s}" AS port_calls, "import{s}" AS import_est, "export{s}" AS export_est FROM cur'
    for n, s, k in _TYPES)}),
daily AS (SELECT port_id, activity_date AS date, CAST(portcalls AS BIGINT) AS port_calls,
                 {_blank_add('"import"', '"export"')} AS trade FROM cur),
grid AS (SELECT p.port_id, CAST(d.date AS DATE) AS date
         FROM (SELECT DISTINCT port_id FROM cur) p,
              (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS date FROM cal) d)
"""


def _q_base(body: str) -> str:
    return BASE + body


PORT_DAYS_UPSERT = _q_base("SELECT * FROM cur")

PORT_UNPIVOT_LONG = _q_base(
    "SELECT port_id, activity_date, port_name, iso3, vessel_type, port_calls, import_est, export_est FROM long")

PORT_WAREHOUSE_BUILD = _q_base("""
SELECT CAST(strftime(l.activity_date, '%Y%m%d') AS INTEGER) AS date_key, l.activity_date,
       CAST(year(l.activity_date) AS INTEGER) AS year, CAST(month(l.activity_date) AS INTEGER) AS month,
       monthname(l.activity_date) AS month_name, l.port_id, n.port_name, l.iso3, l.country,
       CAST(l.vessel_type_key AS INTEGER) AS vessel_type_key, l.vessel_type, l.port_calls, l.import_est, l.export_est
FROM long l JOIN names n ON l.port_id IS NOT DISTINCT FROM n.port_id
""")

PORT_DIMENSION_MEMBERS = _q_base("""
SELECT CAST(row_number() OVER (ORDER BY port_id NULLS LAST) AS INTEGER) AS port_key, port_id, port_name, country,
       iso3, name_spellings
FROM (SELECT port_id, min(port_name) AS port_name, min(country) AS country, min(iso3) AS iso3,
             CAST(count(DISTINCT upper(port_name)) AS INTEGER) AS name_spellings FROM cur GROUP BY port_id)
""")

PORT_FACT_BUILD = _q_base("""
SELECT CAST(strftime(l.activity_date, '%Y%m%d') AS INTEGER) AS date_key, d.port_key,
       CAST(l.vessel_type_key AS INTEGER) AS vessel_type_key, l.port_calls, l.import_est, l.export_est
FROM long l JOIN (SELECT port_id, CAST(row_number() OVER (ORDER BY port_id NULLS LAST) AS INTEGER) AS port_key
                  FROM (SELECT DISTINCT port_id FROM cur)) d ON l.port_id IS NOT DISTINCT FROM d.port_id
""")

PORT_DATE_DIMENSION = _q_base("""
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(weekofyear(date) AS INTEGER) AS iso_week,
       monthname(date) AS month_name, dayname(date) AS day_of_week
FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM cal)
""")

PORT_DATE_RANGE_PROFILE = _q_base(
    "SELECT min(activity_date) AS first_date, max(activity_date) AS last_date, count(*) AS row_count, "
    "count(DISTINCT port_id) AS port_count FROM clean")

PORT_NULL_COUNTS = _q_base(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_q(c)} IS NULL) AS null_count, count(*) AS row_count FROM typed"
    for c in ["activity_date", "port_id", "port_name", "iso3", "portcalls", "import", "export"]))

_RULES = [("date_null", "activity_date IS NULL"), ("port_name_null", "port_name IS NULL"),
          ("port_id_too_long", "length(port_id) > 50"), ("port_name_too_long", "length(port_name) > 50"),
          ("country_too_long", "length(country) > 100"), ("object_id_too_long", "length(object_id) > 100")]

PORT_CONSTRAINT_VIOLATIONS = _q_base(
    "SELECT object_id, source_file, reasons FROM (SELECT object_id, source_file, concat_ws(',', "
    + ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in _RULES)
    + ") AS reasons FROM typed) WHERE reasons <> ''")

_DIFFERS = " OR ".join(
    f"coalesce(min({_q(c)}) <> max({_q(c)}) OR (count({_q(c)}) > 0 AND count({_q(c)}) < count(*)), FALSE)"
    for c in _MEASURES)

PORT_DUPLICATE_KEYS = _q_base(f"""
SELECT port_id, activity_date, count(*) AS row_count, count(DISTINCT source_file) AS file_count, ({_DIFFERS}) AS differing
FROM clean GROUP BY port_id, activity_date HAVING count(*) > 1
""")

PORT_NAME_COLLISIONS = _q_base("""
SELECT upper(trim(port_name)) AS name_key, iso3, count(DISTINCT port_id) AS id_count,
       min(port_id) AS first_id, max(port_id) AS last_id
FROM clean GROUP BY 1, 2 HAVING count(DISTINCT port_id) >= 2
""")

PORT_RECONCILE_TOTALS = _q_base(
    "SELECT port_id, activity_date, "
    + ", ".join(
        f"CASE WHEN coalesce({', '.join(_q(m + s) for _, s, k in _TYPES if k <= 5)}) IS NULL THEN NULL ELSE "
        + " + ".join(f"coalesce({_q(m + s)}, 0)" for _, s, k in _TYPES if k <= 5)
        + f" END{'::BIGINT' if m == 'portcalls' else ''} AS {short}_five, "
        f"{_q(m + '_cargo')} AS {short}_cargo, {_q(m)} AS {short}_all"
        for m, short in (("portcalls", "calls"), ("import", "import"), ("export", "export")))
    + " FROM cur")

PORT_COUNTRY_SCOPE = _q_base("""
SELECT object_id, source_file, port_id, port_name, country, iso3, activity_date, portcalls, "import", "export"
FROM clean WHERE iso3 = 'GBR' OR upper(trim(country)) IN ('UNITED KINGDOM', 'UK', 'U.K.', 'GREAT BRITAIN')
""")

PORT_NAME_SCOPE = _q_base("""
SELECT object_id, source_file, port_id, port_name, iso3, activity_date, portcalls, "import", "export"
FROM clean WHERE upper(iso3) = 'GBR' AND (contains(upper(port_name), 'HAVEN') OR upper(port_id) IN ('PORT1', 'PORT2'))
""")

PORT_ROWS_PREVIEW = _q_base("""
SELECT CAST(row_number() OVER (ORDER BY activity_date DESC, port_id ASC NULLS LAST, source_file DESC NULLS LAST,
                               object_id ASC NULLS LAST) AS INTEGER) AS rank,
       port_id, activity_date, port_name, portcalls, "import", "export", object_id, source_file
FROM clean ORDER BY rank LIMIT 10
""")


def _trade_cols(c: str, i: str, e: str) -> str:
    t = _blank_add(i, e)
    return (f"CAST({c} AS BIGINT) AS port_calls, {i} AS import_volume, {e} AS export_volume, {t} AS trade_volume, "
            f"{_blank_sub(e, i)} AS trade_balance, {_div(t, c)} AS tons_per_call, {_div(i, t)} AS import_share, "
            f"{_div(e, t)} AS export_share")


VESSEL_TYPE_MATRIX = _q_base(
    f"SELECT vessel_type, {_trade_cols('c', 'i', 'e')} FROM (SELECT vessel_type, sum(port_calls) AS c, "
    "sum(import_est) AS i, sum(export_est) AS e FROM long GROUP BY vessel_type)")

PORT_TRADE_SUMMARY = _q_base(
    f"SELECT s.port_id, s.year, n.port_name, {_trade_cols('c', 'i', 'e')} FROM "
    "(SELECT port_id, CAST(year(activity_date) AS INTEGER) AS year, sum(portcalls) AS c, sum(\"import\") AS i, "
    "sum(\"export\") AS e FROM cur GROUP BY 1, 2) s JOIN names n ON s.port_id IS NOT DISTINCT FROM n.port_id")

COUNTRY_TRADE_BY_YEAR = _q_base(f"""
SELECT iso3, CAST(year(activity_date) AS INTEGER) AS year, vessel_type, count(DISTINCT port_id) AS ports,
       CAST(sum(port_calls) AS BIGINT) AS port_calls, sum(import_est) AS import_volume, sum(export_est) AS export_volume,
       {_blank_add('sum(import_est)', 'sum(export_est)')} AS trade_volume
FROM long GROUP BY 1, 2, 3
""")

CONTAINER_SHARE_BY_MONTH = _q_base(f"""
SELECT port_id, year_month, c AS container_calls, r AS real_calls, {_div('c', 'r')} AS container_share
FROM (SELECT port_id, strftime(activity_date, '%Y-%m') AS year_month,
             CAST(sum(port_calls) FILTER (WHERE vessel_type = 'Container') AS BIGINT) AS c,
             CAST(sum(port_calls) FILTER (WHERE vessel_type_key <= 5) AS BIGINT) AS r
      FROM long GROUP BY 1, 2)
""")

VESSEL_MIX = _q_base(f"""
SELECT port_id, vessel_type, c AS port_calls, {_div('c', 'sum(c) OVER (PARTITION BY port_id)')} AS share_of_port
FROM (SELECT port_id, vessel_type, CAST(sum(port_calls) AS BIGINT) AS c FROM long WHERE vessel_type_key <= 5 GROUP BY 1, 2)
""")

PORT_SEASONALITY_MATRIX = _q_base(
    "SELECT monthname(activity_date) AS month_name, "
    + ", ".join(f"CAST(sum(portcalls) FILTER (WHERE dayname(activity_date) = '{d}') AS BIGINT) AS {d.lower()}"
                for d in ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"])
    + " FROM cur GROUP BY 1")

MONTHLY_TRADE_BALANCE = _q_base(f"""
SELECT port_id, year, month, printf('%04d-%02d', year, month) AS year_month, i AS import_volume, e AS export_volume,
       {_blank_add('i', 'e')} AS trade_volume, {_blank_sub('e', 'i')} AS trade_balance
FROM (SELECT port_id, CAST(year(activity_date) AS INTEGER) AS year, CAST(month(activity_date) AS INTEGER) AS month,
             sum("import") AS i, sum("export") AS e FROM cur GROUP BY 1, 2, 3)
ORDER BY port_id NULLS LAST, year, month
""")

TOP_PORTS_BY_TRADE = _q_base(f"""
SELECT iso3, year, rank, port_id, trade_volume, port_calls FROM (
  SELECT i.iso3, s.year, s.port_id, s.trade_volume, s.port_calls,
         CAST(row_number() OVER (PARTITION BY i.iso3, s.year ORDER BY s.trade_volume DESC, s.port_id NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT port_id, CAST(year(activity_date) AS INTEGER) AS year, CAST(sum(portcalls) AS BIGINT) AS port_calls,
               {_blank_add('sum("import")', 'sum("export")')} AS trade_volume FROM cur GROUP BY 1, 2) s
  JOIN (SELECT port_id, min(iso3) AS iso3 FROM cur GROUP BY port_id) i ON s.port_id IS NOT DISTINCT FROM i.port_id
  WHERE s.trade_volume IS NOT NULL)
WHERE rank <= 10
""")

PORT_FRESHNESS = _q_base(
    "SELECT max(activity_date) AS data_through, 7 * count(*) AS fact_rows, count(*) AS port_days FROM cur")

_GRID_DAILY = "grid g LEFT JOIN daily d ON g.port_id IS NOT DISTINCT FROM d.port_id AND g.date = d.date"

PORT_DAILY_TREND = _q_base(f"""
SELECT g.port_id, g.date, d.port_calls,
       CAST(sum(d.port_calls) OVER (PARTITION BY g.port_id ORDER BY g.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS calls_7d,
       d.trade AS trade_volume
FROM {_GRID_DAILY}
""")

CALLS_ROLLING_7D_BY_TYPE = _q_base("""
SELECT g.port_id, t.vessel_type, g.date,
       CAST(sum(l.port_calls) OVER (PARTITION BY g.port_id, t.vessel_type ORDER BY g.date
                                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS calls_7d
FROM grid g CROSS JOIN (SELECT DISTINCT vessel_type FROM long) t
LEFT JOIN long l ON g.port_id IS NOT DISTINCT FROM l.port_id AND g.date = l.activity_date AND t.vessel_type = l.vessel_type
""")

PORT_CALLS_TO_DATE = _q_base(f"""
SELECT g.port_id, g.date,
       CAST(sum(d.port_calls) OVER (PARTITION BY g.port_id, date_trunc('month', g.date) ORDER BY g.date) AS BIGINT) AS calls_mtd,
       CAST(sum(d.port_calls) OVER (PARTITION BY g.port_id, date_trunc('year', g.date) ORDER BY g.date) AS BIGINT) AS calls_ytd
FROM {_GRID_DAILY}
""")

_TO_DATE = f"""
, td AS (SELECT g.port_id, g.date, d.trade,
               sum(d.trade) OVER (PARTITION BY g.port_id, date_trunc('month', g.date) ORDER BY g.date) AS trade_mtd,
               sum(d.trade) OVER (PARTITION BY g.port_id, date_trunc('year', g.date) ORDER BY g.date) AS trade_ytd
        FROM {_GRID_DAILY})
"""

PORT_TRADE_TO_DATE = _q_base(_TO_DATE + "SELECT port_id, date, trade_mtd, trade_ytd FROM td")

TRADE_YOY_DAILY = _q_base(f"""
SELECT g.port_id, g.date, d.trade, p.trade AS prior_trade, {_div('coalesce(d.trade, 0) - p.trade', 'p.trade')} AS yoy_growth
FROM {_GRID_DAILY}
LEFT JOIN daily p ON g.port_id IS NOT DISTINCT FROM p.port_id AND CAST(g.date - INTERVAL 1 YEAR AS DATE) = p.date
""")

TRADE_YTD_YOY = _q_base(_TO_DATE + f"""
SELECT c.port_id, c.date, c.trade_ytd, p.trade_ytd AS prior_ytd,
       {_div('coalesce(c.trade_ytd, 0) - p.trade_ytd', 'p.trade_ytd')} AS ytd_growth
FROM td c LEFT JOIN td p ON c.port_id IS NOT DISTINCT FROM p.port_id AND CAST(c.date - INTERVAL 1 YEAR AS DATE) = p.date
""")

TRADE_YOY_MONTHLY = _q_base(f"""
, months AS (SELECT port_id, CAST(date_trunc('month', date) AS DATE) AS m, sum(trade) AS trade,
                    sum(trade) FILTER (WHERE day(date) <= (SELECT day(hi) FROM cal)) AS trade_to_day
             FROM daily GROUP BY 1, 2),
mgrid AS (SELECT p.port_id, CAST(m AS DATE) AS m FROM (SELECT DISTINCT port_id FROM cur) p,
          (SELECT unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS m FROM cal))
SELECT g.port_id, strftime(g.m, '%Y-%m') AS year_month, c.trade,
       CASE WHEN g.m = (SELECT date_trunc('month', hi) FROM cal) AND (SELECT hi <> last_day(hi) FROM cal)
            THEN p.trade_to_day ELSE p.trade END AS prior_trade,
       {_div('coalesce(c.trade, 0) - (CASE WHEN g.m = (SELECT date_trunc(' + "'month'" + ', hi) FROM cal) AND (SELECT hi <> last_day(hi) FROM cal) THEN p.trade_to_day ELSE p.trade END)',
             'CASE WHEN g.m = (SELECT date_trunc(' + "'month'" + ', hi) FROM cal) AND (SELECT hi <> last_day(hi) FROM cal) THEN p.trade_to_day ELSE p.trade END')} AS yoy_growth
FROM mgrid g
LEFT JOIN months c ON g.port_id IS NOT DISTINCT FROM c.port_id AND g.m = c.m
LEFT JOIN months p ON g.port_id IS NOT DISTINCT FROM p.port_id AND CAST(g.m - INTERVAL 1 YEAR AS DATE) = p.m
""")

PORT_KPIS = _q_base(f"""
SELECT port_id, CAST(c AS BIGINT) AS port_calls, {_blank_add('i', 'e')} AS trade_volume,
       {_div(_blank_add('i', 'e'), 'c')} AS tons_per_call, {_blank_sub('e', 'i')} AS trade_balance,
       {_div('coalesce(ytd, 0) - prior', 'prior')} AS trade_ytd_growth, data_through
FROM (SELECT port_id, sum(portcalls) AS c, sum("import") AS i, sum("export") AS e, max(activity_date) AS data_through,
             sum({_blank_add('"import"', '"export"')}) FILTER (
                 WHERE activity_date BETWEEN date_trunc('year', (SELECT hi FROM cal)) AND (SELECT hi FROM cal)) AS ytd,
             sum({_blank_add('"import"', '"export"')}) FILTER (
                 WHERE activity_date BETWEEN date_trunc('year', CAST((SELECT hi FROM cal) - INTERVAL 1 YEAR AS DATE))
                                         AND CAST((SELECT hi FROM cal) - INTERVAL 1 YEAR AS DATE)
                   AND CAST((SELECT hi FROM cal) - INTERVAL 1 YEAR AS DATE) >= (SELECT lo FROM cal)) AS prior
      FROM cur GROUP BY port_id)
""")

PORT_DATA_THROUGH = _q_base("""
SELECT port_id, max(activity_date) AS data_through,
       'Reporting period  (' || strftime((SELECT lo FROM cal), '%d %b %Y') || ' → '
       || strftime((SELECT hi FROM cal), '%d %b %Y') || ')' AS period_label
FROM cur GROUP BY port_id
""")

PORT_INCREMENTAL_LOAD = _q_base("""
, per_file AS (SELECT coalesce(port_id, '') AS id_key, upper(port_name) AS name_key, source_file,
                      min(port_id) AS port_id, min(port_name) AS port_name, min(iso3) AS iso3
               FROM clean GROUP BY 1, 2, 3),
first_seen AS (SELECT * FROM per_file
               QUALIFY row_number() OVER (PARTITION BY id_key, name_key ORDER BY source_file) = 1)
SELECT CAST(row_number() OVER (ORDER BY source_file, id_key, name_key) AS INTEGER) AS port_key,
       port_id, port_name, iso3, source_file AS first_file
FROM first_seen
""")

PORT_STREAM_FILE_INGEST = _q_base(
    'SELECT port_id, activity_date, port_name, iso3, portcalls, "import", "export", object_id, source_file FROM cur')

_DAY_TRADE = _blank_add('"import"', '"export"')

PORT_STREAM_DAILY_CALLS = _q_base(
    f"SELECT port_id, activity_date, portcalls AS port_calls, {_DAY_TRADE} AS trade_volume FROM cur")

PORT_QUARANTINE_REPORT = _q_base("""
SELECT object_id, source_file, port_id, port_name, activity_date,
       concat_ws(',', CASE WHEN activity_date IS NULL THEN 'date_null' END,
                 CASE WHEN port_name IS NULL THEN 'port_name_null' END) AS reason
FROM typed WHERE activity_date IS NULL OR port_name IS NULL
""")

PORT_ACTIVITY_GAPS = _q_base("""
, active AS (SELECT DISTINCT port_id, activity_date FROM clean),
marked AS (SELECT port_id, activity_date AS d,
                  lag(activity_date) OVER (PARTITION BY port_id ORDER BY activity_date) AS prev,
                  lead(activity_date) OVER (PARTITION BY port_id ORDER BY activity_date) AS nxt FROM active),
runs AS (SELECT port_id, (SELECT lo FROM cal) AS gap_start, CAST(d - 1 AS DATE) AS gap_end FROM marked
         WHERE prev IS NULL AND d > (SELECT lo FROM cal)
         UNION ALL
         SELECT port_id, CAST(d + 1 AS DATE), CAST(nxt - 1 AS DATE) FROM marked WHERE nxt - d > 1
         UNION ALL
         SELECT port_id, CAST(d + 1 AS DATE), (SELECT hi FROM cal) FROM marked
         WHERE nxt IS NULL AND d < (SELECT hi FROM cal))
SELECT port_id, gap_start, gap_end, CAST(gap_end - gap_start + 1 AS INTEGER) AS gap_days FROM runs
""")

# Check SQL per report name.
PORTS_SQL = {
    "port_activity_gaps": PORT_ACTIVITY_GAPS,
    "port_quarantine_report": PORT_QUARANTINE_REPORT,
    "port_incremental_load": PORT_INCREMENTAL_LOAD,
    "port_stream_file_ingest": PORT_STREAM_FILE_INGEST,
    "port_stream_daily_calls": PORT_STREAM_DAILY_CALLS,
    "port_days_upsert": PORT_DAYS_UPSERT,
    "port_unpivot_long": PORT_UNPIVOT_LONG,
    "port_warehouse_build": PORT_WAREHOUSE_BUILD,
    "port_dimension_members": PORT_DIMENSION_MEMBERS,
    "port_fact_build": PORT_FACT_BUILD,
    "port_date_dimension": PORT_DATE_DIMENSION,
    "port_date_range_profile": PORT_DATE_RANGE_PROFILE,
    "port_null_counts": PORT_NULL_COUNTS,
    "port_constraint_violations": PORT_CONSTRAINT_VIOLATIONS,
    "port_duplicate_keys": PORT_DUPLICATE_KEYS,
    "port_name_collisions": PORT_NAME_COLLISIONS,
    "port_reconcile_totals": PORT_RECONCILE_TOTALS,
    "port_country_scope": PORT_COUNTRY_SCOPE,
    "port_name_scope": PORT_NAME_SCOPE,
    "port_rows_preview": PORT_ROWS_PREVIEW,
    "vessel_type_matrix": VESSEL_TYPE_MATRIX,
    "port_trade_summary": PORT_TRADE_SUMMARY,
    "country_trade_by_year": COUNTRY_TRADE_BY_YEAR,
    "container_share_by_month": CONTAINER_SHARE_BY_MONTH,
    "vessel_mix": VESSEL_MIX,
    "port_seasonality_matrix": PORT_SEASONALITY_MATRIX,
    "monthly_trade_balance": MONTHLY_TRADE_BALANCE,
    "top_ports_by_trade": TOP_PORTS_BY_TRADE,
    "port_freshness": PORT_FRESHNESS,
    "port_daily_trend": PORT_DAILY_TREND,
    "calls_rolling_7d_by_type": CALLS_ROLLING_7D_BY_TYPE,
    "port_calls_to_date": PORT_CALLS_TO_DATE,
    "port_trade_to_date": PORT_TRADE_TO_DATE,
    "trade_yoy_daily": TRADE_YOY_DAILY,
    "trade_ytd_yoy": TRADE_YTD_YOY,
    "trade_yoy_monthly": TRADE_YOY_MONTHLY,
    "port_kpis": PORT_KPIS,
    "port_data_through": PORT_DATA_THROUGH,
}
