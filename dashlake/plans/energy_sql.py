"""Check SQL (DuckDB dialect) for the energy reports, over raw `grid_intervals`."""

from __future__ import annotations

CURRENT_INTERVALS = """
SELECT * FROM grid_intervals
QUALIFY row_number() OVER (PARTITION BY zone_id, interval_start ORDER BY published_at DESC) = 1
"""

_FUELS = ["gas", "coal", "nuclear", "wind", "hydro", "solar", "biomass", "imports", "other", "storage"]
_GROUP = {"gas": "Fossil", "coal": "Fossil", "nuclear": "ZeroCarbon", "wind": "ZeroCarbon",
          "hydro": "ZeroCarbon", "solar": "ZeroCarbon", "biomass": "LowCarbon",
          "imports": "Other", "other": "Other", "storage": "Other"}
_RENEWABLE = {"wind", "hydro", "solar"}

L = "coalesce(net_demand, 0)"
R = "coalesce(renewable, 0)"
MATCHED = f"least({L}, {R})"
RESIDUAL = f"greatest({L} - {R}, 0)"


def _with_cur(body: str, extra: str = "") -> str:
    return f"WITH cur AS ({CURRENT_INTERVALS}){extra}\n{body}"


def _div(a: str, b: str) -> str:
    return f"(({a}) / NULLIF({b}, 0))"


LONG = _with_cur("", ", long AS (" + " UNION ALL ".join(
    f"SELECT zone_id, interval_start, CAST(interval_start AS DATE) AS date, "
    f"CAST(hour(interval_start) * 2 + CASE WHEN minute(interval_start) >= 30 THEN 1 ELSE 0 END + 1 AS INTEGER) AS slot, "
    f"'{f}' AS fuel, {f} AS mw, {str(f in _RENEWABLE).upper()} AS is_renewable, '{_GROUP[f]}' AS carbon_group FROM cur"
    for f in _FUELS) + ")")

ENERGY_REVISION_UPSERT = _with_cur(
    "SELECT zone_id, interval_start, published_at, net_demand, generation, renewable, fossil, "
    + ", ".join(_FUELS) + ", carbon_intensity FROM cur")

FUEL_UNPIVOT_LONG = LONG + "SELECT * FROM long"

ENERGY_TOTALS_BY_ZONE = _with_cur(f"""
SELECT zone_id, load_mwh, generation_mwh, renewable_mwh, fossil_mwh, matched_mwh, residual_mwh,
       {_div('matched_mwh', 'load_mwh')} AS match_ratio, location_t, market_t,
       location_t - market_t AS avoided_t, avg_carbon_intensity,
       {_div('market_t', 'load_mwh')} AS emissions_intensity
FROM (SELECT zone_id, sum({L}) * 0.5 AS load_mwh, sum(generation) * 0.5 AS generation_mwh,
             sum({R}) * 0.5 AS renewable_mwh, sum(fossil) * 0.5 AS fossil_mwh,
             sum({MATCHED}) * 0.5 AS matched_mwh, sum({RESIDUAL}) * 0.5 AS residual_mwh,
             sum({L} * 0.5 * carbon_intensity) / 1000 AS location_t,
             sum({RESIDUAL} * 0.5 * carbon_intensity) / 1000 AS market_t,
             avg(carbon_intensity) AS avg_carbon_intensity
      FROM cur GROUP BY zone_id)
""")

ENERGY_DATE_RANGE_KPIS = _with_cur(f"""
SELECT zone_id, {_div('m', 'load_mwh')} AS match_ratio, load_mwh, renewable_mwh, market_t,
       {_div('market_t', 'load_mwh')} AS emissions_intensity
FROM (SELECT zone_id, sum({MATCHED}) * 0.5 AS m, sum({L}) * 0.5 AS load_mwh, sum({R}) * 0.5 AS renewable_mwh,
             sum({RESIDUAL} * 0.5 * carbon_intensity) / 1000 AS market_t
      FROM cur WHERE CAST(interval_start AS DATE) BETWEEN DATE '2020-03-01' AND DATE '2020-05-31'
      GROUP BY zone_id)
""")

MATCH_RESIDUAL_BY_DAY = _with_cur(f"""
SELECT zone_id, date, intervals, load_mwh, renewable_mwh, matched_mwh, residual_mwh,
       {_div('matched_mwh', 'load_mwh')} AS match_ratio
FROM (SELECT zone_id, CAST(interval_start AS DATE) AS date, count(*) AS intervals,
             sum({L}) * 0.5 AS load_mwh, sum({R}) * 0.5 AS renewable_mwh,
             sum({MATCHED}) * 0.5 AS matched_mwh, sum({RESIDUAL}) * 0.5 AS residual_mwh
      FROM cur GROUP BY 1, 2)
""")

EMISSIONS_BY_METHOD = _with_cur(f"""
SELECT zone_id, 'Location-based' AS method, sum({L} * 0.5 * carbon_intensity) / 1000 AS tco2 FROM cur GROUP BY zone_id
UNION ALL
SELECT zone_id, 'Market-based', sum({RESIDUAL} * 0.5 * carbon_intensity) / 1000 FROM cur GROUP BY zone_id
""")

ENERGY_BY_FUEL = LONG + "SELECT zone_id, fuel, sum(mw) AS total_mw, sum(mw) * 0.5 AS mwh FROM long GROUP BY 1, 2"

MONTHLY_ENERGY_SUMMARY = _with_cur(f"""
SELECT zone_id, year_month, load_mwh, {_div('m', 'load_mwh')} AS match_ratio, avg_carbon_intensity, market_t
FROM (SELECT zone_id, strftime(interval_start, '%Y-%m') AS year_month, sum({L}) * 0.5 AS load_mwh,
             sum({MATCHED}) * 0.5 AS m, avg(carbon_intensity) AS avg_carbon_intensity,
             sum({RESIDUAL} * 0.5 * carbon_intensity) / 1000 AS market_t
      FROM cur GROUP BY 1, 2)
""")

MONTHLY_FUEL_MIX = LONG + (
    "SELECT zone_id, strftime(interval_start, '%Y-%m') AS year_month, fuel, sum(mw) * 0.5 AS mwh "
    "FROM long GROUP BY 1, 2, 3")

CARBON_GROUP_SHARE = LONG + f"""
SELECT zone_id, carbon_group, mwh, {_div('mwh', 'sum(mwh) OVER (PARTITION BY zone_id)')} AS share
FROM (SELECT zone_id, carbon_group, sum(mw) * 0.5 AS mwh FROM long GROUP BY 1, 2)
"""

RENEWABLE_FLAG_SHARE = LONG + f"""
SELECT zone_id, year_month, is_renewable, mwh,
       {_div('mwh', 'sum(mwh) OVER (PARTITION BY zone_id, year_month)')} AS share
FROM (SELECT zone_id, strftime(interval_start, '%Y-%m') AS year_month, is_renewable, sum(mw) * 0.5 AS mwh
      FROM long GROUP BY 1, 2, 3)
"""

MATCH_HEATMAP = _with_cur(f"""
SELECT zone_id, CAST(interval_start AS DATE) AS date, strftime(interval_start, '%H:%M') AS time_text,
       {_div(f'sum({MATCHED}) * 0.5', f'sum({L}) * 0.5')} AS match_ratio
FROM cur WHERE strftime(interval_start, '%Y-%m') = '2020-01' GROUP BY 1, 2, 3
""")

INTRADAY_MATCH_PROFILE = _with_cur(f"""
SELECT zone_id, strftime(interval_start, '%H:%M') AS time_text,
       {_div(f'sum({MATCHED})', f'sum({L})')} AS match_ratio
FROM cur GROUP BY 1, 2
""")

INTERVAL_LOAD_VS_RENEWABLE = _with_cur(f"""
SELECT zone_id, interval_start, {L} AS load_mw, {R} AS renewable_mw,
       {_div(MATCHED, L)} AS match_ratio, carbon_intensity FROM cur
""")

CONTRACT_COVERAGE_SCENARIOS = _with_cur(f"""
SELECT zone_id, percent, ratio AS contract_match_ratio, market AS contract_market_t,
       market - max(CASE WHEN percent = 100 THEN market END) OVER (PARTITION BY zone_id) AS emissions_delta_t,
       (ratio - max(CASE WHEN percent = 100 THEN ratio END) OVER (PARTITION BY zone_id)) * 100 AS uplift_pp
FROM (SELECT zone_id, CAST(p AS INTEGER) AS percent,
             {_div(f'sum(least({L} * 100, {R} * p)) / 100', f'sum({L})')} AS ratio,
             sum(greatest({L} * 100 - {R} * p, 0) * carbon_intensity) * 0.5 / 100 / 1000 AS market
      FROM cur, (SELECT unnest(range(0, 121, 10)) AS p) GROUP BY zone_id, p)
""")

ENERGY_LABEL = LONG + f"""
, kpi AS (SELECT zone_id, CAST(year(interval_start) AS INTEGER) AS year,
                 {_div(f'sum({MATCHED}) * 0.5', f'sum({L}) * 0.5')} AS match_ratio,
                 sum({L}) * 0.5 AS load_mwh, sum({R}) * 0.5 AS renewable_mwh,
                 sum({RESIDUAL} * 0.5 * carbon_intensity) / 1000 AS market_t,
                 sum({L} * 0.5 * carbon_intensity) / 1000 - sum({RESIDUAL} * 0.5 * carbon_intensity) / 1000 AS avoided_t
          FROM cur GROUP BY 1, 2),
  fuel AS (SELECT zone_id, CAST(year(interval_start) AS INTEGER) AS year, fuel, sum(mw) * 0.5 AS fuel_mwh
           FROM long GROUP BY 1, 2, 3)
SELECT k.zone_id, k.year, f.fuel, k.match_ratio, k.load_mwh, k.renewable_mwh, k.market_t, k.avoided_t,
       f.fuel_mwh, {_div('f.fuel_mwh', 'sum(f.fuel_mwh) OVER (PARTITION BY f.zone_id, f.year)')} AS fuel_share
FROM kpi k JOIN fuel f ON k.zone_id = f.zone_id AND k.year = f.year
"""

FUEL_RANK_BY_MONTH = LONG + """
SELECT zone_id, year_month, fuel, mwh,
       CAST(rank() OVER (PARTITION BY zone_id, year_month ORDER BY mwh DESC NULLS LAST) AS INTEGER) AS fuel_rank
FROM (SELECT zone_id, strftime(interval_start, '%Y-%m') AS year_month, fuel, sum(mw) * 0.5 AS mwh
      FROM long GROUP BY 1, 2, 3)
"""

WORST_DAYS_BY_RESIDUAL = _with_cur(f"""
SELECT zone_id, rank, date, residual_mwh FROM (
  SELECT zone_id, date, residual_mwh,
         CAST(row_number() OVER (PARTITION BY zone_id ORDER BY residual_mwh DESC NULLS LAST, date) AS INTEGER) AS rank
  FROM (SELECT zone_id, CAST(interval_start AS DATE) AS date, sum({RESIDUAL}) * 0.5 AS residual_mwh
        FROM cur GROUP BY 1, 2))
WHERE rank <= 10
""")

WORST_DAYS_BY_MARKET_EMISSIONS = _with_cur(f"""
SELECT zone_id, rank, date, market_t FROM (
  SELECT zone_id, date, market_t,
         CAST(row_number() OVER (PARTITION BY zone_id ORDER BY market_t DESC NULLS LAST, date) AS INTEGER) AS rank
  FROM (SELECT zone_id, CAST(interval_start AS DATE) AS date,
               sum({RESIDUAL} * 0.5 * carbon_intensity) / 1000 AS market_t
        FROM cur GROUP BY 1, 2))
WHERE rank <= 10
""")

INTERVAL_COMPLETENESS = _with_cur("""
SELECT c.zone_id, c.date, CAST(coalesce(d.intervals, 0) AS BIGINT) AS intervals,
       CAST(coalesce(d.slots, 0) AS BIGINT) AS distinct_slots,
       CAST(48 - coalesce(d.slots, 0) AS BIGINT) AS missing_slots
FROM (SELECT zone_id, CAST(unnest(generate_series(min(CAST(interval_start AS DATE)),
                                                 max(CAST(interval_start AS DATE)), INTERVAL 1 DAY)) AS DATE) AS date
      FROM cur GROUP BY zone_id) c
LEFT JOIN (SELECT zone_id, CAST(interval_start AS DATE) AS date, count(*) AS intervals,
                  count(DISTINCT hour(interval_start) * 2 + CASE WHEN minute(interval_start) >= 30 THEN 1 ELSE 0 END) AS slots
           FROM cur GROUP BY 1, 2) d ON c.zone_id = d.zone_id AND c.date = d.date
WHERE coalesce(d.slots, 0) <> 48
""")

_FUEL_SUM = ("CASE WHEN coalesce(" + ", ".join(_FUELS) + ") IS NULL THEN NULL ELSE "
             + " + ".join(f"coalesce({f}, 0)" for f in _FUELS) + " END")

GENERATION_RECONCILIATION = _with_cur(f"""
SELECT zone_id, interval_start, generation, fuel_sum, generation - fuel_sum AS difference
FROM (SELECT zone_id, interval_start, generation, {_FUEL_SUM} AS fuel_sum FROM cur)
WHERE generation IS NULL OR fuel_sum IS NULL OR abs(generation - fuel_sum) > 1.0
""")

_SEASON = ("CASE WHEN month(interval_start) IN (12, 1, 2) THEN 'Winter' WHEN month(interval_start) IN (3, 4, 5) "
           "THEN 'Spring' WHEN month(interval_start) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END")

SEASONAL_MATCH_PROFILE = _with_cur(f"""
SELECT zone_id, season, is_weekend, load_mwh, residual_mwh, {_div('m', 'load_mwh')} AS match_ratio
FROM (SELECT zone_id, {_SEASON} AS season, isodow(interval_start) >= 6 AS is_weekend,
             sum({L}) * 0.5 AS load_mwh, sum({RESIDUAL}) * 0.5 AS residual_mwh, sum({MATCHED}) * 0.5 AS m
      FROM cur GROUP BY 1, 2, 3)
""")

ENERGY_CALENDAR = _with_cur("""
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month_no,
       monthname(date) AS month, strftime(date, '%Y-%m') AS year_month,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(weekofyear(date) AS INTEGER) AS week,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) AS INTEGER) AS day_of_week_no,
       dayname(date) AS day_name, isodow(date) >= 6 AS is_weekend,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season
FROM (SELECT CAST(unnest(generate_series(min(CAST(interval_start AS DATE)), max(CAST(interval_start AS DATE)),
                                         INTERVAL 1 DAY)) AS DATE) AS date FROM cur)
""")

ENERGY_MODEL_BUILD = _with_cur("""
SELECT zone_id, interval_start, CAST(interval_start AS DATE) AS date, strftime(interval_start, '%H:%M') AS time_text,
       CAST(hour(interval_start) * 2 + CASE WHEN minute(interval_start) >= 30 THEN 1 ELSE 0 END + 1 AS INTEGER) AS slot,
       net_demand, generation, renewable, fossil, carbon_intensity
FROM cur
""")

ENERGY_STREAM_INGEST = _with_cur(
    "SELECT zone_id, interval_start, published_at, net_demand, renewable, generation, carbon_intensity FROM cur")

ENERGY_STREAM_DAILY_MATCH = _with_cur(f"""
SELECT zone_id, date, load_mwh, matched_mwh, residual_mwh, {_div('matched_mwh', 'load_mwh')} AS match_ratio
FROM (SELECT zone_id, CAST(interval_start AS DATE) AS date, sum({L}) * 0.5 AS load_mwh,
             sum({MATCHED}) * 0.5 AS matched_mwh, sum({RESIDUAL}) * 0.5 AS residual_mwh
      FROM cur GROUP BY 1, 2)
""")

ENERGY_KPIS_BY_YEAR = _with_cur(f"""
SELECT zone_id, year, {_div('m', 'load_mwh')} AS match_ratio, load_mwh, renewable_mwh, market_t,
       {_div('market_t', 'load_mwh')} AS emissions_intensity
FROM (SELECT zone_id, year(interval_start) AS year, sum({MATCHED}) * 0.5 AS m, sum({L}) * 0.5 AS load_mwh,
             sum({R}) * 0.5 AS renewable_mwh, sum({RESIDUAL} * 0.5 * carbon_intensity) / 1000 AS market_t
      FROM cur GROUP BY 1, 2)
""")

_FIRST_AND_CURRENT = """
WITH both_states AS (
    SELECT DISTINCT ON (zone_id, interval_start) zone_id, interval_start, 'first' AS state, net_demand, renewable, carbon_intensity
    FROM grid_intervals ORDER BY zone_id, interval_start, published_at
), latest AS (
    SELECT DISTINCT ON (zone_id, interval_start) zone_id, interval_start, net_demand, renewable, carbon_intensity
    FROM grid_intervals ORDER BY zone_id, interval_start, published_at DESC
)
"""


def _month_of(rows: str, name: str) -> str:
    return f"""(SELECT zone_id, strftime(interval_start, '%Y-%m') AS year_month,
        {_div(f"sum({MATCHED})", f"sum({L})")} AS {name}_match_ratio,
        sum({RESIDUAL} * 0.5 * carbon_intensity) / 1000 AS {name}_market_t FROM {rows} GROUP BY 1, 2)"""


ENERGY_RESTATEMENT_BY_MONTH = f"""{_FIRST_AND_CURRENT}
SELECT zone_id, year_month, intervals, restated_intervals, first_match_ratio, current_match_ratio, first_market_t, current_market_t
FROM (SELECT f.zone_id, strftime(f.interval_start, '%Y-%m') AS year_month, count(*) AS intervals,
             count(*) FILTER (WHERE f.net_demand IS DISTINCT FROM l.net_demand OR f.renewable IS DISTINCT FROM l.renewable
                              OR f.carbon_intensity IS DISTINCT FROM l.carbon_intensity) AS restated_intervals
      FROM both_states f JOIN latest l ON f.zone_id = l.zone_id AND f.interval_start = l.interval_start GROUP BY 1, 2)
JOIN {_month_of("both_states", "first")} USING (zone_id, year_month)
JOIN {_month_of("latest", "current")} USING (zone_id, year_month)
"""


def _filled(c: str) -> str:
    """The value on the line between the nearest known readings of column `c`."""
    return (f"coalesce({c}, v0_{c} + (v1_{c} - v0_{c}) * (epoch(t) - epoch(t0_{c})) / (epoch(t1_{c}) - epoch(t0_{c})), "
            f"v0_{c}, v1_{c}) AS {c}")


_GAP_COLUMNS = ["net_demand", "generation", "renewable", "fossil", "carbon_intensity"]
_NEAREST = ", ".join(
    f"last_value(CASE WHEN {c} IS NOT NULL THEN t END IGNORE NULLS) OVER before AS t0_{c}, last_value({c} IGNORE NULLS) OVER before AS v0_{c}, "
    f"first_value(CASE WHEN {c} IS NOT NULL THEN t END IGNORE NULLS) OVER after AS t1_{c}, first_value({c} IGNORE NULLS) OVER after AS v1_{c}"
    for c in _GAP_COLUMNS)
ENERGY_GAP_FILL = _with_cur(f"""
SELECT zone_id, t AS interval_start, {", ".join(map(_filled, _GAP_COLUMNS))}, published AS is_published,
       {" OR ".join(f"({c} IS NULL AND coalesce(v0_{c}, v1_{c}) IS NOT NULL)" for c in _GAP_COLUMNS)} AS is_estimated
FROM (SELECT *, {_NEAREST} FROM (
        SELECT s.zone_id, s.t, g.interval_start IS NOT NULL AS published, {", ".join("g." + c for c in _GAP_COLUMNS)}
        FROM (SELECT zone_id, unnest(generate_series(min(interval_start), max(interval_start), INTERVAL 30 MINUTE)) AS t
              FROM cur GROUP BY zone_id) s LEFT JOIN cur g ON g.zone_id = s.zone_id AND g.interval_start = s.t)
      WINDOW before AS (PARTITION BY zone_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             after AS (PARTITION BY zone_id ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
""")

# Check SQL per report name.
ENERGY_SQL = {
    "energy_kpis_by_year": ENERGY_KPIS_BY_YEAR,
    "energy_stream_ingest": ENERGY_STREAM_INGEST,
    "energy_stream_daily_match": ENERGY_STREAM_DAILY_MATCH,
    "energy_revision_upsert": ENERGY_REVISION_UPSERT,
    "energy_calendar": ENERGY_CALENDAR,
    "fuel_unpivot_long": FUEL_UNPIVOT_LONG,
    "energy_totals_by_zone": ENERGY_TOTALS_BY_ZONE,
    "energy_date_range_kpis": ENERGY_DATE_RANGE_KPIS,
    "match_residual_by_day": MATCH_RESIDUAL_BY_DAY,
    "emissions_by_method": EMISSIONS_BY_METHOD,
    "energy_by_fuel": ENERGY_BY_FUEL,
    "monthly_energy_summary": MONTHLY_ENERGY_SUMMARY,
    "monthly_fuel_mix": MONTHLY_FUEL_MIX,
    "carbon_group_share": CARBON_GROUP_SHARE,
    "renewable_flag_share": RENEWABLE_FLAG_SHARE,
    "match_heatmap": MATCH_HEATMAP,
    "intraday_match_profile": INTRADAY_MATCH_PROFILE,
    "interval_load_vs_renewable": INTERVAL_LOAD_VS_RENEWABLE,
    "contract_coverage_scenarios": CONTRACT_COVERAGE_SCENARIOS,
    "energy_label": ENERGY_LABEL,
    "fuel_rank_by_month": FUEL_RANK_BY_MONTH,
    "worst_days_by_residual": WORST_DAYS_BY_RESIDUAL,
    "worst_days_by_market_emissions": WORST_DAYS_BY_MARKET_EMISSIONS,
    "interval_completeness": INTERVAL_COMPLETENESS,
    "generation_reconciliation": GENERATION_RECONCILIATION,
    "seasonal_match_profile": SEASONAL_MATCH_PROFILE,
    "energy_model_build": ENERGY_MODEL_BUILD,
    "energy_restatement_by_month": ENERGY_RESTATEMENT_BY_MONTH,
    "energy_gap_fill": ENERGY_GAP_FILL,
}
