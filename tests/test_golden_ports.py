"""Port reports on one hand-made port with known answers, plus dirty raw values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dashlake.plans import ports

DAYS = {
    # date: (container calls, tanker calls, container import, tanker import, container export, tanker export)
    "2020-02-28": (2, 1, 60, 20, 10, 10),
    "2020-02-29": (1, 0, 30, 0, 20, 0),
    "2021-02-28": (3, 1, 90, 30, 50, 10),
    "2021-03-01": (0, 2, 0, 40, 0, 20),
}


def _raw(date, port_id, name, iso, values, object_id, source_file, country="Atlantis"):
    cc, tc, ci, ti, ce, te = values
    row = {c: "0" for c in ports.RAW_COLUMNS}
    row.update({
        "date": date, "year": date[:4], "month": date[5:7], "day": date[8:10], "portid": port_id,
        "portname": name, "country": country, "ISO3": iso,
        "portcalls_container": str(cc), "portcalls_tanker": str(tc), "portcalls_cargo": str(cc),
        "portcalls": str(cc + tc),
        "import_container": str(ci), "import_tanker": str(ti), "import_cargo": str(ci), "import": str(ci + ti),
        "export_container": str(ce), "export_tanker": str(te), "export_cargo": str(ce), "export": str(ce + te),
        "ObjectId": object_id, "source_file": source_file,
    })
    return tuple(row[c] for c in ports.RAW_COLUMNS)


def _schema():
    return ", ".join(f"`{c}` string" for c in ports.RAW_COLUMNS)


@pytest.fixture(scope="module")
def current(spark):
    rows = [_raw(d, "port7", "  Harbour Town ", "ATL", v, str(i), f"ports_{d[:7]}.csv")
            for i, (d, v) in enumerate(DAYS.items())]
    # A made-up earlier delivery of a day, replaced by the later monthly file above.
    rows.append(_raw("2021-02-28", "port7", "HARBOUR TOWN", "ATL", (9, 9, 9, 9, 9, 9), "99", "ports_2021-01.csv"))
    raw = spark.createDataFrame(rows, _schema())
    clean = ports.clean_port_rows(ports.typed_port_rows(raw))
    return ports.current_port_days(clean).cache()


LO, HI = dt.date(2020, 2, 28), dt.date(2021, 3, 1)


def test_calendar_and_fact_sizes(spark, current):
    assert (HI - LO).days + 1 == 368
    dim = ports.port_dimension_members(current)
    assert ports.port_fact(current, dim).count() == 28
    # The replaced delivery's spelling is not among the current rows.
    assert dim.first().port_name == "Harbour Town"


def test_type_all_totals(current):
    m = {r.vessel_type: r for r in ports.vessel_type_matrix(current).collect()}
    a = m["All"]
    assert (a.port_calls, a.import_volume, a.export_volume, a.trade_volume, a.trade_balance) == (
        10, 270, 120, 390, -150)
    assert a.tons_per_call == pytest.approx(39)
    # Stored totals sit next to their parts, so summing every type counts calls more than once.
    assert sum(r.port_calls for r in m.values()) == 26


def test_container_share(current):
    total = current.agg(F.sum("portcalls_container"), F.sum(
        ports.sum_ignoring_nulls([f"portcalls{s}" for _, s, _ in ports.REAL_TYPES]))).first()
    assert total[0] / total[1] == pytest.approx(0.6)


def test_rolling_and_to_date(current):
    trend = {str(r.date): r for r in ports.port_daily_trend(current, LO, HI).collect()}
    assert len(trend) == 368
    assert trend["2020-03-06"].calls_7d == 1
    assert trend["2020-03-07"].calls_7d is None
    assert trend["2021-03-01"].calls_7d == 6
    td = {str(r.date): r for r in ports.port_calls_to_date(current, LO, HI).collect()}
    assert (td["2021-03-01"].calls_mtd, td["2021-03-01"].calls_ytd) == (2, 6)
    assert td["2020-12-31"].calls_ytd == 4


def test_year_over_year(current):
    ytd = {str(r.date): r for r in ports.trade_ytd_yoy(current, LO, HI).collect()}
    assert ytd["2021-03-01"].trade_ytd == 240
    assert ytd["2021-03-01"].ytd_growth == pytest.approx(0.6)
    daily = {str(r.date): r for r in ports.trade_yoy_daily(current, LO, HI).collect()}
    assert daily["2021-02-28"].yoy_growth == pytest.approx(0.8)
    assert daily["2021-03-01"].yoy_growth is None
    monthly = {r.year_month: r for r in ports.trade_yoy_monthly(current, LO, HI).collect()}
    assert monthly["2021-02"].yoy_growth == pytest.approx(0.2)


def test_kpis_under_slicers(current):
    r = ports.port_kpis(current, LO, HI, year=2021, quarter=1).first()
    assert (r.port_calls, r.trade_volume) == (6, 240)
    assert r.trade_ytd_growth == pytest.approx(0.6)
    c = ports.port_kpis(current, LO, HI, vessel_type="Container").first()
    assert c.port_calls == 6


def test_dirty_values(spark):
    base = dict(zip(ports.RAW_COLUMNS, _raw("2020-01-01", "p1", "X", "GBR", (0,) * 6, "1", "f.csv")))
    cases = [
        {"portname": "  Padded  ", "portcalls": " 7 "},
        {"portname": "   ", "portcalls": "3.7"},
        {"date": "junk", "portcalls": ""},
        {"date": "2020/01/02", "portcalls": "n/a", "ISO3": "GBRX"},
        {"ISO3": None, "country": "uk", "import": "1e3"},
        # Made-up impossible calendar day.
        {"date": "2019-02-30"},
    ]
    rows = [tuple({**base, **case}.get(c) for c in ports.RAW_COLUMNS) for case in cases]
    typed = ports.typed_port_rows(spark.createDataFrame(rows, _schema())).collect()
    assert typed[0].port_name == "Padded" and typed[0].portcalls == 7
    assert typed[1].port_name is None and typed[1].portcalls is None
    assert typed[2].activity_date is None and typed[2].portcalls is None
    assert typed[3].activity_date == dt.date(2020, 1, 2) and typed[3].portcalls is None and typed[3].iso3 == "GBR"
    assert typed[4].iso3 is None and typed[4]["import"] == 1000.0
    assert typed[5].activity_date is None
    df = spark.createDataFrame(rows, _schema())
    typed_df = ports.typed_port_rows(df)
    assert ports.port_country_scope(ports.clean_port_rows(typed_df)).count() == 3
    assert ports.port_name_scope(ports.clean_port_rows(typed_df), name_part="pad", ids=[]).count() == 1
    reasons = [r.reasons for r in ports.port_constraint_violations(typed_df).collect()]
    assert sorted(reasons) == ["date_null", "date_null", "port_name_null"]


def test_all_null_measures_keep_seven_rows(spark):
    row = {c: None for c in ports.RAW_COLUMNS}
    row.update(date="2020-01-01", portid="p9", portname="Empty", ObjectId="1", source_file="f.csv")
    raw = spark.createDataFrame([tuple(row[c] for c in ports.RAW_COLUMNS)], _schema())
    cur = ports.current_port_days(ports.clean_port_rows(ports.typed_port_rows(raw)))
    assert ports.port_unpivot_long(cur).count() == 7


def test_freshness_counts_the_fact(spark, current):
    fact = ports.port_fact(current, ports.port_dimension_members(current))
    dates = ports.port_date_dimension(current.select("activity_date"))
    found = ports.port_freshness(fact, dates).first()
    assert (found.fact_rows, found.port_days) == (28, 4)
    # A fact that lost the rows of one vessel type shows it.
    short = ports.port_freshness(fact.where("vessel_type_key <> 3"), dates).first()
    assert (short.fact_rows, short.port_days) == (24, 4)


def test_fact_with_a_port_missing_from_its_dimension_fails(spark, current, tmp_path):
    from dashlake.jobs.ports import write_port_fact

    dim = ports.port_dimension_members(current)
    dates, types = ports.port_date_dimension(current), ports.vessel_type_dimension(spark)
    assert write_port_fact(current, dim, dates, types, str(tmp_path / "whole")).count() == 28
    with pytest.raises(ValueError, match="port_key"):
        write_port_fact(current, dim.where("port_key > 1"), dates, types, str(tmp_path / "port"))
    with pytest.raises(ValueError, match="vessel_type_key"):
        write_port_fact(current, dim, dates, types.where("vessel_type_key < 7"), str(tmp_path / "type"))


def test_rows_numbered_across_partitions(spark):
    from dashlake.operators.ranking import number_rows

    rows = spark.range(0, 1000, 1, 7).select(F.when(F.col("id") > 0, 1000 - F.col("id")).alias("k"))
    found = number_rows(rows, [F.col("k").asc_nulls_last()], "n", after=5)
    assert sorted((r.n, r.k) for r in found.collect()) == [(k + 5, k) for k in range(1, 1000)] + [(1005, None)]
    assert number_rows(rows.where("k < 0"), [F.col("k")], "n").count() == 0


def test_activity_gaps(spark):
    d = dt.date
    rows = spark.createDataFrame(
        [("p1", d(2020, 1, 3)), ("p1", d(2020, 1, 5)), ("p1", d(2020, 1, 5)), ("p2", d(2020, 1, 1)),
         ("p2", d(2020, 1, 7)), (None, d(2020, 1, 4))], "port_id string, activity_date date")
    gaps = sorted((r.port_id or "", r.gap_start.day, r.gap_end.day, r.gap_days)
                  for r in ports.port_activity_gaps(rows, d(2020, 1, 1), d(2020, 1, 7)).collect())
    assert gaps == [("", 1, 3, 3), ("", 5, 7, 3), ("p1", 1, 2, 2), ("p1", 4, 4, 1), ("p1", 6, 7, 2),
                    ("p2", 2, 6, 5)]


def test_revision_audit(spark):
    def delivery(file, object_id, calls, tons):
        row = {c: None for c in ports.RAW_COLUMNS}
        row.update({"date": "2020-01-01", "portname": "Alpha", "ObjectId": object_id, "source_file": file,
                    "portcalls": calls, "import": tons})
        return tuple(row[c] for c in ports.RAW_COLUMNS)

    # Made-up deliveries of one port-day without a port id; the second file repeats a row.
    raw = spark.createDataFrame([delivery("b.csv", "10", "3", None), delivery("a.csv", "1", "2", "5"),
                                 delivery("b.csv", "9", "2", "5"), delivery("b.csv", "9", "2", "5")], _schema())
    found = ports.port_revision_audit(ports.clean_port_rows(ports.typed_port_rows(raw))).drop("port_id", "activity_date")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("import", "10", 5.0, None, None, "b.csv", "b.csv"), ("portcalls", "10", 2.0, 3.0, 3.0, "b.csv", "b.csv")]
