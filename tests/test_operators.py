"""Generic operators on small hand-made frames."""

from __future__ import annotations

import datetime as dt

from dashlake.operators.dedup import latest_per_key
from dashlake.operators.time_intelligence import fill_calendar, value_one_year_earlier

D = dt.date


def test_fill_calendar_days_with_gaps_and_ends(spark):
    rows = spark.createDataFrame(
        [("a", D(2020, 1, 3), 1), ("a", D(2020, 1, 5), 2), ("b", D(2020, 1, 2), 7), (None, D(2020, 1, 4), 9)],
        "k string, d date, v int")
    got = sorted((r.k or "", r.d.day, r.v) for r in fill_calendar(rows, ["k"], "d", D(2020, 1, 1), D(2020, 1, 6)).collect())
    expected = []
    for k, present in (("a", {3: 1, 5: 2}), ("b", {2: 7}), ("", {4: 9})):
        expected += [(k, day, present.get(day)) for day in range(1, 7)]
    assert got == sorted(expected)


def test_fill_calendar_own_span_and_months(spark):
    rows = spark.createDataFrame([("z", D(2020, 1, 1), 1.0), ("z", D(2020, 4, 1), 2.0)], "k string, m date, v double")
    months = [(r.m.month, r.v) for r in fill_calendar(rows, ["k"], "m", unit="month").orderBy("m").collect()]
    assert months == [(1, 1.0), (2, None), (3, None), (4, 2.0)]


def test_value_one_year_earlier_leap_day(spark):
    days = spark.createDataFrame(
        [("p", D(2019, 2, 28), 5.0), ("p", D(2020, 2, 28), 6.0), ("p", D(2020, 2, 29), 7.0), ("p", D(2021, 2, 28), 8.0)],
        "k string, d date, v double")
    full = fill_calendar(days, ["k"], "d", D(2019, 2, 28), D(2021, 3, 1))
    prior = {str(r.d): r.p for r in full.withColumn("p", value_one_year_earlier("v", ["k"], "d")).collect()}
    assert prior["2020-02-28"] == 5.0 and prior["2020-02-29"] == 5.0 and prior["2021-02-28"] == 6.0
    assert prior["2019-03-01"] is None


def test_latest_per_key_is_order_free_and_keeps_null_keys(spark):
    rows = [("x", 1, "old"), ("x", 3, "new"), ("x", 2, "mid"), (None, 1, "n1"), (None, 2, "n2")]
    a = spark.createDataFrame(rows, "k string, t int, v string")
    b = spark.createDataFrame(list(reversed(rows)), "k string, t int, v string").repartition(3)
    for df in (a, b):
        got = {r.k: r.v for r in latest_per_key(df, ["k"], ["t"]).collect()}
        assert got == {"x": "new", None: "n2"}
