"""Slicers with non-default values, labels outside UTC, and replayed stream batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from dashlake.functions import calendar
from dashlake.plans.ports import selection_bounds
from dashlake.sources.sinks import append_new_keys


def test_time_labels_do_not_depend_on_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ '2020-03-29 01:30:00' AS t").select(
            calendar.time_text("t").alias("time"), calendar.year_month("t").alias("month")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.time, row.month) == ("01:30", "2020-03")


def test_quarter_without_a_year_ends_with_its_last_occurrence():
    lo = dt.date(2019, 1, 1)
    assert selection_bounds(lo, dt.date(2023, 2, 10), None, 2) == (lo, dt.date(2022, 6, 30))
    assert selection_bounds(lo, dt.date(2023, 8, 10), None, 2) == (lo, dt.date(2023, 6, 30))
    assert selection_bounds(lo, dt.date(2023, 5, 10), None, 2) == (lo, dt.date(2023, 5, 10))


def test_replayed_batch_returns_its_months_again(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lines")
    batch = spark.createDataFrame([(1, "2020-01"), (2, "2020-02")], "line_id long, at string")
    for _ in range(2):
        rows = append_new_keys(batch, path, ["line_id"], "month", F.col("at"))
        assert sorted((r.line_id, r.month) for r in rows.collect()) == [(1, "2020-01"), (2, "2020-02")]
