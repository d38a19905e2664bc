"""Every sales report matches its check SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from dashlake.jobs import sales as jobs
from dashlake.plans.sales_sql import SALES_SQL
from dashlake.streaming import sales_stream

from .support import assert_same_rows

ORDERED = {"orders_by_month"}


@pytest.mark.parametrize("name", sorted(SALES_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_sales_report_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    run = getattr(jobs, name, None) or getattr(sales_stream, name)
    df = run(spark, data_dir)
    assert_same_rows(df, SALES_SQL[name], data_dir, ordered=name in ORDERED)
