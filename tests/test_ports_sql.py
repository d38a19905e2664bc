"""Every port report matches its check SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from dashlake.jobs import ports as jobs
from dashlake.plans.ports_sql import PORTS_SQL
from dashlake.streaming import port_stream

from .support import assert_same_rows

ORDERED = {"monthly_trade_balance"}


@pytest.mark.parametrize("name", sorted(PORTS_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_port_report_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    run = getattr(jobs, name, None) or getattr(port_stream, name)
    df = run(spark, data_dir)
    assert_same_rows(df, PORTS_SQL[name], data_dir, ordered=name in ORDERED)
