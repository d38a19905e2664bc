"""Every energy report matches its check SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from dashlake.jobs import energy as jobs
from dashlake.plans.energy_sql import ENERGY_SQL
from dashlake.streaming import energy_stream

from .support import assert_same_rows


@pytest.mark.parametrize("name", sorted(ENERGY_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_energy_report_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    run = getattr(jobs, name, None) or getattr(energy_stream, name)
    df = run(spark, data_dir)
    assert_same_rows(df, ENERGY_SQL[name], data_dir)
