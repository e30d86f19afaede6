"""Plan shape: no window orders a whole ticker's rows in one partition.

Row-level windows must be keyed by (ticker, bucket) or (ticker, block);
a window keyed by the ticker alone may only order per-bucket summaries.
"""

from __future__ import annotations

import os
import re

import pytest

from tickwise.plans import history, market

SPEC = re.compile(r"windowspecdefinition\(([^)]*?)(?:, specifiedwindowframe|\))")


def window_specs(df) -> set[str]:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return {re.sub(r"#\d+L?", "", s) for s in SPEC.findall(plan)}


@pytest.mark.parametrize("job", [history.indicator_series, history.technical_snapshot, history.chart_series,
                                 history.last_n_bars, market.price_move_alerts, market.quote_board,
                                 market.realtime_alerts, market.history_for_request])
def test_no_whole_ticker_row_windows(spark, data_dir, job):
    specs = window_specs(job(spark, os.path.join(data_dir, "sf0.001")))
    for spec in specs:
        parts = [p.strip() for p in spec.split(",")]
        keys = [p for p in parts if "ASC" not in p and "DESC" not in p]
        orders = [p for p in parts if "ASC" in p or "DESC" in p]
        if keys == ["ticker"] and orders:
            assert all(o.startswith("_bkt") for o in orders), spec
