"""Indicator properties on generated series, against the same definitions
worked out bar by bar, with blocks small enough that every ticker is split over
several tasks."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import series
from tickwise.operators import indicators as I


def smoothed(values: list[float], span: int) -> list[float]:
    """Each value moves the level by 2 / (span + 1) of its distance to it."""
    levels = values[:1]
    for value in values[1:]:
        levels.append(levels[-1] + (value - levels[-1]) * 2 / (span + 1))
    return levels


def by_hand(closes: list[float]) -> pd.DataFrame:
    """The indicators of each bar, worked out from the bars its definition names."""
    moves = [0.0] + [after - before for before, after in zip(closes, closes[1:], strict=False)]
    macd = [a - b for a, b in zip(smoothed(closes, 12), smoothed(closes, 26), strict=True)]
    rows = []
    for i, (line, signal) in enumerate(zip(macd, smoothed(macd, 9), strict=True)):
        row = {"macd": line, "signal": signal}
        if i >= 13:
            rises = sum(m for m in moves[i - 13:i + 1] if m > 0)
            falls = -sum(m for m in moves[i - 13:i + 1] if m < 0)
            row["rsi"] = 100 * rises / (rises + falls) if rises or falls else math.nan
        if i >= 19:
            middle, spread = statistics.mean(closes[i - 19:i + 1]), statistics.stdev(closes[i - 19:i + 1])
            row |= {"middle": middle, "upper": middle + 2 * spread, "lower": middle - 2 * spread}
        rows.append(row)
    return pd.DataFrame(rows, columns=["rsi", "macd", "signal", "upper", "middle", "lower"])


prices = st.lists(st.one_of(st.floats(1, 1000, allow_nan=False), st.sampled_from([50.0])), min_size=1, max_size=160)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(closes=prices, block=st.sampled_from([5, 17, 64]))
def test_indicators_match_direct_definition(spark, closes, block):
    got = (I.add_indicators(series(spark, closes), {"rsi", "macd", "bands"}, max_block_rows=block)
           .orderBy("n").toPandas())
    want = by_hand(closes)
    assert len(got) == len(closes)
    for c in ["rsi", "macd", "signal", "upper", "middle", "lower"]:
        a, b = got[c].to_numpy(dtype=float), want[c].to_numpy(dtype=float)
        assert np.array_equal(np.isnan(a), np.isnan(b)), c
        ok = ~np.isnan(a)
        assert np.allclose(a[ok], b[ok], rtol=1e-7, atol=1e-6), c
    r = got["rsi"].dropna()
    assert ((r >= 0) & (r <= 100)).all()
    bands = got.dropna(subset=["upper"])
    assert ((bands["lower"] <= bands["middle"] + 1e-9) & (bands["middle"] <= bands["upper"] + 1e-9)).all()


def test_later_bars_never_change_earlier_values(spark):
    closes = list(np.linspace(10, 30, 80) + np.sin(np.arange(80)))
    full = I.add_indicators(series(spark, closes), {"rsi", "macd", "bands"}).orderBy("n").toPandas()
    cut = I.add_indicators(series(spark, closes[:50]), {"rsi", "macd", "bands"}).orderBy("n").toPandas()
    for c in ["rsi", "macd", "signal", "upper"]:
        assert np.allclose(full[c][:50].to_numpy(dtype=float), cut[c].to_numpy(dtype=float), equal_nan=True)


def test_other_tickers_do_not_matter(spark):
    a = series(spark, [float(x) for x in range(1, 60)], "A")
    b = series(spark, [float(x % 7) + 1 for x in range(90)], "B")
    alone = I.add_indicators(a, {"rsi", "macd"}).orderBy("n").toPandas()
    both = I.add_indicators(a.unionByName(b), {"rsi", "macd"}, max_block_rows=8).where("ticker = 'A'") \
        .orderBy("n").toPandas()
    assert np.allclose(alone["macd"], both["macd"], atol=1e-9)
    assert np.allclose(alone["rsi"].to_numpy(dtype=float), both["rsi"].to_numpy(dtype=float), equal_nan=True)


def test_ema_spans_of_very_different_lengths(spark):
    closes = [100 + (i * 7919 % 101) / 10 for i in range(9000)]
    got = I.add_indicators(series(spark, closes), {"ema", "macd"}, ema_spans=(12, 200), macd_spans=(5, 100, 9)).toPandas()
    got = got.sort_values("n").reset_index(drop=True)
    ema = {span: np.array(smoothed(closes, span)) for span in (5, 12, 100, 200)}
    macd = ema[5] - ema[100]
    for name, want in {"ema_12": ema[12], "ema_200": ema[200], "macd": macd,
                       "signal": np.array(smoothed(list(macd), 9))}.items():
        assert (got[name] - want).abs().max() < 1e-9, name
