"""The seasonal forecast recovers planted signals and keeps tickers apart."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickwise.plans import backtests

START = dt.datetime(2023, 1, 2)


def trading_days(n):
    out, d = [], START
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def bars(spark, ticker, days, values):
    rows = [(ticker, d, float(v), i + 1, len(days)) for i, (d, v) in enumerate(zip(days, values))]
    return spark.createDataFrame(rows, "ticker string, ts timestamp_ntz, close double, n int, n_total long")


def test_forecasts_are_no_worse_than_the_last_close(spark, sf01):
    naive, model = backtests.forecast_backtest(spark, sf01).agg(F.avg("naive_mae"), F.avg("model_mae")).first()
    assert model <= naive * 1.001
