"""Provider fetches isolate failures; landed scans read every format alike."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tests.helpers import download_rows, frame
from tickwise.operators.watchlist import watchlists
from tickwise.sources.fetch import bars_fetch, bars_scan


def fake_provider(ticker: str) -> pd.DataFrame:
    # Made-up vendor responses for the test.
    if ticker == "BAD":
        raise ConnectionError("vendor unreachable")
    if ticker == "NONE":
        return pd.DataFrame()
    return pd.DataFrame({"date": ["2024-01-02 00:00:00-05:00"], "open": [1.0], "high": [2.0], "low": [0.5],
                         "close": [1.5], "volume": [100]})


def test_failed_and_empty_fetches_drop_out_alone(spark):
    req = spark.createDataFrame([(1, "aaa,bad,none,ccc")], "request_id long, tickers_arg string")
    got = {r["ticker"]: r for r in bars_fetch(watchlists(req), fake_provider, partitions=2).collect()}
    assert got["AAA"]["error"] is None and got["AAA"]["close"] == 1.5
    assert got["CCC"]["error"] is None
    assert got["BAD"]["error"].startswith("ConnectionError")
    assert got["NONE"]["error"] == "empty"


def test_scan_formats_agree(spark):
    fetched = dt.datetime(2024, 1, 20, 12)
    rows = download_rows("AAA", range(0, 25), lambda d: 10.0 + d, 1, fetched, 0)
    df = frame(spark, "bar_downloads", rows)
    base = tempfile.mkdtemp(prefix="tickwise-scan-")
    df.write.parquet(f"{base}/p")
    df.write.option("header", "true").csv(f"{base}/c")
    df.write.json(f"{base}/j")
    req = spark.createDataFrame([(1, dt.datetime(2024, 1, 20, 15), "AAA,ZZZ")],
                                "request_id long, requested_at timestamp, tickers_arg string")
    w = watchlists(req)
    counts = {fmt: bars_scan(spark, f"{base}/{fmt[0]}", w, fmt).count() for fmt in ("parquet", "csv", "json")}
    assert counts["parquet"] == counts["csv"] == counts["json"] == 20
    latest = bars_scan(spark, f"{base}/p", w).agg(F.max("ts")).first()[0]
    assert latest == dt.datetime(2024, 1, 20)
