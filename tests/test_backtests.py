"""Backtests, the hourly update log and repeated runs of the lasting tables, against direct computations."""

from __future__ import annotations

import calendar
import datetime as dt
import tempfile

import pandas as pd

from tests.helpers import series
from tests.oracle import assert_same
from tickwise.operators import backtest as K
from tickwise.plans import backtests, market, report
from tickwise.plans.history import bars_dedup_last
from tickwise.sources import tables


def test_news_outcomes_match_a_direct_search(spark, sf01):
    got = backtests.sentiment_backtest(spark, sf01).toPandas().sort_values(["exchange", "label"])
    feeds = (market.sentiment_label(spark, sf01).join(tables.news_feeds(spark, sf01).select("fetch_id", "fetched_at"), "fetch_id")
             .join(tables.listings(spark, sf01).select("ticker", "exchange", "time_zone"), "ticker").toPandas())
    feeds = feeds[feeds["score"].notna()]
    feeds["day"] = [t.tz_localize("UTC").tz_convert(z).date() for t, z in zip(feeds["fetched_at"], feeds["time_zone"])]
    feeds = feeds.sort_values(["fetched_at", "fetch_id"]).drop_duplicates(["ticker", "day"], keep="last")
    bars = {t: g.sort_values("ts") for t, g in bars_dedup_last(spark, sf01).toPandas().groupby("ticker")}
    rows = []
    for f in feeds.itertuples():
        later = bars.get(f.ticker)
        later = [] if later is None else later[later["ts"].dt.date > f.day]["close"].tolist()
        if len(later) > 5 and later[0]:
            rows.append((f.exchange, f.label, (later[5] - later[0]) / later[0] * 100))
    want = pd.DataFrame(rows, columns=["exchange", "label", "r"]).groupby(["exchange", "label"])["r"].agg(
        n_days="size", n_rises=lambda r: (r > 0).sum(), mean_return_pct="mean").reset_index()
    assert len(want) > 3
    assert_same(got.astype({"n_days": "int64"}), want)


def test_forecast_errors_on_a_line(spark):
    closes = [100 + 0.5 * i for i in range(75)]     # 2024-01-01 to 2024-03-15
    got = K.forecast_errors(series(spark, closes)).orderBy("cutoff").collect()
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(75)]
    ends = [dt.date(2024, m, calendar.monthrange(2024, m)[1]) for m in (1, 2)]
    assert [(r.cutoff, r.n_train, r.n_test) for r in got] == [
        (e, sum(d <= e for d in days), sum(e < d <= e + dt.timedelta(days=30) for d in days)) for e in ends]
    for r in got:
        assert abs(r.naive_mae - 0.5 * (r.n_test + 1) / 2) < 1e-9
        assert r.model_mae <= 0.01 * max(closes)


def test_lasting_tables_do_not_change_when_loaded_again(spark, sf01):
    for job in (market.news_archive_build, report.history_restate, market.alert_digest):
        base = tempfile.mkdtemp(prefix="tickwise-again-") + "/kept"
        first = job(spark, sf01, base).toPandas()
        assert len(first) and len(job(spark, sf01, base).toPandas()) == len(first)
