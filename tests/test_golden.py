"""Worked examples of the operators, built from their definitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import col, series
from tickwise.functions import columns as C
from tickwise.functions.polarity import load_lexicon, with_polarity
from tickwise.operators import indicators as I
from tickwise.operators import quotes as Q
from tickwise.operators import sentiment as S
from tickwise.operators import watchlist as W
from tickwise.operators.bars import intrabar_change, tail


def approx_list(got, want, tol=1e-6):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        else:
            assert g == pytest.approx(w, abs=tol)


def test_rsi_window_three(spark):
    d = I.add_indicators(series(spark, [10, 11, 13, 12, 12, 12, 12]), {"rsi"}, rsi_window=3)
    approx_list(col(d, "rsi"), [None, None, 100, 75, 66.666667, 0, None])


def test_ema_span_three(spark):
    d = I.add_indicators(series(spark, [10, 11, 13, 12]), {"ema"}, ema_spans=(3,))
    approx_list(col(d, "ema_3"), [10, 10.5, 11.75, 11.875])


def test_macd_two_bars(spark):
    d = I.add_indicators(series(spark, [10, 11]), {"macd"})
    approx_list(col(d, "macd"), [0, 0.079772])
    approx_list(col(d, "signal"), [0, 0.015954])


def test_constant_series_has_zero_macd_and_std(spark):
    d = I.add_indicators(series(spark, [7.25] * 40), {"macd", "std"})
    assert all(abs(v) < 1e-12 for v in col(d, "macd"))
    assert col(d, "std")[19:] == [0.0] * 21


def test_bollinger_one_to_twenty(spark):
    d = I.add_indicators(series(spark, list(range(1, 21))), {"bands"})
    assert col(d, "upper")[:19] == [None] * 19
    approx_list(col(d, "upper")[19:], [22.332160])
    approx_list(col(d, "middle")[19:], [10.5])
    approx_list(col(d, "lower")[19:], [-1.332160])


def test_wall_clock_drops_offset(spark):
    df = spark.createDataFrame([("2024-01-02 00:00:00+02:00",), ("2024-11-04 00:00:00-05:00",)], "date string")
    got = df.select(C.wall_clock("date").alias("ts"), C.utc_offset_minutes("date").alias("m")).collect()
    assert got[0]["ts"] == dt.datetime(2024, 1, 2) and got[0]["m"] == 120
    assert got[1]["ts"] == dt.datetime(2024, 11, 4) and got[1]["m"] == -300


def test_quote_resolution_fallbacks(spark):
    rows = [(1, "A", None, 0.0, None, 12.5, None), (2, "A", None, None, None, None, 0.004),
            (3, "A", None, 1.23456, 2.0, 3.0, 1.125), (4, "A", None, None, 0.0, 7.0, 1.375)]
    df = spark.createDataFrame(rows, "poll_id long, ticker string, polled_at timestamp, current_price double, "
                                     "regular_market_price double, previous_close double, change_pct double")
    got = {r["poll_id"]: r for r in Q.with_arrow(Q.resolve(df)).collect()}
    assert (got[1]["price"], got[1]["change_pct"]) == (12.5, 0.0)
    assert (got[2]["price"], got[2]["change_pct"], got[2]["arrow"]) == (None, 0.0, "─")
    assert (got[3]["price"], got[3]["change_pct"]) == (1.2346, 1.12)
    assert (got[4]["price"], got[4]["change_pct"]) == (7.0, 1.38)


def test_intrabar_change(spark):
    df = spark.createDataFrame([(0.0, 5.0), (8.0, 10.0)], "open double, close double")
    assert [r[0] for r in df.select(intrabar_change()).collect()] == [0.0, 25.0]


def test_watchlist_cleaning(spark):
    req = spark.createDataFrame([(1, " aaa, ,bb.l,AAA"), (2, " , "), (3, None)], "request_id long, tickers_arg string")
    w = W.watchlists(req).orderBy("request_id", "pos").collect()
    assert [(r["request_id"], r["ticker"]) for r in w if r["request_id"] == 1] == [(1, "AAA"), (1, "BB.L")]
    for rid in (2, 3):
        default = [r for r in w if r["request_id"] == rid]
        assert [r["ticker"] for r in default][:2] == ["QZK", "VLX"] and len(default) == 7
        assert all(r["is_default"] for r in default)


def test_quote_line_format(spark):
    df = spark.createDataFrame([("AAA", 1234.5, 1.5, "▲"), ("LONGTICKER", None, 0.0, "─")],
                               "ticker string, price double, change_pct double, arrow string")
    got = {r["ticker"]: r for r in Q.format_quote_cells(df).collect()}
    assert got["AAA"]["line"] == "AAA       $  1,234.50  ▲  +1.50%"
    assert got["AAA"]["price_cell"] == "$1234.50" and got["AAA"]["change_cell"] == "+1.50%"
    assert got["LONGTICKER"]["line"] == "LONGTICKER  N/A"


def test_exact_binary_rounding(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (-0.001,)], "x double")
    assert [r[0] for r in df.select(C.fmt_signed("x", 2)).collect()] == ["+2.67", "+0.12", "-0.00"]


@pytest.fixture(scope="module", params=[5000, 0], ids=["literal", "joined"])
def lexicon(spark, request):
    rows = [("good", "polarity", 0.75), ("great", "polarity", 0.75), ("strong", "polarity", 0.5),
            ("weak", "polarity", -0.5), ("poor", "polarity", -0.5), ("bad", "polarity", -0.75),
            ("terrible", "polarity", -1.0), ("very", "intensifier", 1.25), ("not", "negator", -0.5),
            ("never", "negator", -0.5), ("no", "negator", -0.5)]
    return load_lexicon(spark.createDataFrame(rows, "word string, kind string, value double"), request.param)


@pytest.mark.parametrize("title,want", [("Very good results", 0.9375), ("Not good for margins", -0.375),
                                        ("not very good", -0.46875), ("", 0.0), ("Board meets on Tuesday", 0.0),
                                        ("Terrible losses, bad guidance", -0.875), ("Great product, poor sales", 0.125),
                                        ("VERY GOOD", 0.9375), (None, None)])
def test_headline_polarity(spark, lexicon, title, want):
    df = spark.createDataFrame([(title,)], "title string")
    assert with_polarity(df, "title", lexicon).first()["polarity"] == want


def test_feed_score_takes_five_then_drops_blanks(spark, lexicon):
    # Invented feed: polarities 0.5, blank, 0, 0.5, blank, -1 in feed order.
    items = ['{"title": "strong"}', '{"title": ""}', '{"title": "flat day"}', '{"title": "strong"}',
             '{"title": null}', '{"title": "terrible"}']
    payload = "[" + ", ".join(items) + "]"
    feeds = spark.createDataFrame([(1, "AAA", None, payload), (2, "AAA", None, None), (3, "AAA", None, "[")],
                                  "fetch_id long, ticker string, fetched_at timestamp, payload string")
    got = {r["fetch_id"]: r for r in S.feed_scores(feeds, lexicon).collect()}
    assert got[1]["score"] == pytest.approx(1 / 3) and got[1]["n_scored"] == 3
    assert got[2]["score"] is None and got[3]["score"] is None
    assert S.feed_scores(feeds.unionByName(feeds), lexicon).count() == 6       # repeated feeds stay


def test_sentiment_labels(spark):
    df = spark.createDataFrame([(0.15,), (-0.15,), (0.16,), (-0.16,), (None,)], "s double")
    assert [r[0] for r in df.select(S.label(F.col("s"))).collect()] == \
        ["Neutral", "Neutral", "Positive", "Negative", "Neutral"]
