"""Report jobs: every request is reported, no fetched ticker is dropped,
and the sinks hold what the documents say."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import write_tables
from tickwise.plans import market, report


@pytest.fixture(scope="module")
def docs(spark, sf01):
    return report.report_document(spark, sf01).toPandas()


def test_every_request_gets_a_document(spark, sf01, docs):
    n_requests = spark.read.parquet(f"{sf01}/run_requests.parquet").count()
    assert len(docs) == n_requests and docs["request_id"].is_unique
    for text in docs["text_body"]:
        assert text.startswith("Watchlist report, ") and "\nQuotes\n" in text
        assert "\nNews mood and indicators\n" in text


def test_sections_are_sorted_by_ticker(docs):
    for text in docs["text_body"]:
        prices = text.split("\nQuotes\n", 1)[1].split("\n\n", 1)[0]
        tickers = [line.split()[0] for line in prices.splitlines() if line.strip()]
        assert tickers == sorted(tickers)


def test_html_escapes_the_text(docs):
    for text, html in zip(docs["text_body"], docs["html_body"]):
        escaped = (text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
                   .replace('"', "&quot;").replace("'", "&#x27;"))
        assert escaped in html and html.startswith("<!DOCTYPE html>")


def test_symbol_report_keeps_every_fetched_ticker(spark, sf01):
    symbols = report.symbol_report(spark, sf01)
    fetched = market.fetch_outcomes(spark, sf01).where(F.col("status") == "ok")
    assert symbols.count() == fetched.count()
    assert symbols.join(fetched, ["request_id", "pos"], "left_anti").count() == 0


def test_outbox_only_for_emailed_requests(spark, sf01):
    out = report.report_outbox(spark, sf01).toPandas()
    req = spark.read.parquet(f"{sf01}/run_requests.parquet").where("email AND email_to IS NOT NULL")
    assert set(out["request_id"]) == {r[0] for r in req.select("request_id").collect()}
    assert out["message_id"].is_unique
    assert all(re.fullmatch(r"Stock Report \d{4}-\d{2}-\d{2} \d{2}:\d{2}", s) for s in out["subject"])
    assert all(", ," not in r and not r.startswith(" ") for r in out["recipients"])


def test_archive_partitions_by_run_stamp(spark, sf01):
    arch = report.report_archive_write(spark, sf01)
    stamps = [r[0] for r in arch.select("run").distinct().collect()]
    assert stamps and all(re.fullmatch(r"\d{8}_\d{4}", s) for s in stamps)
    assert arch.count() == spark.read.parquet(f"{sf01}/run_requests.parquet").count()


def test_dashboard_tables(spark, sf01):
    counts = {r["table"]: r["rows"] for r in report.dashboard_refresh(spark, sf01).collect()}
    assert set(counts) == {"quote_board", "latest_bars", "chart_series", "news_links"}
    assert all(v > 0 for v in counts.values())


def test_daily_run_does_not_read_its_archive_back(spark):
    at = dt.datetime(2025, 3, 3, 12)
    root = write_tables(spark, {"run_requests": [(1, at, "AAA", True, False, None, "desk@mail.example")], **{
        t: [] for t in ("bar_downloads", "quote_polls", "news_feeds", "sentiment_lexicon")}})
    status = report.daily_report_run(spark, root)
    assert [(r["request_id"], r["run"], r["emailed"]) for r in status.collect()] == [(1, "20250303_1200", True)]
    assert not [f for f in status.inputFiles() if "/archive/" in f]


def test_daily_run_status(spark, sf01):
    status = report.daily_report_run(spark, sf01).toPandas()
    assert len(status) == spark.read.parquet(f"{sf01}/run_requests.parquet").count()
    assert (status["n_fetched"] <= status["n_watched"]).all() and (status["report_chars"] > 0).all()


def test_forecasts_use_only_bars_before_the_request(spark, sf01):
    from pyspark.sql import functions as F

    from tickwise.plans.report import symbol_report
    got = symbol_report(spark, sf01).where(F.col("forecast_ds").isNotNull())
    assert got.count() > 0
    assert got.where(F.to_date("forecast_ds") > F.date_add(F.to_date("requested_at"), 30)).count() == 0


def test_utc_text_ignores_the_session_zone(spark):
    import datetime as dt

    from tickwise.functions.columns import utc_text
    at = dt.datetime(2025, 3, 9, 2, 30, tzinfo=dt.timezone.utc)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")    # has no 02:30 on that day
    try:
        row = spark.createDataFrame([(at,)], "at timestamp").select(utc_text("at", "yyyyMMdd_HHmm")).first()
        assert row[0] == "20250309_0230"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_alerts_of_one_move_share_an_outbox_row(spark):
    at = dt.datetime(2025, 3, 3, 12)
    polls = [(i, "AAA", at + dt.timedelta(hours=i), f'{{"currentPrice": {100 + 10 * (i % 2)}}}') for i in range(20)]
    requests = [(i, at - dt.timedelta(days=1), "AAA", True, True, 2.0, "desk@mail.example") for i in range(300)]
    root, box = write_tables(spark, {"quote_polls": polls, "run_requests": requests}), tempfile.mkdtemp() + "/outbox"
    assert market.alert_outbox(spark, root, box).distinct().count() == 19 * 300
    assert spark.read.parquet(box).count() <= 19 * 2
    write_tables(spark, {"run_requests": [*requests, (300, at, "AAA", True, True, 2.0, "ops@mail.example")]}, root)
    again = market.alert_outbox(spark, root, box)       # only the new request's alerts are added
    assert again.count() == again.select("message_id").distinct().count() == 19 * 300 + 18
