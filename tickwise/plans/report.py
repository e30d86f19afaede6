"""Report, outbox, archive, ingest and dashboard jobs.

Each public function takes ``(spark, root)``, ``root`` being the folder that
holds the landed ``<table>.parquet`` files.  Jobs that store data write under
a fresh folder inside the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise import config
from tickwise.functions.columns import utc_clock, utc_text
from tickwise.functions.polarity import load_lexicon
from tickwise.operators import alerts as A
from tickwise.operators import bars as B
from tickwise.operators import forecast as FC
from tickwise.operators import indicators as I
from tickwise.operators import quotes as Q
from tickwise.operators import report as R
from tickwise.operators import sentiment as S
from tickwise.operators import watchlist as W
from tickwise.operators.asof import latest_at_or_before
from tickwise.plans.history import chart_series_frame, technical_snapshot_frame
from tickwise.session import materialize, run_dir
from tickwise.sources import history, sinks, tables

NO_FEED_LINE = "Neutral 😐 | Score: N/A"


# ------------------------------------------------------------ building blocks

def fetched_batch(watch: DataFrame, positioned_bars: DataFrame) -> DataFrame:
    """Watched tickers that have a bar in the request's trailing month, with
    the number of the newest bar on or before the request date (n_asof)."""
    recent = W.trailing_month(watch, positioned_bars.select("ticker", "ts", "n"))
    got = recent.groupBy("request_id", "pos").agg(F.max_by("n", "ts").alias("n_asof"))
    return watch.join(got, ["request_id", "pos"])


def format_analysis_frame(bars: DataFrame, feeds: DataFrame, lexicon) -> DataFrame:
    """Per ticker: its current sentiment line and 30-bar technical block."""
    snap = technical_snapshot_frame(bars)
    sent = S.latest_sentiment(feeds, lexicon).select("ticker", "line")
    line = F.coalesce(F.col("line"), F.concat(F.lit("• "), F.col("ticker"), F.lit(": " + NO_FEED_LINE)))
    return snap.join(sent, "ticker", "left").select("ticker", R.analysis_block(line).alias("block"))


def symbol_report_frame(requests: DataFrame, positioned: DataFrame, quotes: DataFrame,
                        scores: DataFrame) -> DataFrame:
    """One row per (request, fetched ticker): quote, sentiment, technical
    snapshot, forecast and alert, each as of the request.  Every part is a
    left join, so a missing part never drops a ticker.

    ``positioned`` is the numbered bar history, ``quotes`` the resolved polls
    and ``scores`` the per-feed sentiment scores; each is read by several
    branches, so callers pass materialized tables.
    """
    batch = fetched_batch(W.watchlists(requests), positioned)
    keys = ["request_id", "pos"]

    board = Q.format_quote_cells(Q.quote_board(batch, quotes)).select(
        *keys, "price", F.col("change_pct").alias("quote_change_pct"), "arrow",
        F.col("line").alias("price_line"))

    sent = latest_at_or_before(batch, scores, key="ticker", left_keys=keys, left_time="requested_at",
                               right_time="fetched_at", right_tiebreak="fetch_id", right_values=["score"])
    sent = sent.select(
        *keys, F.col("score").alias("sentiment_score"), S.label(F.col("score")).alias("sentiment_label"),
        S.sentiment_line(F.col("ticker"), F.col("score")).alias("sentiment_line"),
        F.when(F.col("score") < -config.SENTIMENT_THRESHOLD,
               F.concat(F.col("ticker"), F.lit(": Strong negative ("),
                        F.regexp_replace(F.format_number("score", 2), ",", ""), F.lit(")"))).alias("sentiment_alert"))

    tails = R.request_tails(positioned, batch.select("request_id", "pos", "ticker", "n_asof"))
    snap = R.snapshot(tails, key=("request_id", "pos", "ticker")).drop("ticker") \
        .withColumnRenamed("change_pct", "bar_change_pct")

    # one model for each ticker and newest bar that some request knew
    known = batch.where(F.col("n_asof") >= config.FORECAST_MIN_BARS).select("ticker", F.col("n_asof").alias("n_train")).distinct()
    horizon = FC.horizons(positioned, known).select(
        "ticker", F.col("n_train").alias("n_asof"), F.col("horizon_ds").alias("forecast_ds"),
        F.col("yhat").alias("forecast_yhat"), F.col("line").alias("forecast_line"))

    out = (batch.select(*keys, "ticker", "n_asof", "requested_at", "email", "email_to", "real_time", "alert_threshold")
           .join(board, keys, "left").join(sent, keys, "left").join(snap, keys, "left")
           .join(horizon, ["ticker", "n_asof"], "left").drop("n_asof"))
    block_line = F.coalesce(F.col("sentiment_line"),
                            F.concat(F.lit("• "), F.col("ticker"), F.lit(": " + NO_FEED_LINE)))
    return out.withColumn("analysis_block", R.analysis_block(block_line, change="bar_change_pct"))


def report_document_frame(requests: DataFrame, symbols: DataFrame, zone_label: str = "UTC") -> DataFrame:
    """One text and HTML report per request: dated title, live prices,
    sentiment and technicals, forecasts, and alerts when any; tickers sorted
    in every section.  Requests without fetched symbols get the empty sections."""
    sections = symbols.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        R.ordered_join(F.col("price_line"), F.col("ticker"), "\n").alias("_prices"),
        R.ordered_join(F.concat(F.col("analysis_block"), F.lit("\n\n")), F.col("ticker"), "").alias("_analysis"),
        R.ordered_join(F.col("forecast_line"), F.col("ticker"), "\n").alias("_forecasts"),
        R.ordered_join(F.col("sentiment_alert"), F.col("ticker"), "\n").alias("_alerts"))
    docs = requests.select("request_id", "requested_at").join(sections, "request_id", "left")
    title = F.concat(utc_text("requested_at", "yyyy-MM-dd HH:mm"), F.lit(" " + zone_label))
    prices = F.coalesce(F.col("_prices"), F.lit(""))
    text = F.concat(
        F.lit("Watchlist report, "), title, F.lit("\n\nQuotes\n"),
        F.when(prices != "", F.concat(prices, F.lit("\n"))).otherwise(F.lit("")),
        F.lit("\nNews mood and indicators\n"), F.coalesce(F.col("_analysis"), F.lit("")),
        F.when(F.coalesce(F.col("_forecasts"), F.lit("")) != "",
               F.concat(F.lit("\nExpected close in 30 days\n"), F.col("_forecasts"), F.lit("\n"))).otherwise(F.lit("")),
        F.when(F.coalesce(F.col("_alerts"), F.lit("")) != "",
               F.concat(F.lit("\nWarnings\n"), F.col("_alerts"), F.lit("\n"))).otherwise(F.lit("")))
    return docs.select("request_id", "requested_at", title.alias("title"),
                       F.coalesce(F.col("n_symbols"), F.lit(0)).alias("n_symbols"),
                       text.alias("text_body"), R.html_document(title, text).alias("html_body"))


def report_messages(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Outbox rows of requests that asked for email and name recipients."""
    emailed = requests.where(F.col("email") & F.col("email_to").isNotNull()).select(
        "request_id", "email_to")
    return documents.join(emailed, "request_id").select(
        F.concat(F.lit("report-"), F.col("request_id").cast("string")).alias("message_id"),
        "request_id", A.recipients("email_to", drop_empty=True).alias("recipients"),
        F.concat(F.lit("Stock Report "), utc_text("requested_at", "yyyy-MM-dd HH:mm")).alias("subject"),
        F.col("requested_at").alias("sent_date"), "text_body", "html_body")


class ReportInputs:
    """The landed tables of one folder and the shared intermediates a report
    job reads in several branches, each materialized once on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.requests = tables.run_requests(spark, root)
        self.downloads = tables.bar_downloads(spark, root)
        self.polls = tables.quote_polls(spark, root)
        self.feeds = tables.news_feeds(spark, root)
        self.lexicon = load_lexicon(tables.sentiment_lexicon(spark, root))

    @cached_property
    def bars(self) -> DataFrame:
        return materialize(B.bar_history(self.downloads).select(*B.BAR_COLUMNS))

    @cached_property
    def positioned(self) -> DataFrame:
        return materialize(B.positioned(self.bars))

    @cached_property
    def quotes(self) -> DataFrame:
        return materialize(Q.resolved_quotes(self.polls))

    @cached_property
    def scores(self) -> DataFrame:
        return materialize(S.feed_scores(self.feeds, self.lexicon))

    def symbols(self, positioned: DataFrame | None = None) -> DataFrame:
        return symbol_report_frame(self.requests, self.positioned if positioned is None else positioned,
                                   self.quotes, self.scores)

    def documents(self, positioned: DataFrame | None = None) -> DataFrame:
        return report_document_frame(self.requests, self.symbols(positioned))


# ------------------------------------------------------------ jobs

def format_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the report's sentiment and technical text block."""
    i = ReportInputs(spark, root)
    return format_analysis_frame(i.bars, i.feeds, i.lexicon)


def report_price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the quote lines of its fetched tickers, by ticker."""
    i = ReportInputs(spark, root)
    batch = fetched_batch(W.watchlists(i.requests), i.positioned)
    lines = Q.format_quote_cells(Q.quote_board(batch, i.quotes))
    rank = F.row_number().over(Window.partitionBy("request_id").orderBy("ticker"))
    return lines.select("request_id", rank.cast("int").alias("rank"), "ticker", "line")


def symbol_report(spark: SparkSession, root: str) -> DataFrame:
    """Per request and fetched ticker: quote, sentiment, technicals, forecast, alert."""
    return ReportInputs(spark, root).symbols()


def report_document(spark: SparkSession, root: str) -> DataFrame:
    """Per request, the rendered text and HTML report."""
    return ReportInputs(spark, root).documents()


def report_outbox(spark: SparkSession, root: str, outbox: str | None = None) -> DataFrame:
    """Address each emailed request's report; append to the outbox, skipping
    message ids it already holds; return the outbox."""
    i = ReportInputs(spark, root)
    path = outbox or run_dir(spark, "report_outbox") + "/outbox"
    messages = report_messages(i.requests, i.documents())
    sinks.append_outbox(spark, messages, path, utc_clock("sent_date"))
    return sinks.read_outbox(spark, path, messages.schema)


def report_archive_write(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """Store every report under its yyyyMMdd_HHmm run stamp and return the archive."""
    i = ReportInputs(spark, root)
    path = archive or run_dir(spark, "report_archive") + "/archive"
    sinks.write_archive(i.documents().select("request_id", "requested_at", "title", "text_body", "html_body"), path)
    return spark.read.parquet(path)


def bar_history_build(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Ingest every landed download into the keyed bar history and return it."""
    path = store or run_dir(spark, "bar_history") + "/history"
    history.load_downloads(spark, tables.bar_downloads(spark, root), path)
    return history.read_history(spark, path)


def history_restate(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Load the landed downloads into the stored history, replace bars stored
    while their day was still running, and return the record of replaced bars."""
    base = workdir or run_dir(spark, "history_restate")
    downloads = tables.bar_downloads(spark, root)
    history.load_downloads(spark, downloads, f"{base}/history")
    history.restate(spark, downloads, f"{base}/history", f"{base}/replaced")
    return history.read_replaced(spark, f"{base}/replaced")


def history_param_query(spark: SparkSession, root: str, ticker: str = "QZK",
                        n: int = config.REPORT_LOOKBACK) -> DataFrame:
    """The newest ``n`` bars of one ticker through a parameterised query."""
    return history.newest_bars(spark, B.bar_history(tables.bar_downloads(spark, root)), ticker, n)


def history_jdbc_sync(spark: SparkSession, root: str, url: str | None = None,
                      table: str = "bar_history") -> DataFrame:
    """Append the bar history to a relational table (unseen keys only)
    and read it back split on ts.  Without ``url`` an embedded in-memory
    database private to this process is used."""
    url = url or f"jdbc:derby:memory:tickwise_{uuid.uuid4().hex};create=true"
    hist = history.first_landing(tables.bar_downloads(spark, root))
    history.jdbc_append_unseen(spark, hist, url, table)
    return history.jdbc_read(spark, url, table)


def daily_report_run(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """The batch job: ingest landed bars into the history, then for every
    request build the report from the stored history, archive it and put an
    email in the outbox when asked.  Returns one status row per request."""
    base = workdir or run_dir(spark, "daily_report")
    i = ReportInputs(spark, root)
    history.load_downloads(spark, i.downloads, f"{base}/history")
    stored = materialize(B.positioned(history.read_history(spark, f"{base}/history")))
    docs = materialize(i.documents(stored).select("request_id", "requested_at", "title", "n_symbols",
                                                  "text_body", "html_body"))
    sinks.write_archive(docs, f"{base}/archive")
    messages = report_messages(i.requests, docs)
    sinks.append_outbox(spark, messages, f"{base}/outbox", utc_clock("sent_date"))
    watch = W.watchlists(i.requests).groupBy("request_id").agg(F.count(F.lit(1)).alias("n_watched"))
    sent = sinks.read_outbox(spark, f"{base}/outbox", messages.schema).select("request_id", F.lit(True).alias("emailed"))
    return (docs.join(watch, "request_id", "left").join(sent, "request_id", "left")
            .select("request_id", "requested_at", sinks.run_stamp("requested_at").alias(sinks.RUN_STAMP), "n_watched",
                    F.col("n_symbols").alias("n_fetched"), F.length("text_body").alias("report_chars"),
                    F.coalesce("emailed", F.lit(False)).alias("emailed")))


def dashboard_refresh(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Rewrite the dashboard's four tables together and return their row counts:
    current quotes with display cells, latest bars, 90-bar chart series with
    RSI zones, and news link blocks."""
    base = workdir or run_dir(spark, "dashboard")
    bars = B.bar_history(tables.bar_downloads(spark, root))
    quotes = Q.resolved_quotes(tables.quote_polls(spark, root))
    parts = {
        "quote_board": Q.format_quote_cells(Q.latest_quote(quotes)),
        "latest_bars": B.latest_bar(bars),
        "chart_series": chart_series_frame(bars).withColumn("zone", I.rsi_zone(F.col("rsi"))),
        "news_links": S.news_links(tables.news_feeds(spark, root)),
    }
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    counts = [spark.read.parquet(f"{base}/{name}").groupBy().count()
              .select(F.lit(name).alias("table"), F.col("count").alias("rows")) for name in parts]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
