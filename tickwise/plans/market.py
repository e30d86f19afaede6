"""Jobs over quotes, news, run requests and watchlists.

Each function takes ``(spark, root)``, ``root`` being the folder that holds the
landed ``<table>.parquet`` files, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import config
from tickwise.functions import columns as C
from tickwise.functions.polarity import load_lexicon
from tickwise.operators import alerts as A
from tickwise.operators import bars as B
from tickwise.operators import quotes as Q
from tickwise.operators import sentiment as S
from tickwise.operators import watchlist as W
from tickwise.session import materialize, run_dir
from tickwise.sources import monthly, payloads, sinks, tables


ALERT_MESSAGES = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("request_id", T.LongType()),
    T.StructField("poll_id", T.LongType()), T.StructField("ticker", T.StringType()),
    T.StructField("recipients", T.StringType()), T.StructField("subject", T.StringType()),
    T.StructField("text_body", T.StringType()), T.StructField("change_pct", T.DoubleType())])


# ------------------------------------------------------------ watchlists

def watchlist_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each run request's cleaned, ordered watchlist (default when empty)."""
    w = W.watchlists(tables.run_requests(spark, root))
    return w.select("request_id", "pos", "ticker", "is_default")


def _request_bars(spark: SparkSession, root: str) -> DataFrame:
    watch = W.watchlists(tables.run_requests(spark, root))
    return W.trailing_month(watch, B.bar_history(tables.bar_downloads(spark, root)))


def bars_trailing_month(spark: SparkSession, root: str) -> DataFrame:
    """Per request, its watched tickers' bars in the month up to the request."""
    return _request_bars(spark, root).select("request_id", "ticker", "ts", *B.VALUE_COLUMNS)


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per request and watched ticker: bars fetched for the trailing month."""
    watch = W.watchlists(tables.run_requests(spark, root))
    got = (W.trailing_month(watch, B.bar_history(tables.bar_downloads(spark, root)))
           .groupBy("request_id", "pos").agg(F.count(F.lit(1)).alias("n_bars")))
    out = watch.join(got, ["request_id", "pos"], "left").withColumn(
        "n_bars", F.coalesce(F.col("n_bars"), F.lit(0)).cast("long"))
    return out.select("request_id", "pos", "ticker", "n_bars",
                      F.when(F.col("n_bars") > 0, F.lit("ok")).otherwise(F.lit("empty")).alias("status"))


def history_for_request(spark: SparkSession, root: str) -> DataFrame:
    """Per request and fetched ticker: the stored history up to the request
    (bar count, first and last ts)."""
    hist = B.positioned(B.bar_history(tables.bar_downloads(spark, root)).select("ticker", "ts"))
    watch = W.watchlists(tables.run_requests(spark, root))
    recent = W.trailing_month(watch, hist)
    newest = recent.groupBy("request_id", "ticker").agg(
        F.max("ts").alias("last_ts"), F.max_by("n", "ts").cast("long").alias("n_bars"))
    first = hist.where(F.col("n") == 1).select("ticker", F.col("ts").alias("first_ts"))
    return newest.join(first, "ticker").select("request_id", "ticker", "n_bars", "first_ts", "last_ts")


# ------------------------------------------------------------ quotes

def quote_payload_parse(spark: SparkSession, root: str) -> DataFrame:
    """Quote polls with the four optional price fields extracted."""
    return payloads.parse_quotes(tables.quote_polls(spark, root))


def quote_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Q: each poll reduced to one price and one change."""
    return Q.resolved_quotes(tables.quote_polls(spark, root))


def quote_direction(spark: SparkSession, root: str) -> DataFrame:
    """Each resolved poll with its arrow."""
    q = Q.with_arrow(Q.resolved_quotes(tables.quote_polls(spark, root)))
    return q.select("poll_id", "ticker", "change_pct", "arrow")


def latest_quote(spark: SparkSession, root: str) -> DataFrame:
    """Current quote per ticker."""
    q = Q.latest_quote(Q.resolved_quotes(tables.quote_polls(spark, root)))
    return q.select("ticker", "polled_at", "poll_id", "price", "change_pct", "arrow")


def quote_board(spark: SparkSession, root: str) -> DataFrame:
    """Per request, watched tickers in order with the latest quote at request time."""
    watch = W.watchlists(tables.run_requests(spark, root))
    board = Q.quote_board(watch, Q.resolved_quotes(tables.quote_polls(spark, root)))
    return board.select("request_id", "pos", "ticker", "polled_at", "price", "change_pct", "arrow")


def format_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Report line and dashboard cells of each ticker's current quote."""
    q = Q.latest_quote(Q.resolved_quotes(tables.quote_polls(spark, root)))
    return Q.format_quote_cells(q).select("ticker", "line", "price_cell", "change_cell")


def price_move_alerts(spark: SparkSession, root: str,
                      threshold: float = config.PRICE_ALERT_THRESHOLD) -> DataFrame:
    """Batch alerts: moves of at least ``threshold`` percent between
    consecutive valid polls of a ticker."""
    a = A.price_move_alerts(Q.resolved_quotes(tables.quote_polls(spark, root)), threshold)
    return a.select("poll_id", "ticker", "polled_at", "old_price", "new_price", "change_pct")


def alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """Subject, text and HTML body of every batch price alert."""
    a = A.alert_texts(price_move_alerts(spark, root))
    return a.select("poll_id", "ticker", "subject", "text_body", "html_body")


def _alert_requests(spark: SparkSession, root: str, need_email: bool) -> DataFrame:
    req = tables.run_requests(spark, root).where(F.col("real_time") & F.col("alert_threshold").isNotNull())
    if need_email:
        req = req.where(F.col("email_to").isNotNull())
    return W.watchlists(req)


def alert_letters_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """Price alerts of all real-time requests with recipients (time order), each
    request alerting on moves of at least its own threshold, and when each price was polled."""
    watch = _alert_requests(spark, root, need_email=True).withColumn("recipients", A.recipients("email_to"))
    pairs = materialize(A.time_ordered_pairs(Q.resolved_quotes(tables.quote_polls(spark, root))))
    return A.alert_letters(watch, A.alert_texts(pairs)).select(
        A.alert_message_id(F.lit(sinks.REQUEST)).alias("message_id"), "poll_id", "ticker", "subject", "text_body",
        "change_pct", "polled_at", "sent_to")


def realtime_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of every real-time request in arrival order, late polls ignored."""
    watch = _alert_requests(spark, root, need_email=False)
    pairs = materialize(A.arrival_pairs(Q.resolved_quotes(tables.quote_polls(spark, root))))
    return A.alert_texts(A.request_alerts(watch, pairs)).select(
        A.alert_message_id().alias("message_id"), "request_id", "poll_id", "ticker", "change_pct", "subject",
        A.recipients("email_to").alias("recipients"))


# ------------------------------------------------------------ news and sentiment

def news_feed_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per news item in feed order."""
    n = payloads.explode_news(tables.news_feeds(spark, root))
    return n.select("fetch_id", "pos", "ticker", "fetched_at", "uuid", "title", "link", "publisher",
                    "published_at")


def news_top_n(spark: SparkSession, root: str, n: int = config.NEWS_DISPLAY_ITEMS) -> DataFrame:
    """The first ``n`` items of every feed."""
    return payloads.explode_news(tables.news_feeds(spark, root), limit=n).select(
        "fetch_id", "ticker", "pos", "title", "link")


def news_links_markdown(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the dashboard's Markdown news block."""
    return S.news_links(tables.news_feeds(spark, root))


def _lexicon(spark: SparkSession, root: str):
    return load_lexicon(tables.sentiment_lexicon(spark, root))


def headline_polarity(spark: SparkSession, root: str) -> DataFrame:
    """Every headline scored against the lexicon."""
    return S.headline_polarity(tables.news_feeds(spark, root), _lexicon(spark, root))


def sentiment_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean polarity of each feed's first five usable headlines."""
    s = S.feed_scores(tables.news_feeds(spark, root), _lexicon(spark, root))
    return s.select("fetch_id", "ticker", "n_scored", "score")


def sentiment_label(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's score labelled Positive, Negative or Neutral."""
    s = S.feed_scores(tables.news_feeds(spark, root), _lexicon(spark, root))
    return s.select("fetch_id", "ticker", "score", S.label(F.col("score")).alias("label"),
                    S.score_text(F.col("score")).alias("score_text"))


def sentiment_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Strong-negative alerts of feeds scoring below -0.15."""
    s = S.feed_scores(tables.news_feeds(spark, root), _lexicon(spark, root))
    return S.negative_alerts(s)


def latest_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, its current feed's sentiment and report line."""
    return S.latest_sentiment(tables.news_feeds(spark, root), _lexicon(spark, root))


def alert_outbox(spark: SparkSession, root: str, outbox: str | None = None) -> DataFrame:
    """Append the requests' alert messages to the outbox, skipping message ids
    already there, and return the outbox."""
    path = outbox or run_dir(spark, "alert_outbox") + "/outbox"
    sinks.append_letters(spark, alert_letters_for_requests(spark, root), path, C.utc_clock("polled_at"))
    return sinks.read_outbox(spark, path, ALERT_MESSAGES)


def alert_digest(spark: SparkSession, root: str, outbox: str | None = None) -> DataFrame:
    """One message per recipient and day with all price alerts addressed to
    them, put in an outbox that skips message ids it already holds."""
    path = outbox or run_dir(spark, "alert_digest") + "/outbox"
    pairs = materialize(A.time_ordered_pairs(Q.resolved_quotes(tables.quote_polls(spark, root))))
    digests = A.daily_digests(_alert_requests(spark, root, need_email=True), A.alert_texts(pairs))
    monthly.append(spark, digests, path, ["message_id"], F.col("day"))
    return sinks.read_outbox(spark, path, digests.schema)


def quote_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the longest run of polls repeating the last close outside trading hours."""
    return Q.stale_runs(tables.quote_polls(spark, root))


def news_archive_build(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Add the landed feeds to the lasting news archive and return its articles.

    The archive in ``workdir`` keeps one row per showing of an article in a feed,
    so feeds may be loaded in any order, in parts and again.  Items without a
    uuid can't be recognised again and are kept aside in a table of their own.
    """
    base = workdir or run_dir(spark, "news_archive")
    known, unknown = S.showings(tables.news_feeds(spark, root))
    fetched = C.utc_clock("fetched_at")
    monthly.append(spark, known, f"{base}/showings", ["ticker", "uuid", "fetch_id", "fetched_at"], fetched)
    monthly.append(spark, unknown, f"{base}/without_uuid", ["ticker", "fetch_id", "fetched_at", "pos"], fetched)
    return S.articles(monthly.read(spark, f"{base}/showings", known.schema))
