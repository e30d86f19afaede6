"""Explicit schemas of the landed tables and of the tables the jobs store."""

from pyspark.sql import types as T

BAR_DOWNLOADS = T.StructType([
    T.StructField("download_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

QUOTE_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

NEWS_FEEDS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

RUN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("tickers_arg", T.StringType()),
    T.StructField("email", T.BooleanType()),
    T.StructField("real_time", T.BooleanType()),
    T.StructField("alert_threshold", T.DoubleType()),
    T.StructField("email_to", T.StringType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

LISTINGS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

TABLES = {
    "bar_downloads": BAR_DOWNLOADS,
    "quote_polls": QUOTE_POLLS,
    "news_feeds": NEWS_FEEDS,
    "run_requests": RUN_REQUESTS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "listings": LISTINGS,
}

# The persistent bar history: one row per (ticker, ts), ts being exchange wall-clock time.
BAR_HISTORY = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

# JSON payload shapes.  Numbers land as doubles; a field holding text such as
# "N/A" parses to NULL while the other fields of the object are kept.
QUOTE_PAYLOAD = T.StructType([
    T.StructField("currentPrice", T.DoubleType()),
    T.StructField("regularMarketPrice", T.DoubleType()),
    T.StructField("previousClose", T.DoubleType()),
    T.StructField("regularMarketChangePercent", T.DoubleType()),
])

QUOTE_STATE = T.StructType([
    T.StructField("previousClose", T.DoubleType()),
    T.StructField("marketState", T.VariantType()),      # tells text from numbers
])

NEWS_ITEM = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("providerPublishTime", T.LongType()),
])
NEWS_PAYLOAD = T.ArrayType(NEWS_ITEM)
