"""Jobs that test signals, news sentiment and forecasts against later prices.

Each function takes ``(spark, root)``, ``root`` being the folder that holds the
landed ``<table>.parquet`` files, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions import columns as C
from tickwise.functions.polarity import load_lexicon
from tickwise.operators import backtest as K
from tickwise.operators import bars as B
from tickwise.operators import indicators as I
from tickwise.operators import sentiment as S
from tickwise.session import materialize
from tickwise.sources import tables


def _closes(spark: SparkSession, root: str) -> DataFrame:
    bars = materialize(B.bar_history(tables.bar_downloads(spark, root)).select("ticker", "ts", "close"))
    return materialize(B.positioned(bars))


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How prices moved in the five bars after each RSI, MACD and Bollinger signal."""
    return K.signal_outcomes(I.add_indicators(_closes(spark, root), {"rsi", "macd", "bands"}))


def sentiment_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How prices moved in the five bars after a day's newest scored news feed."""
    scores = S.feed_scores(tables.news_feeds(spark, root), load_lexicon(tables.sentiment_lexicon(spark, root)))
    local = F.convert_timezone(F.lit("UTC"), F.col("time_zone"), C.utc_clock("fetched_at"))
    days = (scores.where(F.col("score").isNotNull())
            .join(tables.listings(spark, root).select("ticker", "exchange", "time_zone"), "ticker")
            .groupBy("ticker", "exchange", F.to_date(local).alias("day"))
            .agg(F.max_by("score", F.struct("fetched_at", "fetch_id")).alias("score")))
    named = materialize(days.select("ticker", "exchange", "day", S.label(F.col("score")).alias("label")))
    return K.news_outcomes(_closes(spark, root), named)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The 30-day forecast's error at each month end, beside that of the last close."""
    return K.forecast_errors(_closes(spark, root))
