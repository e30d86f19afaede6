"""Streaming bar ingest and streaming news sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import config
from tickwise.functions.polarity import Lexicon
from tickwise.operators import sentiment as S
from tickwise.sources import history
from tickwise.streaming.common import each_batch, latest_version, merge_version, read_landed, run


def start_bar_ingest(spark: SparkSession, folder: str, store: str, checkpoint: str, trigger=None):
    """Append landed bar downloads to the keyed history as they arrive.

    Each micro-batch is cleaned, reduced to the earliest download's row per
    key, and appended where the key is new; stored rows never change, so a
    replayed batch or a late copy of a download adds nothing.
    """
    stream = read_landed(spark, folder, "bar_downloads")
    writer = each_batch(stream.writeStream.option("checkpointLocation", checkpoint),
                        lambda df, bid: history.load_downloads(df.sparkSession, df, store))
    return run(writer, trigger)


def start_news_sentiment(spark: SparkSession, folder: str, lexicon: Lexicon, table: str, checkpoint: str,
                         trigger=None):
    """Keep each ticker's current news sentiment in a versioned table.

    The stream's state is each ticker's current feed; a feed is scored when it
    becomes the current one.
    """
    def keep(feeds: DataFrame, batch_id: int) -> None:
        scores = S.feed_scores(feeds, lexicon).drop("n_scored")
        merge_version(scores, batch_id, table, "ticker")

    stream = S.current_feed(read_landed(spark, folder, "news_feeds"))
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return run(each_batch(writer, keep), trigger)


def read_news_sentiment(spark: SparkSession, table: str) -> DataFrame:
    cur = latest_version(spark, table)
    return cur.select("ticker", "fetch_id", "fetched_at", "score",
                      S.label(F.col("score"), config.SENTIMENT_THRESHOLD).alias("label"))
