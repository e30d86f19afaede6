"""News feeds -> headline polarity, feed scores, labels and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise import config
from tickwise.functions import columns as C
from tickwise.functions.polarity import Lexicon, find_entries, mean_polarity, tokens, usable_titles, with_polarity
from tickwise.sources.payloads import explode_news, news_items


def headline_polarity(feeds: DataFrame, lex: Lexicon) -> DataFrame:
    """Every news item with its title's polarity."""
    items = explode_news(feeds).select("fetch_id", "pos", "ticker", "title")
    return with_polarity(items, "title", lex)


def feed_scores(feeds: DataFrame, lex: Lexicon, first: int = config.SENTIMENT_ITEMS) -> DataFrame:
    """One row per feed: how many of its ``first`` items have a title (n_scored) and their mean polarity."""
    titled = feeds.select("fetch_id", "ticker", "fetched_at", usable_titles(news_items(), first).alias("titles"))
    found, entries = find_entries(titled, F.flatten(F.transform("titles", tokens)), lex)
    return found.select("fetch_id", "ticker", "fetched_at", F.size("titles").cast("int").alias("n_scored"),
                        mean_polarity(F.col("titles"), entries).alias("score"))


def label(score: Column, threshold: float = config.SENTIMENT_THRESHOLD) -> Column:
    """'Positive' above ``threshold``, 'Negative' below its negative, else
    'Neutral' (NULL included); both bounds strict."""
    return (F.when(score > threshold, F.lit("Positive"))
            .when(score < -threshold, F.lit("Negative"))
            .otherwise(F.lit("Neutral")))


def status(score: Column, threshold: float = config.SENTIMENT_THRESHOLD) -> Column:
    """The label with the report's emoji."""
    return (F.when(score > threshold, F.lit("Positive 😊"))
            .when(score < -threshold, F.lit("Negative 😟"))
            .otherwise(F.lit("Neutral 😐")))


def score_text(score: Column) -> Column:
    return F.when(score.isNotNull(), C.fmt_fixed(score, 2)).otherwise(F.lit("N/A"))


def sentiment_line(ticker: Column, score: Column) -> Column:
    """'• T: <status> | Score: <2 decimals or N/A>'."""
    return F.concat(F.lit("• "), ticker, F.lit(": "), status(score), F.lit(" | Score: "), score_text(score))


def negative_alerts(scores: DataFrame, threshold: float = config.SENTIMENT_THRESHOLD) -> DataFrame:
    """A 'T: Strong negative (x.xx)' alert per feed scoring below -threshold."""
    return (scores.where(F.col("score") < -threshold)
            .select("fetch_id", "ticker", "score",
                    F.concat(F.col("ticker"), F.lit(": Strong negative ("), C.fmt_fixed("score", 2),
                             F.lit(")")).alias("alert")))


def current_feed(feeds: DataFrame) -> DataFrame:
    """Per ticker the feed with the greatest (fetched_at, fetch_id)."""
    best = feeds.groupBy("ticker").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "payload"), F.struct("fetched_at", "fetch_id")).alias("f"))
    return best.select("ticker", "f.fetch_id", "f.fetched_at", "f.payload")


def latest_sentiment(feeds: DataFrame, lex: Lexicon) -> DataFrame:
    """Per ticker, the score, status and report line of its current feed."""
    scored = feed_scores(current_feed(feeds), lex)
    return scored.select("ticker", "fetch_id", "score", status(F.col("score")).alias("status"),
                         sentiment_line(F.col("ticker"), F.col("score")).alias("line"))


def news_links(feeds: DataFrame, n: int = config.NEWS_DISPLAY_ITEMS) -> DataFrame:
    """Per ticker, a bold heading plus a Markdown bullet per item of the first
    ``n`` of its current feed; a missing title or link is written None."""
    cur = current_feed(feeds).withColumn("_items", F.slice(news_items(), 1, n)).where(F.col("_items").isNotNull())

    def bullet(x):
        return F.concat(F.lit("\n• ["), F.coalesce(x["title"], F.lit("None")), F.lit("]("),
                        F.coalesce(x["link"], F.lit("None")), F.lit(")"))

    md = F.concat(F.lit("**"), F.col("ticker"), F.lit("**"),
                  F.array_join(F.transform("_items", bullet), ""))
    return cur.select("ticker", "fetch_id", F.size("_items").cast("int").alias("n_items"), md.alias("markdown"))


def showings(feeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each article's first place in each feed, and the items without a uuid."""
    items = explode_news(feeds)
    named = F.coalesce(F.col("uuid") != "", F.lit(False))
    fields = F.struct("pos", "title", "link", "publisher", "published_at")
    known = (items.where(named).groupBy("ticker", "uuid", "fetch_id", "fetched_at")
             .agg(F.min_by(fields, "pos").alias("item")).select("ticker", "uuid", "fetch_id", "fetched_at", "item.*"))
    return known, items.where(~named).distinct()


def articles(shown: DataFrame) -> DataFrame:
    """One row per (ticker, uuid) with when it was seen and how its latest showing reads."""
    fields = F.struct("title", "link", "publisher", "published_at")
    latest = F.max_by(fields, F.struct("fetched_at", "fetch_id")).alias("item")
    found = shown.groupBy("ticker", "uuid").agg(
        latest, F.min("fetched_at").alias("first_seen_at"), F.max("fetched_at").alias("last_seen_at"),
        F.count_distinct("fetch_id").alias("n_feeds"))
    return found.select("ticker", "uuid", "item.*", "first_seen_at", "last_seen_at", "n_feeds")
