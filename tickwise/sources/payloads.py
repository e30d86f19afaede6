"""Parse vendor JSON payloads held as text columns.

Parsing is ``from_json`` with a fixed schema: numbers land as doubles, a field
holding text such as "N/A" becomes NULL while the other fields are kept, and a
NULL, cut-off or otherwise unparsable payload gives NULL everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise import schemas

_ARRAY_START = r"^\s*\["


def quote_fields(payload: str = "payload") -> list[Column]:
    """The four optional price fields of a quote payload as typed columns."""
    p = F.from_json(F.col(payload), schemas.QUOTE_PAYLOAD)
    return [p["currentPrice"].alias("current_price"),
            p["regularMarketPrice"].alias("regular_market_price"),
            p["previousClose"].alias("previous_close"),
            p["regularMarketChangePercent"].alias("change_pct")]


def last_close_fields(payload: str = "payload") -> list[Column]:
    """The previous close and the market state of a quote payload; a state that isn't text is NULL."""
    p = F.from_json(F.col(payload), schemas.QUOTE_STATE)
    state = F.when(F.schema_of_variant(p["marketState"]) == "STRING", F.variant_get(p["marketState"], "$", "string"))
    return [p["previousClose"].alias("last_close"), state.alias("market_state")]


def parse_quotes(polls: DataFrame) -> DataFrame:
    """Quote polls, one row per poll_id, with the four fields extracted.

    Copies of a poll are identical, so the payload is parsed first and only the
    small typed rows take part in the de-duplicating shuffle.
    """
    return (polls.select("poll_id", "ticker", "polled_at", *quote_fields())
            .dropDuplicates(["poll_id"]))


def news_items(payload: str = "payload") -> Column:
    """A news payload as ``array<struct<uuid, title, publisher, link,
    providerPublishTime>>``; NULL unless the text parses as a JSON array."""
    p = F.col(payload)
    return F.when(p.rlike(_ARRAY_START), F.from_json(p, schemas.NEWS_PAYLOAD))


def explode_news(feeds: DataFrame, limit: int | None = None) -> DataFrame:
    """One row per news item in feed order, ``pos`` from 1.

    With ``limit`` only the first ``limit`` items of each feed are kept; they
    are sliced off before the explode.
    """
    items = news_items()
    if limit is not None:
        items = F.slice(items, 1, limit)
    exploded = feeds.select("fetch_id", "ticker", "fetched_at",
                            F.posexplode(items).alias("_i", "item"))
    return exploded.select(
        "fetch_id", (F.col("_i") + 1).cast("int").alias("pos"), "ticker", "fetched_at",
        F.col("item.uuid").alias("uuid"), F.col("item.title").alias("title"),
        F.col("item.link").alias("link"), F.col("item.publisher").alias("publisher"),
        F.timestamp_seconds(F.col("item.providerPublishTime")).alias("published_at"))
