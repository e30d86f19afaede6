"""Quote polls -> resolved quotes, current quotes and the quote board."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import columns as C
from tickwise.operators.asof import latest_at_or_before
from tickwise.sources.payloads import last_close_fields, parse_quotes, quote_fields

QUOTE_COLUMNS = ("polled_at", "poll_id", "price", "change_pct")


def resolved_price() -> Column:
    """The price of a parsed poll, see ``resolve``."""
    return C.round_shortest(F.coalesce(*[F.nullif(F.col(c), F.lit(0.0)) for c in (
        "current_price", "regular_market_price", "previous_close")]), 4)


def resolve(parsed: DataFrame) -> DataFrame:
    """Reduce each parsed poll to one price and one change.

    price: the first of current, regular-market and previous close that is
    present and not 0, rounded to 4 places (half even, shortest form); NULL
    when none qualifies.  change_pct: rounded to 2 places, 0 when absent.
    """
    return parsed.select(
        "poll_id", "ticker", "polled_at",
        resolved_price().alias("price"),
        C.round_shortest(F.coalesce(F.col("change_pct"), F.lit(0.0)), 2).alias("change_pct"))


def resolved_quotes(polls: DataFrame) -> DataFrame:
    """Q: one resolved row per poll_id."""
    return resolve(parse_quotes(polls))


def with_arrow(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("arrow", C.arrow("change_pct"))


def latest_quote(quotes: DataFrame) -> DataFrame:
    """The poll with the greatest (polled_at, poll_id) per ticker, whatever
    its price, with its arrow.  A partial aggregate: no task holds a whole
    ticker."""
    order = F.struct("polled_at", "poll_id")
    best = quotes.groupBy("ticker").agg(
        F.max_by(F.struct(*QUOTE_COLUMNS), order).alias("q"))
    return with_arrow(best.select("ticker", *[F.col(f"q.{c}").alias(c) for c in QUOTE_COLUMNS]))


def quote_board(watch: DataFrame, quotes: DataFrame, at: str = "requested_at") -> DataFrame:
    """Each watched (request, ticker) with the latest quote known at ``at``.

    No quote yet gives price NULL, change 0 and a flat arrow.
    """
    found = latest_at_or_before(
        watch, quotes, key="ticker", left_keys=["request_id", "pos"], left_time=at,
        right_time="polled_at", right_tiebreak="poll_id", right_values=["price", "change_pct"])
    return with_arrow(found.withColumn("change_pct", F.coalesce(F.col("change_pct"), F.lit(0.0))))


def format_quote_cells(df: DataFrame) -> DataFrame:
    """Add the report line and the two dashboard cells for each quote.

    line: ticker left-aligned in 8, two spaces, then 'N/A' when there is no
    price, else '$' + grouped 2-decimal price right-aligned in 10, two spaces,
    arrow, space, signed 2-decimal change right-aligned in 6, '%'.
    """
    has_price = F.col("price").isNotNull()
    priced = F.concat(F.lit("$"), C.pad_left(C.fmt_grouped("price", 2), 10), F.lit("  "),
                      F.col("arrow"), F.lit(" "), C.pad_left(C.fmt_signed("change_pct", 2), 6), F.lit("%"))
    line = F.concat(C.pad_right(F.col("ticker"), 8), F.lit("  "),
                    F.when(has_price, priced).otherwise(F.lit("N/A")))
    price_cell = F.when(F.col("price").isNotNull(),
                        F.concat(F.lit("$"), C.fmt_fixed("price", 2))).otherwise(F.lit("N/A"))
    change_cell = F.concat(C.fmt_signed("change_pct", 2), F.lit("%"))
    return df.withColumn("line", line).withColumn("price_cell", price_cell) \
             .withColumn("change_cell", change_cell)


def stale_runs(polls: DataFrame) -> DataFrame:
    """Per ticker, its longest run of polls that repeat the last close while
    the market isn't in regular trading; the earliest one on ties.

    Polls without a price, last close or market state neither extend nor end a
    run.  Runs are told apart by the number of other polls before them, counted
    by (ticker, day) and carried over days, so a busy ticker is spread over tasks.
    """
    priced = (polls.select("poll_id", "ticker", "polled_at", *quote_fields(), *last_close_fields())
              .dropDuplicates(["poll_id"])
              .select("poll_id", "ticker", "polled_at", "market_state", resolved_price().alias("price"),
                      C.round_shortest(F.nullif("last_close", F.lit(0.0)), 4).alias("last_close")))
    stale = (F.col("market_state") != "REGULAR") & (F.col("price") == F.col("last_close"))
    used = priced.dropna(subset=["price", "last_close", "market_state"]).select(
        "ticker", "polled_at", "poll_id", F.to_date("polled_at").alias("_day"), stale.alias("_stale"))
    other = F.when(F.col("_stale"), 0).otherwise(1)
    earlier = Window.partitionBy("ticker").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = used.groupBy("ticker", "_day").agg(F.sum(other).alias("_others")).select(
        "ticker", "_day", F.coalesce(F.sum("_others").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("ticker", "_day").orderBy("polled_at", "poll_id")
    numbered = used.withColumn("_run", F.sum(other).over(within)).join(before, ["ticker", "_day"])
    runs = (numbered.where("_stale").groupBy("ticker", (F.col("_run") + F.col("_before")).alias("_run"))
            .agg(F.count(F.lit(1)).alias("n_polls"), F.min("polled_at").alias("first_polled_at"),
                 F.max("polled_at").alias("last_polled_at")))
    none = polls.select("ticker").distinct().select(
        "ticker", F.lit(0).cast("long").alias("_run"), F.lit(0).cast("long").alias("n_polls"),
        F.lit(None).cast("timestamp").alias("first_polled_at"), F.lit(None).cast("timestamp").alias("last_polled_at"))
    best = runs.unionByName(none).groupBy("ticker").agg(F.min_by(
        F.struct("n_polls", "first_polled_at", "last_polled_at"), F.struct(-F.col("n_polls"), "_run")).alias("r"))
    return best.select("ticker", "r.*")
