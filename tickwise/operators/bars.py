"""Landed bar downloads -> cleaned, keyed bar history and per-ticker summaries.

Vocabulary used across the package:

* *landed rows*: every row of every bar download, repeats included;
* *complete rows*: landed rows whose open, high, low, close and volume are
  present (NaN counts as missing), with ``ts`` the exchange wall-clock time;
* *B*, the bar history: one row per (ticker, ts), the complete row with the
  highest ``seq`` (the last to arrive) winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise import config
from tickwise.functions import columns as C
from tickwise.operators.sequence import with_position

VALUE_COLUMNS = ("open", "high", "low", "close", "volume")
BAR_COLUMNS = ("ticker", "ts", *VALUE_COLUMNS)
CONFORMED = ("download_id", "seq", "ticker", "date", *VALUE_COLUMNS)


def conform(raw: DataFrame) -> DataFrame:
    """Project landed rows onto the history column set, keeping every row.

    Extra vendor columns are dropped; NULL and NaN stay as they are.
    """
    return raw.select(*CONFORMED)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate download batches by column name, keeping repeats."""
    if not batches:
        raise ValueError("union_batches needs at least one batch (pass an empty, typed one)")
    out = conform(batches[0])
    for b in batches[1:]:
        out = out.unionByName(conform(b))
    return out


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Keep rows whose ticker, date and five values are present (NaN = missing)."""
    keep = F.col("ticker").isNotNull() & F.col("date").isNotNull() & C.complete_bar()
    return raw.where(keep).select("seq", "ticker", "date", *VALUE_COLUMNS)


def wall_clock_dates(raw: DataFrame) -> DataFrame:
    """Each distinct landed date text with its wall-clock ts and UTC offset."""
    dates = raw.select("date").where(F.col("date").isNotNull()).distinct()
    return dates.select("date", C.wall_clock("date").alias("ts"),
                        C.utc_offset_minutes("date").alias("offset_minutes"))


def complete_rows(raw: DataFrame) -> DataFrame:
    """Complete landed rows with ``ts`` parsed; ordering columns carried."""
    return (raw.where(C.complete_bar() & F.col("ticker").isNotNull())
            .select("download_id", "seq", "fetched_at", "ticker",
                    C.wall_clock("date").alias("ts"), *VALUE_COLUMNS)
            .where(F.col("ts").isNotNull()))


def dedup_last(rows: DataFrame, order: str = "seq") -> DataFrame:
    """One row per (ticker, ts): the one with the greatest ``order``.

    Rows sharing ``order`` are identical copies, so each ``max_by`` picks the
    same row.  ``max_by`` on plain columns plans as a hash aggregate with a
    map-side partial step, so repeated landings collapse before the shuffle.
    """
    return rows.groupBy("ticker", "ts").agg(
        *[F.max_by(c, order).alias(c) for c in VALUE_COLUMNS],
        F.max(order).alias(order),
    )


def bar_history(raw: DataFrame) -> DataFrame:
    """B: the deduplicated bar history of landed downloads."""
    return dedup_last(complete_rows(raw))


def positioned(bars: DataFrame) -> DataFrame:
    """Add ``n`` (1-based bar number per ticker by ts) and ``n_total``."""
    return with_position(bars, "ticker", ["ts"], F.trunc(F.to_date("ts"), "month"))


def latest_bar(bars: DataFrame) -> DataFrame:
    """Newest bar per ticker (greatest ts), as a partial aggregate."""
    return bars.groupBy("ticker").agg(
        F.max("ts").alias("ts"), *[F.max_by(c, "ts").alias(c) for c in VALUE_COLUMNS])


def avg_volume(bars: DataFrame) -> DataFrame:
    """Bar count and mean volume per ticker over its whole history."""
    return bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_bars"), F.avg("volume").alias("avg_volume"))


def distinct_symbols(rows: DataFrame) -> DataFrame:
    """Distinct tickers ranked in code-point order from 1.

    Tickers are ranked among those with the same first two characters and
    shifted by the number of tickers before these, so no task orders all.
    """
    tickers = rows.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    return with_position(tickers, [], ["ticker"], F.substring("ticker", 1, 2), n="rank").select("rank", "ticker")


def close_series(bars: DataFrame) -> DataFrame:
    """Each ticker's close series as (ds, y) with its 1-based position n."""
    p = positioned(bars.select("ticker", "ts", "close"))
    return p.select("ticker", F.col("ts").alias("ds"), F.col("close").alias("y"), "n")


def intrabar_change(open_col: str = "open", close_col: str = "close"):
    """(close - open) / open * 100, and 0 when open is 0."""
    return F.when(F.col(open_col) == 0, F.lit(0.0)).otherwise(
        (F.col(close_col) - F.col(open_col)) / F.col(open_col) * 100.0)


def change_pct(bars: DataFrame) -> DataFrame:
    """Intrabar change from open to close of every bar."""
    return bars.select("ticker", "ts", "open", "close", intrabar_change().alias("change_pct"))


def history_gate(bars: DataFrame) -> DataFrame:
    """Which tickers have enough bars for technicals, bands and a forecast."""
    counted = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_bars"))
    return counted.select(
        "ticker", "n_bars",
        (F.col("n_bars") >= config.TECHNICAL_MIN_BARS).alias("technical_ok"),
        (F.col("n_bars") >= config.BANDS_MIN_BARS).alias("bands_ok"),
        (F.col("n_bars") >= config.FORECAST_MIN_BARS).alias("forecast_ok"))


def last_n(positioned_bars: DataFrame, n: int) -> DataFrame:
    """The newest ``n`` bars per ticker; ``rank`` 1 is the newest.

    Works from the bar numbers, so no task holds a whole ticker.
    """
    rank = F.col("n_total") - F.col("n") + 1
    return positioned_bars.where(rank <= n).withColumn("rank", rank.cast("int"))


def tail(positioned_bars: DataFrame, n: int) -> DataFrame:
    """The newest ``n`` bars per ticker renumbered oldest first from 1.

    ``n`` and ``n_total`` are rewritten to the tail's own numbering so that
    indicators computed on it start their warm-up at the tail's first bar.
    """
    start = F.greatest(F.col("n_total") - n, F.lit(0))
    return (positioned_bars.where(F.col("n") > start)
            .withColumn("n", (F.col("n") - start).cast("int"))
            .withColumn("n_total", F.least(F.col("n_total"), F.lit(n))))


def key_conflicts(rows: DataFrame) -> DataFrame:
    """Keys whose complete landed versions disagree.

    A version is a distinct (open, high, low, close, volume) tuple; repeated
    landings of one version count once.  Nothing fails: conflicts are listed.
    """
    version = F.struct(*VALUE_COLUMNS)
    return (rows.groupBy("ticker", "ts")
            .agg(F.count_distinct(version).alias("n_versions"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .where(F.col("n_versions") >= 2))


# Trading week per exchange as Spark day-of-week numbers (1 = Sunday ... 7 = Saturday).
SUNDAY_TO_THURSDAY_EXCHANGES = ("CAI", "SAU")


def coverage_gaps(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Exchange trading days between a ticker's first and last bar that have
    no bar.  CAI and SAU trade Sunday to Thursday, the others Monday to
    Friday; exchange holidays are not known, so they show up as gaps too.

    Each ticker's span is expanded into its calendar days (bounded by the
    calendar, not by the data) and anti-joined with the bars on (ticker, day).
    """
    days = bars.select("ticker", F.to_date("ts").alias("day"))
    span = days.groupBy("ticker").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    week = F.when(F.col("exchange").isin(*SUNDAY_TO_THURSDAY_EXCHANGES), F.array(*[F.lit(i) for i in (1, 2, 3, 4, 5)])) \
        .otherwise(F.array(*[F.lit(i) for i in (2, 3, 4, 5, 6)]))
    expected = (span.join(listings.select("ticker", "exchange"), "ticker")
                .select("ticker", "exchange", week.alias("_week"),
                        F.explode(F.sequence("first_day", "last_day")).alias("day"))
                .where(F.array_contains("_week", F.dayofweek("day"))))
    return (expected.join(days, ["ticker", "day"], "left_anti")
            .select("ticker", "exchange", "day", F.date_format("day", "EEEE").alias("weekday")))
