"""Jobs over the bar history: cleaning, summaries and indicator tables.

Each function takes ``(spark, root)``, ``root`` being the folder that holds the
landed ``<table>.parquet`` files, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import config
from tickwise.operators import bars as B
from tickwise.operators import forecast as FC
from tickwise.operators import indicators as I
from tickwise.operators import report as R
from tickwise.session import materialize
from tickwise.sources import tables


def _history(spark: SparkSession, root: str) -> DataFrame:
    return B.bar_history(tables.bar_downloads(spark, root))


def _stored_history(spark: SparkSession, root: str) -> DataFrame:
    """B written once, for jobs that read it in two passes (numbering and
    values): the raw downloads are then scanned a single time."""
    return materialize(_history(spark, root).select(*B.BAR_COLUMNS))


def bars_conform(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row projected onto the history columns, repeats kept."""
    return B.conform(tables.bar_downloads(spark, root))


def bars_drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows with all seven bar fields present."""
    return B.drop_incomplete(tables.bar_downloads(spark, root))


def bars_wall_clock(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landed date texts parsed to wall-clock time and offset."""
    return B.wall_clock_dates(tables.bar_downloads(spark, root))


def bars_dedup_last(spark: SparkSession, root: str) -> DataFrame:
    """The bar history B with the winning seq of each key."""
    return _history(spark, root).select("ticker", "ts", *B.VALUE_COLUMNS, "seq")


def bar_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose complete landed versions disagree."""
    return B.key_conflicts(B.complete_rows(tables.bar_downloads(spark, root))).select(
        "ticker", "ts", "n_versions", "n_rows", "first_seq", "last_seq")


def latest_bar(spark: SparkSession, root: str) -> DataFrame:
    """Newest complete bar per ticker."""
    return B.latest_bar(_history(spark, root)).select(*B.BAR_COLUMNS)


def avg_volume(spark: SparkSession, root: str) -> DataFrame:
    """Mean volume and bar count per ticker."""
    return B.avg_volume(_history(spark, root)).select("ticker", "n_bars", "avg_volume")


def distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Sorted tickers with at least one complete landed bar."""
    return B.distinct_symbols(B.complete_rows(tables.bar_downloads(spark, root)))


def symbol_close_series(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's close series as (ds, y), numbered oldest first."""
    return B.close_series(_stored_history(spark, root)).select("ticker", "ds", "y", "n")


def bar_change_pct(spark: SparkSession, root: str) -> DataFrame:
    """Intrabar open-to-close change of every bar."""
    return B.change_pct(_history(spark, root))


def history_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: enough bars for technicals, bands, forecast?"""
    return B.history_gate(_history(spark, root))


def last_n_bars(spark: SparkSession, root: str, n: int = config.REPORT_LOOKBACK) -> DataFrame:
    """Newest ``n`` bars per ticker, rank 1 newest."""
    p = B.positioned(_stored_history(spark, root))
    return B.last_n(p, n).select("ticker", "rank", "ts", *B.VALUE_COLUMNS)


def _indicator_input(spark: SparkSession, root: str) -> DataFrame:
    return B.positioned(_stored_history(spark, root).select("ticker", "ts", "close"))


def price_delta(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close change with gain and loss parts."""
    d = I.add_indicators(_indicator_input(spark, root), {"delta"})
    return d.select("ticker", "ts", "close", "delta", "gain", "loss")


def rolling_mean_close(spark: SparkSession, root: str) -> DataFrame:
    """20-bar simple moving average of close."""
    d = I.add_indicators(_indicator_input(spark, root), {"sma"})
    return d.select("ticker", "ts", "close", "sma")


def rolling_std_close(spark: SparkSession, root: str) -> DataFrame:
    """20-bar sample standard deviation of close."""
    d = I.add_indicators(_indicator_input(spark, root), {"std"})
    return d.select("ticker", "ts", "close", "std")


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    """14-bar RSI from simple means of gains and losses."""
    d = I.add_indicators(_indicator_input(spark, root), {"rsi"})
    return d.select("ticker", "ts", "close", "rsi")


def rsi_zone(spark: SparkSession, root: str) -> DataFrame:
    """RSI classified against the 70 / 30 guide lines."""
    d = I.add_indicators(_indicator_input(spark, root), {"rsi"})
    return d.select("ticker", "ts", "rsi", I.rsi_zone(F.col("rsi")).alias("zone"))


def ema_close(spark: SparkSession, root: str) -> DataFrame:
    """EMAs of close with spans 12 and 26."""
    d = I.add_indicators(_indicator_input(spark, root), {"ema"})
    return d.select("ticker", "ts", "close", "ema_12", "ema_26")


def macd_signal(spark: SparkSession, root: str) -> DataFrame:
    """MACD line and signal line per bar."""
    d = I.add_indicators(_indicator_input(spark, root), {"macd"})
    return d.select("ticker", "ts", "macd", "signal")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """20-bar Bollinger bands per bar."""
    d = I.add_indicators(_indicator_input(spark, root), {"bands"})
    return d.select("ticker", "ts", "close", "upper", "middle", "lower")


def indicator_series(spark: SparkSession, root: str) -> DataFrame:
    """All indicators side by side over every ticker's whole history."""
    d = I.add_indicators(_indicator_input(spark, root), {"rsi", "macd", "bands"})
    return d.select("ticker", "ts", "close", "rsi", "macd", "signal", "upper", "middle", "lower")


def technical_snapshot_frame(bars: DataFrame, lookback: int = config.REPORT_LOOKBACK) -> DataFrame:
    """Per ticker, indicators on its newest ``lookback`` bars, newest row kept."""
    return R.snapshot(B.tail(B.positioned(bars.select(*B.BAR_COLUMNS)), lookback))


def technical_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The report's technical snapshot per ticker from its last 30 bars."""
    return technical_snapshot_frame(_stored_history(spark, root))


def chart_series_frame(bars: DataFrame, lookback: int = config.CHART_LOOKBACK) -> DataFrame:
    """Last ``lookback`` bars per ticker with bands and RSI computed on them only."""
    t = B.tail(B.positioned(bars.select("ticker", "ts", "close")), lookback)
    d = I.add_indicators(t, {"rsi", "bands"})
    return d.select("ticker", "n", "ts", "close", "upper", "middle", "lower", "rsi")


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard chart table: last 90 bars per ticker, bands and RSI."""
    return chart_series_frame(_stored_history(spark, root))


# ------------------------------------------------------------ forecasts

def _positioned_history(spark: SparkSession, root: str) -> DataFrame:
    return B.positioned(_stored_history(spark, root).select("ticker", "ts", "close"))


def forecast_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Dates to predict per forecastable ticker: history plus 30 days."""
    return FC.calendar(_positioned_history(spark, root)).select("ticker", "ds", "is_future")


def forecast_linear(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares linear trend on the forecast calendar."""
    return FC.linear(_positioned_history(spark, root))


def forecast_series(spark: SparkSession, root: str) -> DataFrame:
    """Trend-plus-seasonality forecast on the forecast calendar."""
    return FC.seasonal(_positioned_history(spark, root))


def forecast_horizon(spark: SparkSession, root: str) -> DataFrame:
    """The 30-day-ahead prediction per ticker with its report line."""
    return FC.horizon(forecast_series(spark, root))


def bar_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trading days inside each ticker's landed span that have no complete bar."""
    return B.coverage_gaps(_history(spark, root), tables.listings(spark, root))
