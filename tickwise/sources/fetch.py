"""Landed-file scans and provider-driven fetches of daily bars.

``bars_scan`` reads landed downloads in any of Parquet, CSV or JSON and
returns the trailing month of bars of each watched ticker.  ``bars_fetch``
runs a caller-supplied provider for every watched ticker in parallel; a
provider that fails or returns nothing only marks its own ticker, and the
other tickers go on.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwise import schemas
from tickwise.operators.bars import bar_history
from tickwise.operators.watchlist import trailing_month

# The fetch loop runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCHED = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("error", T.StringType()),
])


def read_downloads(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed bar downloads in ``fmt`` (parquet, csv with a header, or json)."""
    reader = spark.read.schema(schemas.BAR_DOWNLOADS)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    if fmt == "json":
        return reader.json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported format {fmt!r}")


def bars_scan(spark: SparkSession, path: str, watch: DataFrame, fmt: str = "parquet", months: int = 1) -> DataFrame:
    """Per watched (request, ticker), its bars of the trailing ``months``."""
    return trailing_month(watch, bar_history(read_downloads(spark, path, fmt)), months)


def bars_fetch(watch: DataFrame, provider: Callable[[str], pd.DataFrame], partitions: int | None = None) -> DataFrame:
    """Call ``provider(ticker)`` for every distinct watched ticker, spread
    over ``partitions`` tasks, by default as many as can run at once.

    The provider returns a frame with date, open, high, low, close, volume.
    A failing provider yields one row with ``error`` set; an empty result
    yields one row with error 'empty'.  Rows of successful fetches have a NULL
    error.
    """
    tickers = watch.select("ticker").distinct()
    tickers = tickers.repartition(partitions or watch.sparkSession.sparkContext.defaultParallelism)
    cols = [f.name for f in FETCHED.fields]

    def run(batches):
        for pdf in batches:
            for ticker in pdf["ticker"]:
                try:
                    got = provider(ticker)
                    if got is None or len(got) == 0:
                        got = pd.DataFrame([{"error": "empty"}])
                    else:
                        got = got.assign(error=None)
                except Exception as exc:  # a failed fetch stays with its own ticker
                    got = pd.DataFrame([{"error": f"{type(exc).__name__}: {exc}"}])
                frame = got.assign(ticker=ticker).reindex(columns=cols)
                frame = frame.astype({c: object for c in ("ticker", "date", "error")})
                frame["volume"] = frame["volume"].astype("Int64")
                yield frame

    return tickers.mapInPandas(run, FETCHED)
