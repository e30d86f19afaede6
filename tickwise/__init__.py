"""tickwise: market time-series analytics as Spark DataFrame jobs.

The package turns landed vendor data (daily bar downloads, quote polls,
news feeds, run requests and a sentiment lexicon) into cleaned bar history,
technical indicators, sentiment scores, forecasts, price alerts and rendered
reports.  Every operator is a function from DataFrames to a DataFrame that
handles all tickers at once, so the same code runs on a laptop or a cluster.

Layout:
    sources/    readers with explicit schemas, payload parsers, history store, sinks
    functions/  column expressions (parsing, rounding, text formatting, polarity)
    operators/  DataFrame -> DataFrame building blocks (bars, indicators, quotes, ...)
    plans/      end-to-end jobs over a folder of landed tables
    streaming/  Structured Streaming versions of the refresh and alert jobs
"""

__version__ = "0.1.0"
