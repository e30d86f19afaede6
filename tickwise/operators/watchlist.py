"""Run requests -> watchlists, trailing-month bar batches and fetch outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.config import DEFAULT_WATCHLIST

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalized_tickers(arg) -> F.Column:
    """Split a raw ``--tickers`` value on commas, trim, upper-case, drop empty
    items and later repeats, keeping the original order."""
    items = F.split(F.coalesce(F.col(arg) if isinstance(arg, str) else arg, F.lit("")), ",")
    cleaned = F.transform(items, lambda x: F.upper(F.regexp_replace(x, _EDGE_SPACE, "")))
    return F.array_distinct(F.filter(cleaned, lambda x: x != ""))


def watchlists(requests: DataFrame, default=DEFAULT_WATCHLIST) -> DataFrame:
    """One row per (request_id, pos): the request's cleaned watchlist, or the
    default list (``is_default`` true) when nothing usable was given.

    Row-local array functions only; no shuffle.
    """
    parsed = requests.select("*", normalized_tickers("tickers_arg").alias("_w"))
    is_default = F.size("_w") == 0
    chosen = F.when(is_default, F.array(*[F.lit(t) for t in default])).otherwise(F.col("_w"))
    return (parsed.select("*", is_default.alias("is_default"),
                          F.posexplode(chosen).alias("_i", "ticker"))
            .withColumn("pos", (F.col("_i") + 1).cast("int"))
            .drop("_w", "_i"))


def as_of_date(requested_at="requested_at") -> F.Column:
    """The UTC calendar date of a request time."""
    return F.to_date(F.to_utc_timestamp(F.col(requested_at), F.current_timezone()))


def trailing_month(watch: DataFrame, bars: DataFrame, months: int = 1) -> DataFrame:
    """Bars of each watched ticker dated in (as_of - ``months`` months, as_of].

    The range join is cut into an equi-join on (ticker, calendar month): each
    request-ticker is expanded into the two or so months its window touches,
    so no task pairs a request with a ticker's whole history.
    """
    start = F.add_months(F.col("as_of"), -months)
    w = (watch.withColumn("as_of", as_of_date())
         .withColumn("_m", F.explode(F.sequence(F.trunc(F.date_add(start, 1), "month"),
                                                F.trunc(F.col("as_of"), "month"),
                                                F.expr("INTERVAL 1 MONTH")))))
    b = bars.withColumn("_day", F.to_date("ts")).withColumn("_m", F.trunc(F.col("_day"), "month"))
    joined = w.join(b, ["ticker", "_m"])
    return (joined.where((F.col("_day") > start) & (F.col("_day") <= F.col("as_of")))
            .drop("_m", "_day"))
