"""What prices did after news, technical signals and forecasts.

Input bars are numbered per ticker (``n``, ``n_total``).  Looking ahead is
turned round: each bar looks back at the bar it is the outcome of, so blocks
with a few earlier rows in front are enough and no task holds a whole ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import config
from tickwise.operators import forecast as FC
from tickwise.operators.sequence import BLOCK_COLUMN, CORE_COLUMN, with_blocks

HORIZON = 5                 # bars from entry to exit
BLOCK_ROWS = 1 << 16
TOLERANCE = 1e-9            # indicator values this close count as equal


def _outcomes(bars: DataFrame, entry: dict[str, Column], before: dict[str, Column]) -> DataFrame:
    """Per bar that has one ``HORIZON`` bars later, its ``return_pct``.

    ``entry`` names values taken from the bar itself, ``before`` values of the
    ticker's bar before it.  Bars with a close of 0 are left out.
    """
    blocks = with_blocks(bars, HORIZON + 1, BLOCK_ROWS)
    w = Window.partitionBy("ticker", BLOCK_COLUMN).orderBy("n")
    start = F.lag("close", HORIZON).over(w)
    out = blocks.select("ticker", CORE_COLUMN, start.alias("_start"), "close",
                        *[F.lag(c, HORIZON).over(w).alias(k) for k, c in entry.items()],
                        *[F.lag(c, HORIZON + 1).over(w).alias(k) for k, c in before.items()])
    return (out.where(F.col(CORE_COLUMN) & F.col("_start").isNotNull() & (F.col("_start") != 0))
            .withColumn("return_pct", (F.col("close") - F.col("_start")) / F.col("_start") * 100.0)
            .select("ticker", *entry, *before, "return_pct"))


def _summary(n: str) -> list[Column]:
    return [F.count(F.lit(1)).alias(n), F.count_if(F.col("return_pct") > 0).alias("n_rises"),
            F.avg("return_pct").alias("mean_return_pct")]


def signal_outcomes(indicators: DataFrame) -> DataFrame:
    """Per ticker and signal, the price move over the bars after it fired.

    A signal fires on the first bar of a stretch on which its condition holds;
    ``every_bar`` fires always and serves as a yardstick.
    """
    def above(a, b):
        return F.coalesce(F.col(a) - (F.col(b) if isinstance(b, str) else F.lit(b)) > TOLERANCE, F.lit(False))

    def below(a, b):
        return F.coalesce((F.col(b) if isinstance(b, str) else F.lit(b)) - F.col(a) > TOLERANCE, F.lit(False))

    conditions = {
        "oversold": below("rsi", config.RSI_LOW), "overbought": above("rsi", config.RSI_HIGH),
        "macd_up": above("macd", "signal"), "macd_down": below("macd", "signal"),
        "above_band": above("close", "upper"), "below_band": below("close", "lower"),
    }
    holding = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in conditions.items()]))
    marked = indicators.select("ticker", "n", "n_total", "close", holding.alias("holding"))
    moves = _outcomes(marked, {"now": F.col("holding")}, {"earlier": F.col("holding")})
    started = F.array_except("now", F.coalesce("earlier", F.array().cast("array<string>")))
    fired = moves.select("ticker", F.explode(F.array_append(started, F.lit("every_bar"))).alias("signal"), "return_pct")
    return fired.groupBy("ticker", "signal").agg(*_summary("n_signals"))


def news_outcomes(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Per exchange and label, the price move over the bars after a day's news.

    ``days`` has one row per (ticker, day) with ``exchange`` and ``label``.  A
    bar is the entry for all days since the bar before it, so days and bars meet
    on (ticker, day); the first bar serves all earlier days with news.
    """
    first = days.agg(F.min("day")).first()[0]
    date = F.to_date("ts")
    moves = _outcomes(bars, {"until": date}, {"since": date}).withColumn(
        "since", F.coalesce("since", F.lit(first).cast("date"))).where("since < until")
    served = moves.select("ticker", "return_pct", F.explode(F.sequence("since", F.date_sub("until", 1))).alias("day"))
    return days.join(served, ["ticker", "day"]).groupBy("exchange", "label").agg(*_summary("n_days"))


def forecast_errors(bars: DataFrame, periods: int = config.FORECAST_PERIODS,
                    min_bars: int = config.FORECAST_MIN_BARS) -> DataFrame:
    """Per ticker and month end, the forecast's mean absolute error on the bars
    of the next ``periods`` days, beside that of repeating the last close.

    The model is fitted to the bars up to the month end alone.  A failed fit
    leaves ``model_mae`` NULL.
    """
    months = (bars.withColumn("_m", F.trunc(F.to_date("ts"), "month")).groupBy("ticker", "_m")
              .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("origin"), F.max("n").alias("n_train"),
                   F.max_by("close", "ts").alias("last_close")))
    following = F.lead("first_ts").over(Window.partitionBy("ticker").orderBy("_m"))     # over monthly summaries
    reach = F.col("origin") + F.make_dt_interval(days=F.lit(periods))
    # after a gap the next month end can have the same newest bar
    cutoffs = (months.withColumn("_next", following).where((F.col("n_train") >= min_bars) & (F.col("_next") <= reach))
               .withColumn("cutoff", F.explode(F.array(F.last_day("origin"), F.last_day(F.add_months("_m", 1)))))
               .where(F.col("cutoff") < F.to_date("_next"))
               .select("ticker", "cutoff", "origin", "n_train", "last_close"))
    models = FC.fit_models(bars, cutoffs)
    # a month end meets only the bars of the months that its forecast reaches
    ahead = cutoffs.withColumn("_m", F.explode(F.sequence(F.trunc("origin", "month").cast("date"),
                                                          F.trunc(reach, "month").cast("date"), F.expr("INTERVAL 1 MONTH"))))
    later = bars.select("ticker", F.trunc(F.to_date("ts"), "month").alias("_m"), "ts", "close", "n")
    tests = ahead.join(later, ["ticker", "_m"]).where((F.col("n") > F.col("n_train")) & (F.col("ts") <= reach))
    return (tests.join(models, ["ticker", "n_train"], "left").groupBy("ticker", "cutoff")
            .agg(F.max("n_train").cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
                 F.avg(F.abs(F.col("close") - F.col("last_close"))).alias("naive_mae"),
                 F.avg(F.abs(F.col("close") - FC.forecast("ts"))).alias("model_mae")))
