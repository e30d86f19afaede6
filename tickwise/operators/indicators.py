"""Technical indicators over numbered per-ticker bar series.

Input rows carry a key, ``n`` (1-based bar number in the key's series) and
``n_total`` (bars of the key), as made by ``bars.positioned`` or ``bars.tail``.
All frames count bars, not days, and end at the current bar.

The indicators run in one windowed pass partitioned by (key, block) with a
halo of earlier bars copied in front of each block (see ``sequence``), so a
ticker with a very long history is spread over many tasks.

Exponential moving averages are recursive, which Spark windows do not
express directly.  Inside a block, with k counting rows from the block's first
row, the recursion ``e = (1 - a)·e_prev + a·x`` seeded with the first value
unrolls to

    e_k = b^(k+1)·x_0 + a·b^k · sum_{j<=k} b^(-j)·x_j,      b = 1 - a,

a running window sum.  Block sizes keep b^(-k) far from overflow.  For blocks
after the first, the halo is long enough (b^halo < e^-40) that the unknown
state before the block no longer shows in any double.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import config
from tickwise.operators.sequence import BLOCK_COLUMN, CORE_COLUMN, with_blocks

ALL = frozenset({"delta", "rsi", "sma", "std", "bands", "ema", "macd"})

_EMA_FORGET = 40.0       # halo rows make b^halo < e^-40
_EMA_EXPONENT_CAP = 600.0  # keep k·(-ln b) below this inside a block
_PLAIN_BLOCK = 1 << 16     # block size when no EMA is involved


def _decay(span: int) -> float:
    if span <= 1:
        raise ValueError("EMA span must be greater than 1")
    return 1.0 - 2.0 / (span + 1.0)


def _ema_halo(span: int) -> int:
    return int(math.ceil(_EMA_FORGET / -math.log(_decay(span))))


def _layout(include: frozenset, rsi_window: int, bb_window: int,
            ema_spans: Sequence[int], macd_spans: Sequence[int]) -> tuple[int, int]:
    """(halo, block_rows) for the requested indicators in one pass.

    With EMA spans of very different lengths ``block_rows`` can be less than the
    halo, or negative; the EMAs then need a pass each.
    """
    halo = 0
    rates = []
    if include & {"delta"}:
        halo = max(halo, 1)
    if "rsi" in include:
        halo = max(halo, rsi_window)
    if include & {"sma", "std", "bands"}:
        halo = max(halo, bb_window - 1)
    if "ema" in include:
        halo = max(halo, *(_ema_halo(s) for s in ema_spans))
        rates += [-math.log(_decay(s)) for s in ema_spans]
    if "macd" in include:
        fast, slow, signal = macd_spans
        halo = max(halo, max(_ema_halo(fast), _ema_halo(slow)) + _ema_halo(signal))
        rates += [-math.log(_decay(s)) for s in macd_spans]
    if not rates:
        return halo, max(_PLAIN_BLOCK, halo)
    return halo, int(_EMA_EXPONENT_CAP / max(rates)) - halo


def ema_column(x: Column, span: int, window: Window, k: Column) -> Column:
    """EMA of ``x`` (seeded with the group's first value) as window sums."""
    a = 2.0 / (span + 1.0)
    b = 1.0 - a
    s = F.sum(F.pow(F.lit(b), -k) * x).over(window)
    x0 = F.first(x).over(window)
    return F.pow(F.lit(b), k + 1) * x0 + F.lit(a) * F.pow(F.lit(b), k) * s


def _ema_pass(df: DataFrame, value: str, span: int, out: str, keys: list[str], n: str, total: str,
              max_block_rows: int | None) -> DataFrame:
    """Add the EMA of ``value`` with blocks laid out for its span alone."""
    halo = _ema_halo(span)
    block = int(_EMA_EXPONENT_CAP / -math.log(_decay(span))) - halo
    d = with_blocks(df, halo, min(block, max_block_rows or block), n, total)
    w = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(n).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    k = F.col(n) - F.first(n).over(w)
    return (d.withColumn(out, ema_column(F.col(value), span, w, k)).where(F.col(CORE_COLUMN))
            .drop(BLOCK_COLUMN, CORE_COLUMN))


def add_indicators(df: DataFrame, include: Iterable[str] = ALL, *, key: Sequence[str] = ("ticker",),
                   value: str = "close", n: str = "n", total: str = "n_total",
                   rsi_window: int = config.RSI_WINDOW, bb_window: int = config.BB_WINDOW,
                   bb_k: float = config.BB_K, ema_spans: Sequence[int] = (config.MACD_FAST, config.MACD_SLOW),
                   macd_spans: Sequence[int] = (config.MACD_FAST, config.MACD_SLOW, config.MACD_SIGNAL),
                   max_block_rows: int | None = None) -> DataFrame:
    """Add the requested indicator columns.

    delta, gain, loss   close-to-close change and its parts (0 on bar 1)
    rsi                 100·G/(G+L) of simple means over ``rsi_window`` bars
    sma, std            ``bb_window``-bar mean and sample deviation
    upper, middle, lower  Bollinger bands: middle ± ``bb_k``·std
    ema_<s>             EMA of close for each span in ``ema_spans``
    macd, signal        EMA(fast) - EMA(slow) and its EMA(signal)

    ``max_block_rows`` caps the block size (more, smaller tasks per ticker).
    """
    include = frozenset(include)
    unknown = include - ALL
    if unknown:
        raise ValueError(f"unknown indicators: {sorted(unknown)}")
    halo, block = _layout(include, rsi_window, bb_window, ema_spans, macd_spans)
    keys = list(key)
    if include & {"ema", "macd"} and block < halo:
        plain = include - {"ema", "macd"}
        d = add_indicators(df, plain, key=key, value=value, n=n, total=total, rsi_window=rsi_window, bb_window=bb_window,
                           bb_k=bb_k, max_block_rows=max_block_rows) if plain else df
        spans = set(ema_spans if "ema" in include else ()) | set(macd_spans[:2] if "macd" in include else ())
        for s in sorted(spans):
            d = _ema_pass(d, value, s, f"ema_{s}", keys, n, total, max_block_rows)
        if "macd" in include:
            fast, slow, signal = macd_spans
            d = d.withColumn("macd", F.col(f"ema_{fast}") - F.col(f"ema_{slow}"))
            d = _ema_pass(d, "macd", signal, "signal", keys, n, total, max_block_rows)
        return d
    if max_block_rows:
        block = min(block, max_block_rows)
    d = with_blocks(df, halo, block, n, total)
    part = [*keys, BLOCK_COLUMN]
    w = Window.partitionBy(*part).orderBy(n)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col(value)
    pos = F.col(n)

    if include & {"delta", "rsi"}:
        d = d.withColumn("delta", x - F.lag(x).over(w))
        d = d.withColumn("gain", F.coalesce(F.greatest(F.col("delta"), F.lit(0.0)), F.lit(0.0)))
        d = d.withColumn("loss", F.coalesce(F.greatest(-F.col("delta"), F.lit(0.0)), F.lit(0.0)))
    if "rsi" in include:
        f = w.rowsBetween(1 - rsi_window, 0)
        g, l_ = F.avg("gain").over(f), F.avg("loss").over(f)
        d = d.withColumn("rsi", F.when((pos >= rsi_window) & (g + l_ > 0), 100.0 * g / (g + l_)))
    if include & {"sma", "std", "bands"}:
        f = w.rowsBetween(1 - bb_window, 0)
        full = pos >= bb_window
        d = d.withColumn("sma", F.when(full, F.avg(x).over(f)))
        d = d.withColumn("std", F.when(full, F.stddev_samp(x).over(f)))
        if "bands" in include:
            d = (d.withColumn("middle", F.col("sma"))
                 .withColumn("upper", F.col("sma") + bb_k * F.col("std"))
                 .withColumn("lower", F.col("sma") - bb_k * F.col("std")))
    if include & {"ema", "macd"}:
        k = pos - F.first(pos).over(w_all)
        spans = set(ema_spans if "ema" in include else ()) | set(macd_spans[:2] if "macd" in include else ())
        for s in sorted(spans):
            d = d.withColumn(f"ema_{s}", ema_column(x, s, w_all, k))
        if "macd" in include:
            fast, slow, signal = macd_spans
            d = d.withColumn("macd", F.col(f"ema_{fast}") - F.col(f"ema_{slow}"))
            d = d.withColumn("signal", ema_column(F.col("macd"), signal, w_all, k))
    return d.where(F.col(CORE_COLUMN)).drop(BLOCK_COLUMN, CORE_COLUMN)


def rsi_zone(rsi: Column, high: float = config.RSI_HIGH, low: float = config.RSI_LOW) -> Column:
    """'Overbought' above ``high``, 'Oversold' below ``low``, else 'Neutral';
    NULL stays NULL.  The bounds themselves are Neutral."""
    return (F.when(rsi.isNull(), F.lit(None).cast("string"))
            .when(rsi > high, F.lit("Overbought"))
            .when(rsi < low, F.lit("Oversold"))
            .otherwise(F.lit("Neutral")))
