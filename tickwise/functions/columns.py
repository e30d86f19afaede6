"""Column expressions for parsing landed values and rendering report text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


PRICE_FIELDS = ("open", "high", "low", "close")
BAR_FIELDS = ("open", "high", "low", "close", "volume")

UP, DOWN, FLAT = "▲", "▼", "─"   # ▲ ▼ ─


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- parsing

def wall_clock(date) -> Column:
    """'2025-03-04 00:00:00-05:00' -> 2025-03-04 00:00:00 as timestamp_ntz.

    The written local date and time are kept and the UTC offset is dropped,
    so the value never depends on the session time zone.
    """
    return F.substring(col(date), 1, 19).try_cast("timestamp_ntz")


def utc_offset_minutes(date) -> Column:
    """Signed UTC offset of a '...±HH:MM' text in minutes (-300, +120)."""
    m = r"([+-])(\d{2}):(\d{2})$"
    sign = F.when(F.regexp_extract(col(date), m, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(col(date), m, 2).try_cast("int")
    minutes = F.regexp_extract(col(date), m, 3).try_cast("int")
    return (sign * (hours * 60 + minutes)).cast("int")


def present(c) -> Column:
    """Non-NULL and, for floating values, not NaN."""
    return col(c).isNotNull() & ~F.isnan(col(c))


def complete_bar() -> Column:
    """A bar is usable when open, high, low, close and volume are all present."""
    cond = F.col("volume").isNotNull()
    for name in PRICE_FIELDS:
        cond = cond & present(name)
    return cond


# ---------------------------------------------------------------- numbers

def round_shortest(x, places: int) -> Column:
    """Round half to even on the shortest decimal form of a double.

    ``bround`` converts the double through its shortest decimal text, so 1.125
    gives 1.12 and 1.375 gives 1.38.
    """
    return F.bround(col(x), places)


def safe_pct_change(new, old) -> Column:
    """(new - old) / old * 100, NULL when old is 0 or NULL."""
    return F.try_divide(col(new) - col(old), col(old)) * 100.0


# ---------------------------------------------------------------- text

def fmt_grouped(x, places: int) -> Column:
    """Comma-grouped fixed-point text: 1234.5 -> '1,234.50'.

    ``format_number`` rounds the exact binary value half to even, the same way
    Python's ``format(x, ',.2f')`` does (2.675 -> '2.67', 0.125 -> '0.12').
    """
    return F.format_number(col(x), places)


def fmt_fixed(x, places: int) -> Column:
    """Fixed-point text without grouping: 1234.5 -> '1234.50'."""
    return F.regexp_replace(F.format_number(col(x), places), ",", "")


def with_sign(text: Column) -> Column:
    """Prefix '+' unless the formatted number already starts with '-'."""
    return F.when(text.startswith("-"), text).otherwise(F.concat(F.lit("+"), text))


def fmt_signed(x, places: int) -> Column:
    """Signed fixed-point text: 1.5 -> '+1.50', -11.5 -> '-11.50'."""
    return with_sign(fmt_fixed(x, places))


def pad_left(text: Column, width: int) -> Column:
    """Right-align in ``width`` characters; longer text is kept whole."""
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, " "))


def pad_right(text: Column, width: int) -> Column:
    """Left-align in ``width`` characters; longer text is kept whole."""
    return F.when(F.length(text) >= width, text).otherwise(F.rpad(text, width, " "))


def html_escape(text) -> Column:
    """Escape &, <, >, double and single quotes for HTML bodies."""
    out = F.replace(col(text), F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def arrow(change) -> Column:
    """Up, down or flat arrow from the sign of a (rounded) change."""
    c = col(change)
    return F.when(c > 0, F.lit(UP)).when(c < 0, F.lit(DOWN)).otherwise(F.lit(FLAT))


def utc_clock(ts) -> Column:
    """An instant's UTC wall-clock time as timestamp_ntz, whatever the session zone."""
    seconds = (F.unix_micros(col(ts)) / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_text(ts, fmt: str) -> Column:
    """Render an instant as UTC wall-clock text, whatever the session zone."""
    clock = utc_clock(ts).cast("string")
    # cut from the text, as formatting would go through the session's zone and its missing hours
    places = {"yyyy": (1, 4), "MM": (6, 2), "dd": (9, 2), "HH": (12, 2), "mm": (15, 2), "ss": (18, 2)}
    parts = [p for p in re.split("(" + "|".join(places) + ")", fmt) if p]
    return F.concat(*[F.substring(clock, *places[p]) if p in places else F.lit(p) for p in parts])


def or_na(text: Column) -> Column:
    return F.coalesce(text, F.lit("N/A"))
