"""Ordered per-key series without gathering a whole key into one task.

Market data is keyed by ticker, and one ticker can hold a large share of all
rows.  A plain ``Window.partitionBy('ticker')`` would put that whole ticker in
a single task.  The helpers here instead:

* number the rows of each key (``with_position``) from per-(key, bucket)
  counts: buckets are small calendar slices, their running offsets come from
  a window over the bucket summaries, and a ``row_number`` inside each bucket
  finishes the numbering;
* cut each key's numbered series into fixed-size blocks and copy the last
  ``halo`` rows of every block to the front of the next one
  (``with_blocks``), so any window that looks back at most ``halo`` rows can
  run partitioned by (key, block) and still see a full frame.

Tasks then hold at most one bucket or one block of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_COLUMN = "_blk"
CORE_COLUMN = "_core"


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def with_position(df: DataFrame, key, order: Sequence, bucket: Column,
                  n: str = "n", total: str = "n_total") -> DataFrame:
    """Add ``n`` (1-based rank of the row within its key by ``order``) and
    ``total`` (rows of the key).

    ``bucket`` must be monotone in ``order`` (for instance the month of a
    timestamp that leads ``order``).
    """
    keys = _keys(key)
    d = df.withColumn("_bkt", bucket)
    sizes = d.groupBy(*keys, "_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *keys, "_bkt",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias(total),
    )
    rank = F.row_number().over(Window.partitionBy(*keys, "_bkt").orderBy(*order))
    return (d.join(offsets, [*keys, "_bkt"])
            .withColumn(n, (F.col("_off") + rank).cast("int"))
            .drop("_off", "_bkt"))


def with_blocks(df: DataFrame, halo: int, block_rows: int,
                n: str = "n", total: str = "n_total") -> DataFrame:
    """Assign rows to blocks of ``block_rows`` positions and add halo copies.

    Every row is kept once with ``_core`` true in block ``(n-1) // block_rows``.
    A row is also emitted, with ``_core`` false, into each later block whose
    ``halo`` leading positions it falls in.  Windows partitioned by
    (key, ``_blk``) and ordered by ``n`` then see ``halo`` earlier rows in front
    of each core row; keep only ``_core`` rows afterwards.  One ``explode``
    makes both, so the input is read once.
    """
    pos = F.col(n) - 1
    own = F.floor(pos / F.lit(block_rows))
    if halo <= 0:
        return df.withColumn(BLOCK_COLUMN, own).withColumn(CORE_COLUMN, F.lit(True))
    reach = F.least(F.floor((pos + halo) / F.lit(block_rows)),
                    F.floor((F.col(total) - 1) / F.lit(block_rows)))
    out = df.withColumn("_own", own).withColumn(
        BLOCK_COLUMN, F.explode(F.sequence(F.col("_own"), F.greatest(F.col("_own"), reach))))
    return out.withColumn(CORE_COLUMN, F.col(BLOCK_COLUMN) == F.col("_own")).drop("_own")


def previous_in_key(df: DataFrame, key, order: Sequence, bucket: Column,
                    values: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>``: the value of the previous row of the same key in
    ``order`` (NULL on the key's first row), without a per-key task.

    Inside a (key, bucket) slice ``lag`` finds the previous row; the first row
    of a slice takes the last row of the key's most recent earlier slice,
    found by a window over one summary row per slice.  The rows are shuffled
    once, on (key, bucket), for both the window and the join.
    """
    keys = _keys(key)
    d = df.withColumn("_bkt", bucket)
    inner = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    order_key = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    last = (d.groupBy(*keys, "_bkt")
            .agg(F.max_by(F.struct(*values), order_key).alias("_last")))
    carry = last.select(*keys, "_bkt", F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_bkt")).alias("_carry"))
    d = d.withColumn("_first", F.row_number().over(inner) == 1)
    for v in values:
        d = d.withColumn("_lag_" + v, F.lag(v).over(inner))
    d = d.join(carry, [*keys, "_bkt"])
    for v in values:
        d = d.withColumn(prefix + v, F.when(F.col("_first"), F.col("_carry")[v]).otherwise(F.col("_lag_" + v)))
    return d.drop("_bkt", "_first", "_carry", *["_lag_" + v for v in values])
