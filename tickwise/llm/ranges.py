"""Deal rows out to numbered ranges of an id, for work that needs global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWEST = -(1 << 63)


def order_key(column: str = "doc_id") -> Column:
    """The id as a number that is never NULL; NULL sorts before every id."""
    return F.coalesce(F.col(column).cast("long"), F.lit(LOWEST))


def with_range(df: DataFrame, ranges: int, column: str = "doc_id", name: str = "range_no") -> DataFrame:
    """Add ``name``: the number of the row's range, ascending with the id.

    The bounds are approximate quantiles, so ranges hold about equally many
    rows whatever the ids look like.  Equal ids share a range; some ranges may
    be empty.  Only the ``ranges - 1`` bounds pass through the driver.
    """
    from pyspark.ml.feature import Bucketizer    # slow to import; executors don't need it

    ids = df.select(order_key(column).cast("double").alias("k"))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(ids.approxQuantile("k", shares, 0.2 / ranges))) if shares else []
    if not bounds:
        return df.withColumn(name, F.lit(0))
    splits = [float("-inf"), *bounds, float("inf")]
    keyed = df.withColumn("__order", order_key(column).cast("double"))
    return (Bucketizer(splits=splits, inputCol="__order", outputCol=name).transform(keyed)
            .withColumn(name, F.col(name).cast("int")).drop("__order"))
