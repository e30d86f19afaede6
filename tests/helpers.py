"""Small hand-built inputs for tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import DataFrame, SparkSession

from tickwise import schemas

DAY0 = dt.datetime(2024, 1, 1)


def series(spark: SparkSession, closes, ticker: str = "AAA", opens=None, volumes=None) -> DataFrame:
    """A numbered bar series (n, n_total) with one bar per calendar day."""
    n = len(closes)
    rows = []
    for i, c in enumerate(closes):
        o = opens[i] if opens is not None else c
        v = volumes[i] if volumes is not None else 1000 + i
        rows.append((ticker, DAY0 + dt.timedelta(days=i), float(o), float(c), int(v), i + 1, n))
    return spark.createDataFrame(
        rows, "ticker string, ts timestamp_ntz, open double, close double, volume bigint, n int, n_total long")


def download_rows(ticker, days, price, download_id, fetched, seq0, offset="-05:00"):
    """Landed bar_downloads rows: one per day, all values from ``price(day)``."""
    out = []
    for k, d in enumerate(days):
        p = price(d)
        date = f"{(DAY0 + dt.timedelta(days=d)).date()} 00:00:00{offset}"
        out.append((download_id, seq0 + k, ticker, date, p, p + 1, p - 1, p, p, 100 + d, fetched))
    return out


def frame(spark: SparkSession, table: str, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.TABLES[table])


def write_tables(spark: SparkSession, tables: dict, root: str | None = None) -> str:
    """Write {table: rows} as <root>/<table>.parquet and return root."""
    root = root or tempfile.mkdtemp(prefix="tickwise-test-")
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def col(df: DataFrame, name: str, order: str = "n") -> list:
    return [r[0] for r in df.orderBy(order).select(name).collect()]


def utc(*a) -> dt.datetime:
    return dt.datetime(*a)


