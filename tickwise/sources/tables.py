"""Read the landed tables with explicit schemas.

Each table lives at ``<root>/<name>.parquet``.  Reading with a fixed schema
keeps the plan independent of what a file happens to hold and lets Catalyst
push filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def bar_downloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_downloads")


def quote_polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_polls")


def news_feeds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "news_feeds")


def run_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_requests")


def sentiment_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sentiment_lexicon")


def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")
