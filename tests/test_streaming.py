"""Streaming jobs end in the same tables as their batch counterparts, also
when the landed data arrives in several files and the job restarts between
them from its checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tickwise.operators import sentiment as S
from tickwise.sources import  tables
from tickwise.session import exists, materialize, passing_copies


def land_in_parts(df, order: str, parts: int, folder: str, table: str) -> list[str]:
    """Split a table into ``parts`` files in ``order``; return their paths (not yet landed)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"staged_{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(p)
        paths.append(p)
    return paths


def move_in(spark, staged: str, landing: str, table: str, i: int) -> None:
    """Land one staged part as <landing>/<table>_<i>.parquet."""
    files = [f for f in os.listdir(staged) if f.endswith(".parquet")]
    os.makedirs(landing, exist_ok=True)
    os.link(os.path.join(staged, files[0]), os.path.join(landing, f"{table}_{i}.parquet"))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tickwise-stream-")


def test_intermediate_copies_of_a_cycle_are_deleted(spark):
    with passing_copies(spark):
        passing, lasting = materialize(spark.range(3)), materialize(spark.range(4), lasting=True)
        paths = passing.inputFiles()[0], lasting.inputFiles()[0]
        assert passing.count() == 3
    assert [exists(spark, p) for p in paths] == [False, True]
