"""Stores keep their promises: keyed appends, outbox dedup, archive runs, JDBC."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
import uuid

import pytest

from tests.helpers import download_rows, frame
from tickwise import session

FETCH = dt.datetime(2024, 2, 1, 12)


def test_union_of_batches_keeps_repeats(spark):
    from tickwise.operators.bars import union_batches
    a = frame(spark, "bar_downloads", download_rows("AAA", [1, 2], lambda d: 1.0, 1, FETCH, 0))
    empty = frame(spark, "bar_downloads", [])
    out = union_batches(a, empty, a)
    assert out.count() == 4 and out.columns[:4] == ["download_id", "seq", "ticker", "date"]


def test_dropping_copies_leaves_other_tables(spark, monkeypatch):
    monkeypatch.setattr(session, "_copies", [])
    kept = f"{session.run_dir(spark, 'kept')}/table"
    spark.range(3).write.parquet(kept)
    copy = session.materialize(spark.range(5))
    path = copy.inputFiles()[0]
    assert copy.count() == 5
    session.drop_copies(spark)
    assert not session.exists(spark, path) and session.exists(spark, kept)
