"""Compare a Spark job with the DuckDB SQL that states what it returns."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from tickwise.plans import backtests, history, market, report

SQL_DIR = Path(__file__).resolve().parents[1] / "tickwise" / "plans" / "sql"
TABLES = ("bar_downloads", "quote_polls", "news_feeds", "run_requests", "sentiment_lexicon", "listings")


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_sql(root: str, name: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute((SQL_DIR / f"{name}.sql").read_text()).df()


def _norm(s: pd.Series) -> pd.Series:
    first = s.dropna().iloc[0] if s.notna().any() else None
    if isinstance(first, dt.date) and not isinstance(first, dt.datetime):
        s = pd.to_datetime(s)
    if pd.api.types.is_datetime64_any_dtype(s):
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]")
    return s


def assert_same(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Equal as multisets of rows: same columns, floats within tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got = got.apply(_norm)
    want = want.apply(_norm)
    keys = [c for c in got.columns if not pd.api.types.is_float_dtype(got[c])
            and not pd.api.types.is_float_dtype(want[c])]
    g = got.sort_values(keys, kind="mergesort").reset_index(drop=True) if keys else got
    w = want.sort_values(keys, kind="mergesort").reset_index(drop=True) if keys else want
    for c in got.columns:
        a, b = g[c].to_numpy(), w[c].to_numpy()
        if pd.api.types.is_float_dtype(g[c]) or pd.api.types.is_float_dtype(w[c]):
            a = pd.to_numeric(pd.Series(a), errors="coerce").to_numpy(dtype=float)
            b = pd.to_numeric(pd.Series(b), errors="coerce").to_numpy(dtype=float)
            both_nan = np.isnan(a) & np.isnan(b)
            close = np.isclose(a, b, rtol=rel, atol=abs_) | both_nan
            bad = np.flatnonzero(~close)
            assert not len(bad), f"{c}: {len(bad)} rows differ, first {a[bad[0]]} vs {b[bad[0]]}"
        else:
            sa = pd.Series(a).astype(object).where(pd.notna(pd.Series(a)), None)
            sb = pd.Series(b).astype(object).where(pd.notna(pd.Series(b)), None)
            diff = [i for i, (x, y) in enumerate(zip(sa, sb)) if not _eq(x, y)]
            assert not diff, f"{c}: {len(diff)} rows differ, first {sa[diff[0]]!r} vs {sb[diff[0]]!r}"


def _eq(x, y) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return bool(x == y) if not hasattr(x, "__len__") or isinstance(x, str) else list(x) == list(y)
