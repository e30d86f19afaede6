-- MACD (EMA12 - EMA26 of close) and its EMA9 signal, by folding each prefix.
WITH complete AS (
    SELECT download_id, seq, fetched_at, ticker,
           CAST(substr(date, 1, 19) AS TIMESTAMP) AS ts, open, high, low, close, volume
    FROM bar_downloads
    WHERE open IS NOT NULL AND CAST(open AS VARCHAR) NOT LIKE '%nan%' AND high IS NOT NULL AND CAST(high AS VARCHAR) NOT LIKE '%nan%'
      AND low IS NOT NULL AND CAST(low AS VARCHAR) NOT LIKE '%nan%' AND close IS NOT NULL AND CAST(close AS VARCHAR) NOT LIKE '%nan%'
      AND volume IS NOT NULL AND ticker IS NOT NULL
),
b AS (
    SELECT ticker, ts, arg_max(open, seq) AS open, arg_max(high, seq) AS high, arg_max(low, seq) AS low,
           arg_max(close, seq) AS close, arg_max(volume, seq) AS volume, max(seq) AS seq
    FROM complete GROUP BY ticker, ts
),
p AS (SELECT ticker, ts,
             list(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS xs
      FROM b),
m AS (SELECT ticker, ts,
             list_reduce(xs, lambda e, x: e * (1 - 2.0 / 13) + (2.0 / 13) * x)
             - list_reduce(xs, lambda e, x: e * (1 - 2.0 / 27) + (2.0 / 27) * x) AS macd
      FROM p),
q AS (SELECT ticker, ts, macd,
             list(macd) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ms
      FROM m)
SELECT ticker, ts, macd, list_reduce(ms, lambda e, x: e * (1 - 2.0 / 10) + (2.0 / 10) * x) AS signal FROM q
