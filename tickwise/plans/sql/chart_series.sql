-- Last 90 bars per ticker oldest first, bands and RSI computed on them only.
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
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts DESC) AS rk FROM b) WHERE rk <= 90),
p AS (SELECT ticker, ts, close, row_number() OVER (PARTITION BY ticker ORDER BY ts) AS n,
             list(close) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS xs,
             coalesce(greatest(close - lag(close) OVER (PARTITION BY ticker ORDER BY ts), 0.0), 0.0) AS gain,
             coalesce(greatest(lag(close) OVER (PARTITION BY ticker ORDER BY ts) - close, 0.0), 0.0) AS loss
      FROM t),
m AS (SELECT *,
             list_reduce(xs, lambda e, x: e * (1 - 2.0 / 13) + (2.0 / 13) * x)
             - list_reduce(xs, lambda e, x: e * (1 - 2.0 / 27) + (2.0 / 27) * x) AS macd,
             avg(gain) OVER w14 AS g, avg(loss) OVER w14 AS l,
             CASE WHEN n >= 20 THEN avg(close) OVER w20 END AS mid,
             CASE WHEN n >= 20 THEN stddev_samp(close) OVER w20 END AS sd
      FROM p
      WINDOW w14 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
             w20 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
q AS (SELECT *, list(macd) OVER (PARTITION BY ticker ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ms
      FROM m),
ind AS (SELECT *, CASE WHEN n >= 14 AND g + l > 0 THEN 100 * g / (g + l) END AS rsi,
               list_reduce(ms, lambda e, x: e * (1 - 2.0 / 10) + (2.0 / 10) * x) AS signal,
               mid + 2 * sd AS upper, mid AS middle, mid - 2 * sd AS lower
        FROM q)
SELECT ticker, CAST(n AS INTEGER) AS n, ts, close, upper, middle, lower, rsi FROM ind
