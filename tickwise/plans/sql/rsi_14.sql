-- 14-bar RSI from simple means of gains and losses.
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
d AS (
    SELECT ticker, ts, close, row_number() OVER (PARTITION BY ticker ORDER BY ts) AS n,
           coalesce(greatest(close - lag(close) OVER (PARTITION BY ticker ORDER BY ts), 0.0), 0.0) AS gain,
           coalesce(greatest(lag(close) OVER (PARTITION BY ticker ORDER BY ts) - close, 0.0), 0.0) AS loss
    FROM b
),
g AS (
    SELECT *, avg(gain) OVER w AS g, avg(loss) OVER w AS l
    FROM d WINDOW w AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
r AS (SELECT *, CASE WHEN n >= 14 AND g + l > 0 THEN 100 * g / (g + l) END AS rsi FROM g)
SELECT ticker, ts, close, rsi FROM r
