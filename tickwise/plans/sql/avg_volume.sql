-- Bar count and mean volume per ticker.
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
)
SELECT ticker, count(*) AS n_bars, avg(volume) AS avg_volume FROM b GROUP BY ticker
