-- Stored bars whose settled version differs, with both values.
WITH complete AS (
    SELECT download_id, date, seq, fetched_at, ticker,
           CAST(substr(date, 1, 19) AS TIMESTAMP) AS ts, open, high, low, close, volume
    FROM bar_downloads
    WHERE open IS NOT NULL AND CAST(open AS VARCHAR) NOT LIKE '%nan%' AND high IS NOT NULL AND CAST(high AS VARCHAR) NOT LIKE '%nan%'
      AND low IS NOT NULL AND CAST(low AS VARCHAR) NOT LIKE '%nan%' AND close IS NOT NULL AND CAST(close AS VARCHAR) NOT LIKE '%nan%'
      AND volume IS NOT NULL AND ticker IS NOT NULL
),
stored AS (
-- per key the row of the earliest download holding it, highest seq within that download.
WITH complete AS (
    SELECT download_id, seq, fetched_at, ticker,
           CAST(substr(date, 1, 19) AS TIMESTAMP) AS ts, open, high, low, close, volume
    FROM bar_downloads
    WHERE open IS NOT NULL AND CAST(open AS VARCHAR) NOT LIKE '%nan%' AND high IS NOT NULL AND CAST(high AS VARCHAR) NOT LIKE '%nan%'
      AND low IS NOT NULL AND CAST(low AS VARCHAR) NOT LIKE '%nan%' AND close IS NOT NULL AND CAST(close AS VARCHAR) NOT LIKE '%nan%'
      AND volume IS NOT NULL AND ticker IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at, download_id, seq DESC) AS k
      FROM complete)
SELECT ticker, ts, open, high, low, close, volume FROM r WHERE k = 1
),
settled AS (
    SELECT ticker, ts, arg_max(open, seq) AS open, arg_max(high, seq) AS high, arg_max(low, seq) AS low, arg_max(close, seq) AS close, arg_max(volume, seq) AS volume
    FROM complete WHERE fetched_at >= CAST(date AS TIMESTAMPTZ) + INTERVAL 24 HOURS GROUP BY ticker, ts
)
SELECT ticker, ts, o.open AS old_open, n.open AS new_open, o.high AS old_high, n.high AS new_high, o.low AS old_low, n.low AS new_low, o.close AS old_close, n.close AS new_close, o.volume AS old_volume, n.volume AS new_volume
FROM stored o JOIN settled n USING (ticker, ts)
WHERE o.open <> n.open OR o.high <> n.high OR o.low <> n.low OR o.close <> n.close OR o.volume <> n.volume
