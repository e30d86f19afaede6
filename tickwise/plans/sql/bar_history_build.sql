-- The history after applying downloads in (fetched_at, download_id) order, stored rows winning:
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
