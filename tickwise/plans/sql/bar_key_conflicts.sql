-- Keys whose complete landed versions disagree.
WITH complete AS (
    SELECT download_id, seq, fetched_at, ticker,
           CAST(substr(date, 1, 19) AS TIMESTAMP) AS ts, open, high, low, close, volume
    FROM bar_downloads
    WHERE open IS NOT NULL AND CAST(open AS VARCHAR) NOT LIKE '%nan%' AND high IS NOT NULL AND CAST(high AS VARCHAR) NOT LIKE '%nan%'
      AND low IS NOT NULL AND CAST(low AS VARCHAR) NOT LIKE '%nan%' AND close IS NOT NULL AND CAST(close AS VARCHAR) NOT LIKE '%nan%'
      AND volume IS NOT NULL AND ticker IS NOT NULL
)
SELECT ticker, ts, count(DISTINCT (open, high, low, close, volume)) AS n_versions, count(*) AS n_rows,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM complete GROUP BY ticker, ts
HAVING count(DISTINCT (open, high, low, close, volume)) >= 2
