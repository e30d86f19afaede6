-- Bars of each request's watched tickers dated in (as_of - 1 month, as_of].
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
items AS (
    SELECT request_id, unnest(string_split(coalesce(tickers_arg, ''), ',')) AS raw,
           unnest(range(1, len(string_split(coalesce(tickers_arg, ''), ',')) + 1)) AS i
    FROM run_requests
),
firsts AS (
    SELECT request_id, ticker, min(i) AS i
    FROM (SELECT request_id, i, upper(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS ticker FROM items)
    WHERE ticker <> '' GROUP BY request_id, ticker
),
given AS (
    SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY i) AS INTEGER) AS pos, ticker,
           false AS is_default
    FROM firsts
),
w AS (
    SELECT * FROM given
    UNION ALL
    SELECT r.request_id, CAST(d.pos AS INTEGER), d.ticker, true
    FROM run_requests r,
         (VALUES (1, 'QZK'), (2, 'VLX'), (3, 'NHZQA.CA'), (4, 'ORBTX.CA'), (5, '4917.SR'), (6, 'KWL.L'), (7, 'ZPH.L')) d(pos, ticker)
    WHERE r.request_id NOT IN (SELECT request_id FROM given)
),
wr AS (
    SELECT w.*, r.requested_at, r.email, r.real_time, r.alert_threshold, r.email_to,
           CAST(timezone('UTC', r.requested_at) AS DATE) AS as_of
    FROM w JOIN run_requests r USING (request_id)
)
SELECT wr.request_id, b.ticker, b.ts, b.open, b.high, b.low, b.close, b.volume
FROM wr JOIN b ON b.ticker = wr.ticker
WHERE CAST(b.ts AS DATE) > CAST(wr.as_of - INTERVAL 1 MONTH AS DATE) AND CAST(b.ts AS DATE) <= wr.as_of
