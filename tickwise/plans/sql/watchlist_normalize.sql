-- Each request's cleaned watchlist in first-seen order, or the default list.
WITH items AS (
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
SELECT request_id, pos, ticker, is_default FROM w
