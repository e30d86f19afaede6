-- Per request, the LIVE PRICES line of each fetched ticker (quote as of the request), ranked by ticker.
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
polls AS (SELECT DISTINCT poll_id, ticker, polled_at, payload FROM quote_polls),
js AS (SELECT poll_id, ticker, polled_at, CASE WHEN json_valid(payload) THEN payload END AS p FROM polls),
fields AS (
    SELECT poll_id, ticker, polled_at,
           CASE WHEN json_type(p, '$.currentPrice') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN CAST(json_extract(p, '$.currentPrice') AS DOUBLE) END AS current_price,
           CASE WHEN json_type(p, '$.regularMarketPrice') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN CAST(json_extract(p, '$.regularMarketPrice') AS DOUBLE) END AS regular_market_price,
           CASE WHEN json_type(p, '$.previousClose') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN CAST(json_extract(p, '$.previousClose') AS DOUBLE) END AS previous_close,
           CASE WHEN json_type(p, '$.regularMarketChangePercent') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN CAST(json_extract(p, '$.regularMarketChangePercent') AS DOUBLE) END AS change_pct
    FROM js
),
scaled AS (
    SELECT poll_id, ticker, polled_at,
           CAST(CAST(coalesce(nullif(current_price, 0), nullif(regular_market_price, 0), nullif(previous_close, 0))
                     AS VARCHAR) AS DECIMAL(38, 20)) * 10000 AS kp,
           CAST(CAST(coalesce(change_pct, 0) AS VARCHAR) AS DECIMAL(38, 20)) * 100 AS kc
    FROM fields
),
q AS (
    SELECT poll_id, ticker, polled_at,
           CAST(sign(kp) * (floor(abs(kp)) + CASE WHEN abs(kp) - floor(abs(kp)) > 0.5 THEN 1
                                                  WHEN abs(kp) - floor(abs(kp)) < 0.5 THEN 0
                                                  ELSE floor(abs(kp)) % 2 END) / 10000 AS DOUBLE) AS price,
           CAST(sign(kc) * (floor(abs(kc)) + CASE WHEN abs(kc) - floor(abs(kc)) > 0.5 THEN 1
                                                  WHEN abs(kc) - floor(abs(kc)) < 0.5 THEN 0
                                                  ELSE floor(abs(kc)) % 2 END) / 100 AS DOUBLE) AS change_pct
    FROM scaled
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
),
batch AS (
    SELECT DISTINCT wr.request_id, wr.pos, wr.ticker, wr.requested_at FROM wr JOIN b ON b.ticker = wr.ticker
    WHERE CAST(b.ts AS DATE) > CAST(wr.as_of - INTERVAL 1 MONTH AS DATE) AND CAST(b.ts AS DATE) <= wr.as_of
),
m AS (
    SELECT batch.request_id, batch.ticker, q.price, q.change_pct,
           row_number() OVER (PARTITION BY batch.request_id, batch.pos ORDER BY q.polled_at DESC, q.poll_id DESC) AS k
    FROM batch LEFT JOIN q ON q.ticker = batch.ticker AND q.polled_at <= batch.requested_at
),
c AS (
    SELECT request_id, ticker, price, coalesce(change_pct, 0.0) AS change_pct,
           CASE WHEN change_pct > 0 THEN '▲' WHEN change_pct < 0 THEN '▼' ELSE '─' END AS arrow
    FROM m WHERE k = 1
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY ticker) AS INTEGER) AS rank, ticker,
       (CASE WHEN length(ticker) >= 8 THEN ticker ELSE rpad(ticker, 8, ' ') END) || '  ' ||
       CASE WHEN price IS NULL THEN 'N/A'
            ELSE '$' || (CASE WHEN length(format('{:,.2f}', price)) >= 10 THEN format('{:,.2f}', price)
                              ELSE lpad(format('{:,.2f}', price), 10, ' ') END)
                 || '  ' || arrow || ' ' ||
                 (CASE WHEN length(format('{:+.2f}', change_pct)) >= 6 THEN format('{:+.2f}', change_pct)
                       ELSE lpad(format('{:+.2f}', change_pct), 6, ' ') END) || '%' END AS line
FROM c
