-- Each recipient's price alerts of a day in one message.
WITH polls AS (SELECT DISTINCT poll_id, ticker, polled_at, payload FROM quote_polls),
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
v AS (
    SELECT poll_id, ticker, polled_at, price,
           lag(price) OVER (PARTITION BY ticker ORDER BY polled_at, poll_id) AS old_price,
           lag(polled_at) OVER (PARTITION BY ticker ORDER BY polled_at, poll_id) AS old_polled_at
    FROM q WHERE price IS NOT NULL
),
pairs AS (
    SELECT poll_id, ticker, polled_at, old_price, price AS new_price, (price - old_price) / old_price * 100 AS change_pct,
           old_polled_at
    FROM v WHERE old_price IS NOT NULL AND old_price <> 0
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
alerts AS (
SELECT 'alert-'|| CAST(wr.request_id AS VARCHAR) || '-' || CAST(p.poll_id AS VARCHAR) AS message_id,
       wr.request_id, p.poll_id, p.ticker,
       array_to_string(list_transform(string_split(wr.email_to, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), ', ') AS recipients,
       (CASE WHEN p.change_pct > 0 THEN '📈' ELSE '📉' END) || ' PRICE ALERT: ' || p.ticker || ' ' || format('{:+.2f}', p.change_pct) || '%' AS subject,
       'PRICE ALERT: ' || p.ticker || ' ' || format('{:+.2f}', p.change_pct) || '%' AS text_body,
       p.change_pct, p.polled_at, wr.email_to
FROM wr JOIN pairs p ON p.ticker = wr.ticker AND p.old_polled_at > wr.requested_at
WHERE wr.real_time AND wr.alert_threshold IS NOT NULL AND wr.email_to IS NOT NULL
  AND abs(p.change_pct) >= wr.alert_threshold
),
sent AS (
    SELECT DISTINCT recipient, poll_id, ticker, change_pct, text_body, polled_at, CAST(timezone('UTC', polled_at) AS DATE) AS day
    FROM (SELECT *, regexp_replace(unnest(string_split(email_to, ',')), '^\s+|\s+$', '', 'g') AS recipient FROM alerts)
    WHERE recipient <> ''
)
SELECT 'digest-' || CAST(day AS VARCHAR) || '-' || recipient AS message_id, recipient, day, count(*) AS n_alerts,
       count(DISTINCT ticker) AS n_tickers,
       first(ticker ORDER BY abs(change_pct) DESC, poll_id) AS top_ticker,
       first(change_pct ORDER BY abs(change_pct) DESC, poll_id) AS top_change_pct,
       string_agg(text_body, chr(10) ORDER BY polled_at, poll_id) AS text_body
FROM sent GROUP BY recipient, day
