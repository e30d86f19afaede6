-- Subject, text and HTML body of every 5% price alert.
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
a AS (SELECT *, format('{:+.2f}', change_pct) AS c FROM pairs WHERE abs(change_pct) >= 5)
SELECT poll_id, ticker,
       (CASE WHEN change_pct > 0 THEN '📈' ELSE '📉' END) || ' PRICE ALERT: ' || ticker || ' ' || c || '%' AS subject,
       'PRICE ALERT: ' || ticker || ' ' || c || '%' AS text_body,
       '<html><body><h2>🚨 PRICE ALERT — '
       || replace(replace(replace(replace(replace(ticker, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;')
       || '</h2><p>Moved <strong>' || c || '%</strong></p><table border=''1''><tr><td>Previous</td><td>$'
       || format('{:,.4f}', old_price) || '</td></tr><tr><td>Current</td><td>$' || format('{:,.4f}', new_price)
       || '</td></tr></table></body></html>' AS html_body
FROM a
