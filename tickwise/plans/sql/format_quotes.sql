-- Report line and dashboard cells of each ticker's current quote.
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
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY polled_at DESC, poll_id DESC) AS k FROM q),
c AS (SELECT ticker, price, change_pct, CASE WHEN change_pct > 0 THEN '▲' WHEN change_pct < 0 THEN '▼' ELSE '─' END AS arrow FROM r WHERE k = 1)
SELECT ticker,
       (CASE WHEN length(ticker) >= 8 THEN ticker ELSE rpad(ticker, 8, ' ') END) || '  ' ||
       CASE WHEN price IS NULL THEN 'N/A'
            ELSE '$' || (CASE WHEN length(format('{:,.2f}', price)) >= 10 THEN format('{:,.2f}', price)
                              ELSE lpad(format('{:,.2f}', price), 10, ' ') END)
                 || '  ' || arrow || ' ' ||
                 (CASE WHEN length(format('{:+.2f}', change_pct)) >= 6 THEN format('{:+.2f}', change_pct)
                       ELSE lpad(format('{:+.2f}', change_pct), 6, ' ') END) || '%' END AS line,
       CASE WHEN price IS NULL THEN 'N/A' ELSE '$' || format('{:.2f}', price) END AS price_cell,
       format('{:+.2f}', change_pct) || '%' AS change_cell
FROM c
