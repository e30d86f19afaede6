-- Each ticker's longest run of polls that repeat the last close outside trading hours.
WITH polls AS (SELECT DISTINCT poll_id, ticker, polled_at, payload FROM quote_polls),
js AS (SELECT poll_id, ticker, polled_at, CASE WHEN json_valid(payload) THEN payload END AS p FROM polls),
fields AS (
    SELECT poll_id, ticker, polled_at,
           CASE WHEN json_type(p, '$.marketState') = 'VARCHAR' THEN json_extract_string(p, '$.marketState') END AS market_state,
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
    SELECT poll_id, ticker, polled_at, market_state,
           CAST(CAST(nullif(previous_close, 0) AS VARCHAR) AS DECIMAL(38, 20)) * 10000 AS kl,
           CAST(CAST(coalesce(nullif(current_price, 0), nullif(regular_market_price, 0), nullif(previous_close, 0))
                     AS VARCHAR) AS DECIMAL(38, 20)) * 10000 AS kp,
           CAST(CAST(coalesce(change_pct, 0) AS VARCHAR) AS DECIMAL(38, 20)) * 100 AS kc
    FROM fields
),
q AS (
    SELECT ticker, polled_at, poll_id, market_state <> 'REGULAR' AND round_even(kp, 0) = round_even(kl, 0) AS stale
    FROM scaled WHERE kp IS NOT NULL AND kl IS NOT NULL AND market_state IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE NOT stale) OVER (PARTITION BY ticker ORDER BY polled_at, poll_id) AS run FROM q
),
runs AS (
    SELECT ticker, count(*) AS n_polls, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
    FROM numbered WHERE stale GROUP BY ticker, run
),
best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY n_polls DESC, first_polled_at) = 1)
SELECT t.ticker, coalesce(n_polls, 0) AS n_polls, first_polled_at, last_polled_at
FROM (SELECT DISTINCT ticker FROM quote_polls) t LEFT JOIN best ON t.ticker IS NOT DISTINCT FROM best.ticker
