-- Exchange trading days between each ticker's first and last complete bar that have no complete bar.
WITH complete AS (
    SELECT ticker, CAST(substr(date, 1, 10) AS DATE) AS day
    FROM bar_downloads
    WHERE open IS NOT NULL AND CAST(open AS VARCHAR) NOT LIKE '%nan%' AND high IS NOT NULL AND CAST(high AS VARCHAR) NOT LIKE '%nan%'
      AND low IS NOT NULL AND CAST(low AS VARCHAR) NOT LIKE '%nan%' AND close IS NOT NULL AND CAST(close AS VARCHAR) NOT LIKE '%nan%'
      AND volume IS NOT NULL AND ticker IS NOT NULL
),
days AS (SELECT DISTINCT ticker, day FROM complete),
span AS (SELECT ticker, min(day) AS first_day, max(day) AS last_day FROM days GROUP BY ticker),
cal AS (
    SELECT s.ticker, l.exchange, CAST(unnest(generate_series(s.first_day, s.last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM span s JOIN listings l USING (ticker)
)
SELECT cal.ticker, cal.exchange, cal.day, dayname(cal.day) AS weekday
FROM cal
WHERE (CASE WHEN cal.exchange IN ('CAI', 'SAU') THEN dayofweek(cal.day) IN (0, 1, 2, 3, 4)
            ELSE dayofweek(cal.day) IN (1, 2, 3, 4, 5) END)
  AND NOT EXISTS (SELECT 1 FROM days d WHERE d.ticker = cal.ticker AND d.day = cal.day)
