-- Least-squares line of close on days since the first bar, on the forecast calendar.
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
x AS (SELECT ticker, epoch(ts) / 86400.0 AS d, close FROM b),
f AS (SELECT ticker, count(*) AS nb, regr_slope(close, d) AS slope, avg(close) AS ybar, avg(d) AS dbar, max(d) AS last_d
      FROM x GROUP BY ticker HAVING count(*) >= 30),
cal AS (
    SELECT b.ticker, b.ts AS ds, false AS is_future FROM b JOIN f USING (ticker)
    UNION ALL
    SELECT f.ticker, mx.last_ts + to_days(CAST(r.d AS INTEGER)), true
    FROM f JOIN (SELECT ticker, max(ts) AS last_ts FROM b GROUP BY ticker) mx USING (ticker), range(1, 31) r(d))
SELECT cal.ticker, cal.ds, cal.is_future, f.ybar + f.slope * (epoch(cal.ds) / 86400.0 - f.dbar) AS yhat
FROM cal JOIN f USING (ticker)
