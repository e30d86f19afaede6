-- Landed rows whose seven fields are present; NaN counts as missing.
SELECT seq, ticker, date, open, high, low, close, volume FROM bar_downloads
WHERE ticker IS NOT NULL AND date IS NOT NULL
  AND open IS NOT NULL AND CAST(open AS VARCHAR) NOT LIKE '%nan%' AND high IS NOT NULL AND CAST(high AS VARCHAR) NOT LIKE '%nan%'
  AND low IS NOT NULL AND CAST(low AS VARCHAR) NOT LIKE '%nan%' AND close IS NOT NULL AND CAST(close AS VARCHAR) NOT LIKE '%nan%'
  AND volume IS NOT NULL
