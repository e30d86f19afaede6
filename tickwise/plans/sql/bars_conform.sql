-- Every landed row on the history column set, repeats and incomplete rows kept.
SELECT download_id, seq, ticker, date, open, high, low, close, volume FROM bar_downloads
