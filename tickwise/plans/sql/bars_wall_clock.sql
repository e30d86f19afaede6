-- Each distinct date text as wall-clock time, offset dropped, plus the offset in minutes.
SELECT date, CAST(substr(date, 1, 19) AS TIMESTAMP) AS ts,
       CAST((CASE WHEN substr(date, 20, 1) = '-' THEN -1 ELSE 1 END)
            * (CAST(substr(date, 21, 2) AS INTEGER) * 60 + CAST(substr(date, 24, 2) AS INTEGER)) AS INTEGER) AS offset_minutes
FROM (SELECT DISTINCT date FROM bar_downloads WHERE date IS NOT NULL)
