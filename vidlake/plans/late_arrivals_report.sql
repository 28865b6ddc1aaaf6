-- Per region and trending day: rows, rows landed more than 48 hours after the day began, longest lag.
WITH d AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS day FROM video_stats),
l AS (SELECT region, day, (epoch_us(landed_at) - epoch_us(CAST(day AS TIMESTAMP))) / 3.6e9 AS lag FROM d WHERE day IS NOT NULL)
SELECT region, day, count(*) AS rows, count(*) FILTER (WHERE lag > 48) AS late_rows, max(lag) AS max_lag_hours
FROM l GROUP BY region, day
