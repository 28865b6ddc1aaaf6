-- Per (region, video, day): greatest views, the previous trending day, and the views gained since.
WITH d AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS day FROM video_stats),
v AS (SELECT region, video_id, day, max(views) AS views FROM d WHERE video_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT region, video_id, day, views, lag(day) OVER w AS prev_day, views - lag(views) OVER w AS views_gain
FROM v WINDOW w AS (PARTITION BY region, video_id ORDER BY day)
