-- Per region and video: first and last trending day, distinct days, rows and gaps.
WITH d AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS day FROM video_stats WHERE video_id IS NOT NULL),
dd AS (SELECT * FROM d WHERE day IS NOT NULL)
SELECT region, video_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days, count(*) AS rows,
       (max(day) - min(day)) + 1 - count(DISTINCT day) AS gaps
FROM dd GROUP BY region, video_id
