-- Exact rows and distinct videos per region and month (the estimate is checked against it).
WITH d AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS day FROM video_stats WHERE video_id IS NOT NULL),
dd AS (SELECT * FROM d WHERE day IS NOT NULL)
SELECT region, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS rows, count(DISTINCT video_id) AS videos
FROM dd GROUP BY ALL
