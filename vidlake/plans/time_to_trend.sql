-- Per region and video: earliest parsable publish time, first trending day and the days between.
WITH d AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS day FROM video_stats WHERE video_id IS NOT NULL),
dd AS (SELECT * FROM d WHERE day IS NOT NULL),
per AS (SELECT region, video_id, min(CASE WHEN regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})') THEN TRY_CAST(publish_time AS TIMESTAMPTZ) END) AS publish_at, min(day) AS first_day FROM dd GROUP BY region, video_id)
SELECT region, video_id, publish_at, first_day,
       CAST(first_day - CAST(timezone('UTC', publish_at) AS DATE) AS INTEGER) AS days_to_trend
FROM per
