-- Per region and UTC publish hour: latest-snapshot videos and their views.
WITH d AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS day FROM video_stats),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY region, video_id ORDER BY day DESC, views DESC NULLS LAST, landed_at DESC) AS rn
    FROM d WHERE video_id IS NOT NULL AND day IS NOT NULL) WHERE rn = 1
),
p AS (SELECT region, views, CASE WHEN regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})') THEN TRY_CAST(publish_time AS TIMESTAMPTZ) END AS published FROM snap)
SELECT region, CAST(hour(timezone('UTC', published)) AS INTEGER) AS hour, count(*) AS videos, CAST(sum(views) AS BIGINT) AS views
FROM p WHERE published IS NOT NULL GROUP BY ALL
