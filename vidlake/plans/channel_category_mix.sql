-- Per region and channel: videos of each known category over latest snapshots, and their share.
WITH d AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS day FROM video_stats),
r AS (
  SELECT *, row_number() OVER (PARTITION BY region, video_id ORDER BY day DESC, views DESC NULLS LAST, landed_at DESC,
      category_id DESC NULLS LAST, channel_title DESC NULLS LAST) AS rn
  FROM d WHERE video_id IS NOT NULL AND day IS NOT NULL
),
ids AS (
  SELECT DISTINCT TRY_CAST(trim(u.id) AS BIGINT) AS k
  FROM (SELECT unnest(items) AS u FROM category_lists) WHERE regexp_full_match(trim(u.id), '[+-]?[0-9]+')
),
c AS (
  SELECT region, channel_title, category_id, count(*) AS videos
  FROM r WHERE rn = 1 AND channel_title IS NOT NULL AND category_id IN (SELECT k FROM ids) GROUP BY ALL
)
SELECT *, CAST(sum(videos) OVER w AS BIGINT) AS channel_videos, videos / sum(videos) OVER w AS share
FROM c WINDOW w AS (PARTITION BY region, channel_title)
