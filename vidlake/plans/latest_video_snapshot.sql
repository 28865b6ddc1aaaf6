-- One latest row per (region, video_id): greatest day, then views, then landed_at.
WITH d AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS day FROM video_stats),
r AS (
  SELECT *, row_number() OVER (PARTITION BY region, video_id ORDER BY day DESC, views DESC NULLS LAST, landed_at DESC,
      title DESC NULLS LAST, channel_title DESC NULLS LAST, category_id DESC NULLS LAST, likes DESC NULLS LAST,
      dislikes DESC NULLS LAST, comment_count DESC NULLS LAST) AS rn
  FROM d WHERE video_id IS NOT NULL AND day IS NOT NULL
)
SELECT region, video_id, day, title, channel_title, category_id, views, likes, dislikes, comment_count
FROM r WHERE rn = 1
