-- Raw statistics rows failing a basic check, tagged with the first failing check.
WITH t AS (
  SELECT *,
    CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
         THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS day,
    CASE WHEN regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})')
         THEN TRY_CAST(publish_time AS TIMESTAMPTZ) END AS published
  FROM video_stats
),
r AS (
  SELECT * EXCLUDE (day, published),
    CASE
      WHEN video_id IS NULL OR trim(video_id) = '' THEN 'null_video_id'
      WHEN day IS NULL THEN 'bad_trending_date'
      WHEN category_id IS NULL THEN 'null_category'
      WHEN coalesce(views < 0, false) OR coalesce(likes < 0, false) OR coalesce(dislikes < 0, false)
           OR coalesce(comment_count < 0, false) THEN 'negative_counter'
      WHEN published IS NULL THEN 'bad_publish_time'
      WHEN CAST(timezone('UTC', published) AS DATE) > day THEN 'published_after_trending'
    END AS reason
  FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
