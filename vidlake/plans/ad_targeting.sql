-- Category share of regional views and its lift over the category's share of all views.
WITH items AS (
  SELECT u.kind AS kind, u.etag AS etag, u.id AS id,
         u.snippet.channelId AS snippet_channelid, u.snippet.title AS snippet_title,
         u.snippet.assignable AS snippet_assignable
  FROM (SELECT unnest(items) AS u FROM category_lists)
),
keyed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS k
  FROM items
),
dim AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY snippet_title ASC NULLS LAST, etag ASC NULLS LAST,
      kind ASC NULLS FIRST, id ASC NULLS FIRST, snippet_channelid ASC NULLS FIRST, snippet_assignable ASC NULLS FIRST) AS rn
    FROM keyed WHERE k IS NOT NULL) WHERE rn = 1
),
a AS (
  SELECT s.*, d.snippet_title AS category, CASE WHEN regexp_full_match(s.trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime('20' || s.trending_date, '%Y.%d.%m') AS DATE) END AS day
  FROM video_stats s JOIN dim d ON s.category_id = d.k
  WHERE s.region IN ('ca', 'gb', 'us')
),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY region, video_id ORDER BY day DESC, views DESC NULLS LAST, landed_at DESC,
      trending_date DESC NULLS LAST, title DESC NULLS LAST, channel_title DESC NULLS LAST, category_id DESC NULLS LAST,
      publish_time DESC NULLS LAST, tags DESC NULLS LAST, likes DESC NULLS LAST, dislikes DESC NULLS LAST,
      comment_count DESC NULLS LAST) AS rn
    FROM a WHERE video_id IS NOT NULL AND day IS NOT NULL) WHERE rn = 1
),
per AS (
  SELECT region, category_id, max(category) AS category, CAST(sum(views) AS BIGINT) AS views
  FROM snap GROUP BY region, category_id
),
w AS (
  SELECT *, sum(views) OVER (PARTITION BY region) AS region_views,
            sum(views) OVER (PARTITION BY category_id) AS category_views,
            sum(views) OVER () AS all_views
  FROM per
),
s AS (
  SELECT *, CASE WHEN region_views <> 0 THEN views / region_views END AS share,
            CASE WHEN all_views <> 0 THEN category_views / all_views END AS global_share
  FROM w
)
SELECT region, category_id, category, views, share,
       CASE WHEN global_share <> 0 THEN share / global_share END AS lift
FROM s
