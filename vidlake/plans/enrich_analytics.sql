-- Clean statistics of ca, gb and us, each with its one chosen category row.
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
)
SELECT s.video_id, s.trending_date, s.title, s.channel_title, s.category_id, s.publish_time, s.tags, s.views, s.likes,
       s.dislikes, s.comment_count, s.thumbnail_link, s.comments_disabled, s.ratings_disabled,
       s.video_error_or_removed, s.description, s.region,
       d.kind, d.etag, d.id, d.snippet_channelid, d.snippet_title, d.snippet_assignable
FROM video_stats s JOIN dim d ON s.category_id = d.k
WHERE s.region IN ('ca', 'gb', 'us')
