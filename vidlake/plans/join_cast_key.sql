-- Every raw statistics row with every category item whose integer id equals its category_id.
WITH items AS (
  SELECT u.kind AS kind, u.etag AS etag, u.id AS id,
         u.snippet.channelId AS snippet_channelid, u.snippet.title AS snippet_title,
         u.snippet.assignable AS snippet_assignable
  FROM (SELECT unnest(items) AS u FROM category_lists)
),
keyed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS k
  FROM items
)
SELECT s.video_id, s.trending_date, s.title, s.channel_title, s.category_id, s.publish_time, s.tags, s.views, s.likes,
       s.dislikes, s.comment_count, s.thumbnail_link, s.comments_disabled, s.ratings_disabled,
       s.video_error_or_removed, s.description, s.region,
       c.kind, c.etag, c.id, c.snippet_channelid, c.snippet_title, c.snippet_assignable
FROM video_stats s JOIN keyed c ON s.category_id = c.k
