-- The ten most viewed statistics rows of region ca, with every matching category title.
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
pairs AS (
  SELECT s.title, s.views, c.snippet_title AS category
  FROM video_stats s JOIN keyed c ON s.category_id = c.k
  WHERE s.region = 'ca'
)
SELECT CAST(row_number() OVER (ORDER BY views DESC NULLS LAST, title ASC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank,
       title, views, category
FROM pairs
ORDER BY rank
LIMIT 10
