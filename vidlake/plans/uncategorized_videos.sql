-- Statistics rows whose category id matches no category item, per region and category id.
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
ids AS (SELECT DISTINCT k FROM keyed WHERE k IS NOT NULL)
SELECT region, category_id, count(*) AS rows, count(DISTINCT video_id) AS videos
FROM video_stats s
WHERE category_id IS NULL OR category_id NOT IN (SELECT k FROM ids)
GROUP BY region, category_id
