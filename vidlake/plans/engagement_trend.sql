-- Daily likes, dislikes and like ratio per region over every analytics row.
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
  SELECT s.region, s.likes, s.dislikes, CASE WHEN regexp_full_match(s.trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime('20' || s.trending_date, '%Y.%d.%m') AS DATE) END AS day
  FROM video_stats s JOIN dim d ON s.category_id = d.k
  WHERE s.region IN ('ca', 'gb', 'us')
),
per AS (
  SELECT region, day, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(dislikes) AS BIGINT) AS dislikes
  FROM a WHERE day IS NOT NULL GROUP BY region, day
)
SELECT region, day, likes, dislikes,
       CASE WHEN likes + dislikes <> 0 THEN likes / (likes + dislikes) END AS like_ratio
FROM per
