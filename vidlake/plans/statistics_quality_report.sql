-- Per region: rows, exact repeats, repeated keys, bad dates, NULL views, unknown categories and bad ids.
WITH items AS (SELECT unnest(items) AS u FROM category_lists),
ids AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(trim(u.id), '[+-]?[0-9]+') THEN TRY_CAST(trim(u.id) AS BIGINT) END AS k
  FROM items
),
base AS (
  SELECT region, count(*) AS rows,
         count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END) IS NULL) AS bad_dates,
         count(*) FILTER (WHERE views IS NULL) AS null_views,
         count(*) FILTER (WHERE category_id IS NULL OR category_id NOT IN (SELECT k FROM ids WHERE k IS NOT NULL)) AS unknown_category,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(video_id, '[A-Za-z0-9_-]{11}'), false)) AS invalid_ids
  FROM video_stats GROUP BY region
),
dist AS (SELECT region, count(*) AS n FROM (SELECT DISTINCT * FROM video_stats) GROUP BY region),
rep AS (
  SELECT region, count(*) AS repeated_keys FROM (
    SELECT region, video_id, trending_date FROM video_stats
    WHERE video_id IS NOT NULL AND trending_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY region
)
SELECT b.region, b.rows, b.rows - d.n AS duplicate_rows, coalesce(r.repeated_keys, 0) AS repeated_keys,
       b.bad_dates, b.null_views, b.unknown_category, b.invalid_ids
FROM base b JOIN dist d USING (region) LEFT JOIN rep r USING (region)
