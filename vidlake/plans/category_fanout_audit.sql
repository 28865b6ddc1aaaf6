-- Items, countries and distinct titles per integer category id.
WITH e AS (
  SELECT source_key, unnest(items) AS u FROM category_lists
),
f AS (
  SELECT upper(NULLIF(regexp_extract(regexp_extract(source_key, '([^/]*)$', 1), '([A-Za-z]{2})', 1), '')) AS country,
         CASE WHEN regexp_full_match(trim(u.id), '[+-]?[0-9]+') THEN TRY_CAST(trim(u.id) AS BIGINT) END AS category_id,
         u.snippet.title AS title
  FROM e
)
SELECT category_id, count(*) AS items, count(DISTINCT country) AS countries,
       coalesce(list_sort(list_distinct(list(title) FILTER (WHERE title IS NOT NULL))), []::VARCHAR[]) AS titles
FROM f WHERE category_id IS NOT NULL GROUP BY category_id
