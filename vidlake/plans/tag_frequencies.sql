-- The twenty most used normalised tags per region over latest snapshots.
WITH d AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS day FROM video_stats),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY region, video_id ORDER BY day DESC, views DESC NULLS LAST, landed_at DESC) AS rn
    FROM d WHERE video_id IS NOT NULL AND day IS NOT NULL) WHERE rn = 1
),
pieces AS (SELECT region, video_id, unnest(string_split(coalesce(tags, ''), '|')) AS piece FROM snap),
t AS (
  SELECT DISTINCT region, video_id, lower(trim(regexp_replace(trim(piece), '^"(.*)"$', '\1'))) AS tag FROM pieces
),
per AS (SELECT region, tag, count(*) AS videos FROM t WHERE tag <> '' GROUP BY region, tag),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY videos DESC, tag ASC) AS INTEGER) AS rank FROM per)
SELECT region, rank, tag, videos FROM ranked WHERE rank <= 20
