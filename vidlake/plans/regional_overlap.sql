-- Per pair of regions: shared videos, videos in either, and Jaccard similarity.
WITH d AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS day FROM video_stats WHERE video_id IS NOT NULL),
dd AS (SELECT * FROM d WHERE day IS NOT NULL),
vr AS (SELECT DISTINCT region, video_id FROM dd),
sizes AS (SELECT region, count(*) AS n FROM vr GROUP BY region),
shared AS (
  SELECT a.region AS region_a, b.region AS region_b, count(*) AS both
  FROM vr a JOIN vr b ON a.video_id = b.video_id AND a.region < b.region GROUP BY ALL
)
SELECT sa.region AS region_a, sb.region AS region_b, coalesce(s.both, 0) AS both,
       sa.n + sb.n - coalesce(s.both, 0) AS either, coalesce(s.both, 0) / (sa.n + sb.n - coalesce(s.both, 0)) AS jaccard
FROM sizes sa JOIN sizes sb ON sa.region < sb.region
LEFT JOIN shared s ON s.region_a = sa.region AND s.region_b = sb.region
