-- Videos trending in two or more regions, with the first day and the region of that day.
WITH d AS (SELECT *, CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}') THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS day FROM video_stats WHERE video_id IS NOT NULL),
dd AS (SELECT * FROM d WHERE day IS NOT NULL),
per AS (
  SELECT video_id, list_sort(list(DISTINCT region)) AS regions, min(day) AS first_day,
         arg_min(region, (day, region)) AS first_region
  FROM dd GROUP BY video_id
)
SELECT video_id, regions, CAST(len(regions) AS INTEGER) AS n_regions, first_day, first_region
FROM per WHERE len(regions) >= 2
