-- Rows per region of the clean statistics table (regions ca, gb and us that have rows).
SELECT region, count(*) AS rows FROM video_stats WHERE region IN ('ca', 'gb', 'us') GROUP BY region
