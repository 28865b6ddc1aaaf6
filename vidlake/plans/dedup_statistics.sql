-- One row per distinct raw statistics row over all 18 columns.
SELECT DISTINCT * FROM video_stats
