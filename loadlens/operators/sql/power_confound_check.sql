-- Session length, intensity and load around the break, on activities with power data.
WITH d AS (
  SELECT athlete_id, CAST(start_date_local AS DATE) AS day, CAST(moving_time_secs AS DOUBLE) / 60 AS moving_time_min,
         intensity, NULLIF(training_load, 0) AS training_load
  FROM activity_landed WHERE athlete_id IS NOT NULL AND NULLIF(weighted_avg_watts, 0) IS NOT NULL),
s AS (
  SELECT *, CASE WHEN day BETWEEN DATE '2025-09-01' AND DATE '2025-12-31' THEN 'pre'
                 WHEN day >= DATE '2026-03-01' THEN 'post' END AS segment FROM d),
l AS (
  SELECT athlete_id, segment, 'moving_time_min' AS metric, moving_time_min AS v FROM s WHERE segment IS NOT NULL
  UNION ALL SELECT athlete_id, segment, 'intensity', intensity FROM s WHERE segment IS NOT NULL
  UNION ALL SELECT athlete_id, segment, 'training_load', training_load FROM s WHERE segment IS NOT NULL)
SELECT athlete_id, metric, segment, count(*) AS activities, count(v) AS n, avg(v) AS mean FROM l GROUP BY ALL
