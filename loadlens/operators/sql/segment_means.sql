-- Count and mean of each metric per athlete before (2025-09-01..2025-12-31) and after (2026-03-01..) the break.
WITH d AS (
  SELECT athlete_id, CAST(start_date_local AS DATE) AS day, efficiency_factor, decoupling,
         NULLIF(weighted_avg_watts, 0) AS weighted_avg_watts
  FROM activity_landed WHERE athlete_id IS NOT NULL),
s AS (
  SELECT *, CASE WHEN day BETWEEN DATE '2025-09-01' AND DATE '2025-12-31' THEN 'pre'
                 WHEN day >= DATE '2026-03-01' THEN 'post' END AS segment FROM d),
l AS (
  SELECT athlete_id, segment, 'efficiency_factor' AS metric, efficiency_factor AS v FROM s WHERE segment IS NOT NULL
  UNION ALL SELECT athlete_id, segment, 'decoupling', decoupling FROM s WHERE segment IS NOT NULL
  UNION ALL SELECT athlete_id, segment, 'weighted_avg_watts', weighted_avg_watts FROM s WHERE segment IS NOT NULL)
SELECT athlete_id, metric, segment, count(v) AS n, avg(v) AS mean FROM l GROUP BY ALL
