-- Percentage change of each metric's mean from before to after the break.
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
  UNION ALL SELECT athlete_id, segment, 'weighted_avg_watts', weighted_avg_watts FROM s WHERE segment IS NOT NULL),
m AS (SELECT athlete_id, metric, avg(v) FILTER (WHERE segment = 'pre') AS pre_mean,
             avg(v) FILTER (WHERE segment = 'post') AS post_mean FROM l GROUP BY ALL)
SELECT athlete_id, metric, pre_mean, post_mean,
       CASE WHEN pre_mean <> 0 THEN 100 * (post_mean - pre_mean) / pre_mean END AS pct_change
FROM m WHERE pre_mean IS NOT NULL AND post_mean IS NOT NULL
