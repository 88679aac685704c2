-- Per athlete, metric and month: activities recording the metric, with whole-history totals.
WITH d AS (
  SELECT athlete_id, CAST(start_date_local AS DATE) AS day, efficiency_factor, decoupling,
         NULLIF(weighted_avg_watts, 0) AS weighted_avg_watts, avg_watts, avg_heartrate
  FROM activity_landed WHERE athlete_id IS NOT NULL AND start_date_local IS NOT NULL),
l AS (
  SELECT athlete_id, day, 'efficiency_factor' AS metric, efficiency_factor AS v FROM d
  UNION ALL SELECT athlete_id, day, 'decoupling', decoupling FROM d
  UNION ALL SELECT athlete_id, day, 'weighted_avg_watts', weighted_avg_watts FROM d
  UNION ALL SELECT athlete_id, day, 'avg_watts', avg_watts FROM d
  UNION ALL SELECT athlete_id, day, 'avg_heartrate', avg_heartrate FROM d),
m AS (
  SELECT athlete_id, metric, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS month_count,
         min(day) AS f, max(day) AS t
  FROM l WHERE v IS NOT NULL GROUP BY ALL)
SELECT athlete_id, metric, month, month_count,
       CAST(sum(month_count) OVER (PARTITION BY athlete_id, metric) AS BIGINT) AS total_count,
       min(f) OVER (PARTITION BY athlete_id, metric) AS first_date,
       max(t) OVER (PARTITION BY athlete_id, metric) AS last_date
FROM m
