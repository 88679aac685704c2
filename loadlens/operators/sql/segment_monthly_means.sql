-- Monthly means of the break metrics after the break.
SELECT athlete_id, CAST(date_trunc('month', CAST(start_date_local AS DATE)) AS DATE) AS month,
       avg(efficiency_factor) AS mean_efficiency_factor, avg(decoupling) AS mean_decoupling,
       avg(NULLIF(weighted_avg_watts, 0)) AS mean_weighted_avg_watts
FROM activity_landed
WHERE athlete_id IS NOT NULL AND CAST(start_date_local AS DATE) >= DATE '2026-03-01'
GROUP BY ALL
