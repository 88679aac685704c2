-- Diary activities of athlete a1000001 dated in [2026-01-01, 2026-01-02).
SELECT activity_id, CAST(start_date_local AS DATE) AS activity_date, name AS activity_name, activity_type, trainer,
       CAST(moving_time_secs AS DOUBLE) / 60 AS moving_time_min, distance_m / 1000 AS distance_km, avg_watts,
       NULLIF(weighted_avg_watts, 0) AS weighted_avg_watts, efficiency_factor
FROM activity_landed
WHERE athlete_id = 'a1000001' AND CAST(start_date_local AS DATE) >= DATE '2026-01-01'
  AND CAST(start_date_local AS DATE) < DATE '2026-01-02'
