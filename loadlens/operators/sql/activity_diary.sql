-- One row per landed activity with its local date and padded weekday name, newest first.
SELECT activity_id, athlete_id, name AS activity_name, activity_type, trainer, start_date_local,
       CAST(start_date_local AS DATE) AS activity_date,
       rpad(strftime(start_date_local, '%A'), 9, ' ') AS day_of_week,
       CAST(moving_time_secs AS DOUBLE) / 60 AS moving_time_min,
       CAST(elapsed_time_secs AS DOUBLE) / 60 AS elapsed_time_min,
       distance_m / 1000 AS distance_km, elevation_gain_m,
       NULLIF(avg_speed_mps, 0) * 3.6 AS avg_speed_kph, NULLIF(avg_cadence, 0) AS avg_cadence,
       avg_heartrate, max_heartrate, avg_watts, NULLIF(weighted_avg_watts, 0) AS weighted_avg_watts,
       ftp_at_activity, intensity, efficiency_factor, decoupling, trimp,
       NULLIF(training_load, 0) AS training_load, ctl AS ctl_intervals, atl AS atl_intervals,
       NULLIF(calories, 0) AS calories, avg_temp_c, min_temp_c, max_temp_c
FROM activity_landed
ORDER BY start_date_local DESC NULLS FIRST, activity_id
